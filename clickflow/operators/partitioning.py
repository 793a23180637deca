"""Explicit physical partitioning of the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one partition when the number of partitions follows from the rows.
ROWS_PER_PARTITION = 200_000


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` together, in more partitions the more rows there are.

    An aggregate by these keys and others then needs no further shuffle, and the
    groups that one task holds in memory stay as few for a large table as for a
    small one. Counts the rows first. One key must not have a large share of them.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, df.count() // ROWS_PER_PARTITION + 1), *keys)


def rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin), whatever the input layout.

    Adds ``partition_id``, the partition that physically holds the row.
    Round-robin repartitioning sorts rows first, so a retried task sends every
    row to the same partition again.
    """
    return df.repartition(n).withColumn("partition_id", F.spark_partition_id())


def partition_by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Send each row to the partition the ``rule`` expression names (0 to ``n - 1``).

    The rule's value is the partition id itself, not hashed, so rows with
    rule 0 land in partition 0. Adds ``partition_id``.
    """
    return df.repartitionById(n, rule.cast("int")).withColumn("partition_id", F.spark_partition_id())


def key_modulo(key: str, divisor: int) -> Column:
    """Non-negative remainder of a key, the usual custom partitioning rule."""
    return F.pmod(F.col(key), F.lit(divisor))
