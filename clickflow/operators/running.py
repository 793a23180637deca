"""Running per-key aggregates: what a keyed stream emits after every record.

Each function takes rows with a unique order column and returns one row per
input row with the aggregate over the key's rows up to and including it. Null
keys form one key. All of them run on the two-level prefix scan, so a hot key
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.plans.prefix_scan import prefix_scan


def running_count(df: DataFrame, key: str, order: str = "seq", out: str = "clicks") -> DataFrame:
    """Number of rows of the key so far, this one included."""
    return prefix_scan(df, keys=[key], order=[order], aggregates={out: ("sum", F.lit(1).cast("long"))})


def running_max(df: DataFrame, key: str = "user_name", order: str = "seq") -> DataFrame:
    """Latest event time of the key so far, other fields kept from its first row.

    Returns ``seq, user_name, url, max_ts_ms``: only the maximum advances; the
    url stays that of the key's first row (smallest ``order``).
    """
    scanned = prefix_scan(
        df,
        keys=[key],
        order=[order],
        aggregates={
            "max_ts_ms": ("max", F.col("ts_ms")),
            "_first": ("min", F.struct(F.col(order).alias("o"), F.col("url").alias("url"))),
        },
    )
    return scanned.select(order, key, F.col("_first.url").alias("url"), "max_ts_ms")


def running_max_by(df: DataFrame, key: str = "user_name", order: str = "seq") -> DataFrame:
    """The whole row holding the key's largest event time so far; the earlier row wins a tie.

    Returns ``seq, user_name, best_seq, url, ts_ms``.
    """
    scanned = prefix_scan(
        df,
        keys=[key],
        order=[order],
        aggregates={
            "_best": (
                "max",
                F.struct(
                    F.col("ts_ms").alias("ts_ms"),
                    (-F.col(order)).alias("neg_order"),
                    F.col(order).alias("best"),
                    F.col("url").alias("url"),
                ),
            )
        },
    )
    return scanned.select(
        order,
        key,
        F.col("_best.best").alias("best_seq"),
        F.col("_best.url").alias("url"),
        F.col("_best.ts_ms").alias("ts_ms"),
    )


def running_leader(
    counts: DataFrame, key: str = "user_name", order: str = "seq", count_col: str = "clicks", cuts: list[float] | None = None
) -> DataFrame:
    """Running leader over running per-key counts, in ``order``.

    The leader starts as the first row; each later row replaces it unless the
    leader's count is strictly greater. That is the row with the largest
    ``(count, order)`` so far, so it is a global running maximum of a struct.
    Returns ``seq, leader_user, leader_clicks``. Pass ``cuts`` of the order
    column from the raw clicks to avoid computing the counts once more just
    to measure the ranges.
    """
    scanned = prefix_scan(
        counts,
        cuts=cuts,
        order=[order],
        aggregates={
            "_lead": (
                "max",
                F.struct(F.col(count_col).alias("n"), F.col(order).alias("o"), F.col(key).alias("k")),
            )
        },
    )
    return scanned.select(order, F.col("_lead.k").alias("leader_user"), F.col("_lead.n").alias("leader_clicks"))


def key_totals(df: DataFrame, key: str = "user_name", order: str = "seq", out: str = "clicks") -> DataFrame:
    """Final per-key count and the key's last order value (a partial aggregate)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out), F.max(order).alias("last_" + order))


def most_active(df: DataFrame, key: str = "user_name", order: str = "seq", out: str = "clicks") -> DataFrame:
    """The key with the most rows; on a tie the key whose last row is newest.

    This is where the running leader ends after all rows. A single global
    ``max`` over a struct, computed as partial aggregates, so no sort and no
    single-task window over the data.
    """
    totals = key_totals(df, key, order, out)
    best = totals.agg(
        F.max(F.struct(F.col(out).alias("n"), F.col("last_" + order).alias("o"), F.col(key).alias("k"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(F.col("b.k").alias(key), F.col("b.n").alias(out))
