"""A durable history of clicks, loaded in slices and laid out by day.

Each slice is stored under its own name as ``load=<name>/event_day=<day>`` with
one row per click in it. Loading a slice again replaces what it stored, so it
changes nothing, and a load costs the slice, not the history. A click delivered
in several slices is brought together when the history is read. Clicks whose
first delivery has no event time form the quarantine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.reports import event_day, first_deliveries

_STORED = (
    "channel string, click_id long, first_seq long, user_name string, url string, ts_ms long, deliveries long, "
    "load string, event_day long"
)


class ClickHistory(NamedTuple):
    clicks: DataFrame
    quarantine: DataFrame


def load_slice(deliveries: DataFrame, path: str, name: str) -> None:
    """Add the slice ``name`` to the history at ``path``.

    ``deliveries`` come from ``channel_clicks``. A delivery belongs to one slice only.
    """
    clicks = first_deliveries(deliveries).withColumn("event_day", event_day())
    # Few files for a quiet day, several for a busy one.
    by_day = clicks.hint("rebalance", F.col("event_day"))
    by_day.write.mode("overwrite").partitionBy("event_day").parquet(f"{path}/load={name}")


def read_history(spark: SparkSession, path: str) -> ClickHistory:
    """Every click once, and those without event time apart."""
    first = F.min(F.struct("first_seq", "user_name", "url", "ts_ms")).alias("first")
    clicks = (
        spark.read.schema(_STORED)
        .parquet(path)
        .groupBy("channel", "click_id")
        .agg(first, F.sum("deliveries").alias("deliveries"))
        .select("channel", "click_id", "first.*", event_day("first.ts_ms").alias("event_day"), "deliveries")
    )
    return ClickHistory(clicks.where("ts_ms is not null"), clicks.where("ts_ms is null"))
