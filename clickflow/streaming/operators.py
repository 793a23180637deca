"""Streaming forms of the click jobs: event time, watermarks and stateful operators.

Each function takes streaming DataFrames and returns the streaming result to be
written in append mode: a window, join pair, co-group or session is emitted
once, when the watermark passes it, and its state is then dropped. Where the
batch form has a natural streaming equivalent (stateful aggregation, stream-
stream joins, session windows) Spark's own operator is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import space_pieces
from clickflow.streaming.bounded import END_OF_INPUT_MS


def ms(n: int) -> str:
    return f"{n} milliseconds"


def with_event_time(df: DataFrame, delay_ms: int, ts_col: str = "ts_ms") -> DataFrame:
    """Add ``ts`` (the UTC instant of ``ts_col``) and a watermark trailing it by ``delay_ms``."""
    return df.withColumn("ts", F.timestamp_millis(ts_col)).withWatermark("ts", ms(delay_ms))


def _bounds(window_col: str = "window"):
    return (
        F.unix_millis(F.col(f"{window_col}.start")).alias("window_start_ms"),
        F.unix_millis(F.col(f"{window_col}.end")).alias("window_end_ms"),
    )


def window_user_clicks(clicks: DataFrame, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Clicks per user and tumbling window: ``user_name, window_start_ms, window_end_ms, clicks``."""
    agg = with_event_time(clicks, delay_ms).groupBy("user_name", F.window("ts", ms(size_ms))).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return agg.select("user_name", *_bounds(), "clicks")


def _pv_uv(clicks: DataFrame, window, delay_ms: int) -> DataFrame:
    # Distinct aggregates are not incremental, so unique visitors are two
    # chained aggregates: per (window, user), then per window. Neither keeps a
    # window's set of users in one state row.
    per_user = with_event_time(clicks, delay_ms).groupBy(window, "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("window").agg(F.sum("n").alias("pv"), F.count("user_name").alias("uv"))


def window_uv(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Exact unique visitors per tumbling window: ``window_start_ms, window_end_ms, uv``."""
    return _pv_uv(clicks, F.window("ts", ms(size_ms)), delay_ms).select(*_bounds(), "uv")


def window_mean_time(clicks: DataFrame, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Integer mean event time per tumbling window: ``window_start_ms, window_end_ms, mean_ts_ms``."""
    agg = with_event_time(clicks, delay_ms).groupBy(F.window("ts", ms(size_ms))).agg(
        F.sum(F.pmod("ts_ms", F.lit(size_ms))).alias("s"), F.count("ts_ms").alias("n")
    )
    return agg.select(*_bounds(), (F.unix_millis("window.start") + F.expr("s div n")).alias("mean_ts_ms"))


def window_join(orders: DataFrame, clicks: DataFrame, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Orders and clicks of the same user in the same tumbling window, on two streams.

    Joining on the window lets Spark drop both sides' state once the watermark
    passes a window. Returns the batch window join's columns.
    """
    o = with_event_time(orders.select("order_id", "user_name", "ts_ms"), delay_ms).select(
        "order_id", F.col("user_name").alias("o_user"), F.col("ts_ms").alias("order_ts_ms"),
        F.window("ts", ms(size_ms)).alias("o_window"),
    )
    c = with_event_time(clicks.select("seq", "user_name", "ts_ms"), delay_ms).select(
        "seq", F.col("user_name").alias("c_user"), F.col("ts_ms").alias("click_ts_ms"),
        F.window("ts", ms(size_ms)).alias("c_window"),
    )
    joined = o.join(c, (o.o_user == c.c_user) & (o.o_window == c.c_window))
    return joined.select(
        "order_id", "seq", F.col("o_user").alias("user_name"),
        F.unix_millis("o_window.start").alias("window_start_ms"), "order_ts_ms", "click_ts_ms",
    )


def interval_join(
    orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000, upper_ms: int = 10_000, delay_ms: int = 15_000
) -> DataFrame:
    """Orders with the same user's clicks in ``[order + lower, order + upper]``, on two streams.

    As in the batch join, each click gets a time bucket as wide as the
    interval and each order the (at most two) buckets its interval touches,
    so the stream-stream join matches on ``(user, bucket)`` and a heavy user's
    state is probed one bucket at a time. The time bounds plus both
    watermarks let Spark drop old state.
    """
    width = max(1, upper_ms - lower_ms)
    o = with_event_time(orders.select("order_id", "user_name", "ts_ms"), delay_ms).select(
        "order_id",
        F.col("user_name").alias("o_user"),
        F.col("ts_ms").alias("order_ts_ms"),
        F.col("ts").alias("o_ts"),
        F.explode(
            F.sequence(
                F.floor((F.col("ts_ms") + lower_ms) / width).cast("long"),
                F.floor((F.col("ts_ms") + upper_ms) / width).cast("long"),
            )
        ).alias("o_bucket"),
    )
    c = with_event_time(clicks.select("seq", "user_name", "ts_ms", "url"), delay_ms).select(
        "seq",
        F.col("user_name").alias("c_user"),
        F.col("ts_ms").alias("click_ts_ms"),
        "url",
        F.col("ts").alias("c_ts"),
        F.floor(F.col("ts_ms") / width).cast("long").alias("c_bucket"),
    )
    cond = (
        (o.o_user == c.c_user)
        & (o.o_bucket == c.c_bucket)
        & (c.c_ts >= o.o_ts + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (c.c_ts <= o.o_ts + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return o.join(c, cond).select("order_id", "seq", F.col("o_user").alias("user_name"), "order_ts_ms", "click_ts_ms", "url")


def window_cogroup(orders: DataFrame, clicks: DataFrame, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Per user and window, sorted order ids and click seqs, each group emitted once when closed."""
    o = orders.select("user_name", "ts_ms", "order_id", F.lit(None).cast("long").alias("seq"))
    c = clicks.select("user_name", "ts_ms", F.lit(None).cast("string").alias("order_id"), "seq")
    # Each input has its own watermark, so one that runs ahead does not make the other late.
    both = with_event_time(o, delay_ms).unionByName(with_event_time(c, delay_ms))
    # Keep end-of-input markers (null user) until after the watermark: a filter
    # that does not mention the event-time column would be pushed below it.
    both = both.where(F.col("user_name").isNotNull() | (F.col("ts") >= F.timestamp_millis(F.lit(END_OF_INPUT_MS))))
    agg = both.groupBy("user_name", F.window("ts", ms(size_ms))).agg(
        F.collect_list("order_id").alias("o"), F.collect_list("seq").alias("c")
    )
    return agg.select(
        "user_name", *_bounds(), F.sort_array("o").alias("order_ids"), F.sort_array("c").alias("click_seqs")
    )


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Stream of the space-separated pieces of arriving lines (column ``word``)."""
    return lines.select(F.explode(space_pieces(value_col)).alias("word"))
