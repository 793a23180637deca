"""Time-bounded joins between orders and clicks (or any two keyed event tables).

Every join here is an equi-join on the key *and* a time bucket, never on the
key alone: a heavy user (such as a crawler account) would otherwise make one
join task compare all of its orders with all of its clicks. Time buckets
bound each join group to the rows of one key in one short time range, and
Spark picks sort-merge or (with adaptive execution, from the measured size)
broadcast for each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import window_start


def _windowed(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_start_ms", window_start("ts_ms", size_ms))


def window_join(orders: DataFrame, clicks: DataFrame, size_ms: int = 5_000, how: str = "inner") -> DataFrame:
    """Pair orders and clicks of the same user in the same tumbling window.

    ``orders``: ``order_id, user_name, ts_ms``; ``clicks``: ``seq, user_name,
    ts_ms``. Returns ``order_id, seq, user_name, window_start_ms, order_ts_ms,
    click_ts_ms``. With ``how="full"`` unmatched rows of either side appear
    once with the other side null; the key and window come from whichever
    side is present. A null user never matches.
    """
    o = _windowed(orders.select("order_id", "user_name", "ts_ms"), size_ms).select(
        "order_id",
        F.col("user_name").alias("o_user"),
        F.col("window_start_ms").alias("o_window"),
        F.col("ts_ms").alias("order_ts_ms"),
    )
    c = _windowed(clicks.select("seq", "user_name", "ts_ms"), size_ms).select(
        "seq",
        F.col("user_name").alias("c_user"),
        F.col("window_start_ms").alias("c_window"),
        F.col("ts_ms").alias("click_ts_ms"),
    )
    joined = o.join(c, (o.o_user == c.c_user) & (o.o_window == c.c_window), how)
    return joined.select(
        "order_id",
        "seq",
        F.coalesce("o_user", "c_user").alias("user_name"),
        F.coalesce("o_window", "c_window").alias("window_start_ms"),
        "order_ts_ms",
        "click_ts_ms",
    )


def _interval_pairs(orders: DataFrame, clicks: DataFrame, lower_ms: int, upper_ms: int, how: str) -> DataFrame:
    if upper_ms < lower_ms:
        raise ValueError("upper bound must not be below the lower bound")
    width = max(1, upper_ms - lower_ms)
    # Each click lies in one bucket; each order's interval touches at most
    # two buckets of that width, so every pair is found exactly once.
    o = orders.select(
        "order_id",
        F.col("user_name").alias("o_user"),
        F.col("ts_ms").alias("order_ts_ms"),
        F.explode(
            F.sequence(
                F.floor((F.col("ts_ms") + lower_ms) / width).cast("long"),
                F.floor((F.col("ts_ms") + upper_ms) / width).cast("long"),
            )
        ).alias("o_bucket"),
    )
    c = clicks.select(
        "seq",
        F.col("user_name").alias("c_user"),
        F.col("ts_ms").alias("click_ts_ms"),
        "url",
        F.floor(F.col("ts_ms") / width).cast("long").alias("c_bucket"),
    )
    cond = (
        (o.o_user == c.c_user)
        & (o.o_bucket == c.c_bucket)
        & (c.click_ts_ms >= o.order_ts_ms + lower_ms)
        & (c.click_ts_ms <= o.order_ts_ms + upper_ms)
    )
    return o.join(c, cond, how)


def interval_join(orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000, upper_ms: int = 10_000) -> DataFrame:
    """Pair each order with the same user's clicks in ``[order + lower, order + upper]``.

    Both ends are inclusive. Returns ``order_id, seq, user_name, order_ts_ms,
    click_ts_ms, url``.
    """
    pairs = _interval_pairs(orders, clicks, lower_ms, upper_ms, "inner")
    return pairs.select(
        "order_id", "seq", F.col("o_user").alias("user_name"), "order_ts_ms", "click_ts_ms", "url"
    )


def order_click_attribution(
    orders: DataFrame, clicks: DataFrame, lower_ms: int = -5_000, upper_ms: int = 10_000
) -> DataFrame:
    """For every order, the number of the user's clicks in its interval (zero included).

    Returns ``order_id, user_name, ts_ms, clicks``; one row per order row.
    """
    pairs = _interval_pairs(orders, clicks, lower_ms, upper_ms, "left")
    return pairs.groupBy("order_id", "o_user", "order_ts_ms").agg(F.count("seq").alias("clicks")).select(
        "order_id", F.col("o_user").alias("user_name"), F.col("order_ts_ms").alias("ts_ms"), "clicks"
    )


def window_cogroup(orders: DataFrame, clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Per user and tumbling window, both sides' rows as two sorted lists.

    Returns ``user_name, window_start_ms, window_end_ms, order_ids, click_seqs``;
    either list may be empty. Rows with a null user are left out. The two
    sides are tagged and unioned so one shuffle groups them.
    """
    o = orders.where(F.col("user_name").isNotNull()).select(
        "user_name", "ts_ms", F.col("order_id"), F.lit(None).cast("long").alias("seq")
    )
    c = clicks.where(F.col("user_name").isNotNull()).select(
        "user_name", "ts_ms", F.lit(None).cast("string").alias("order_id"), F.col("seq")
    )
    both = _windowed(o.unionByName(c), size_ms)
    return both.groupBy("user_name", "window_start_ms").agg(
        (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
        F.sort_array(F.collect_list("order_id")).alias("order_ids"),
        F.sort_array(F.collect_list("seq")).alias("click_seqs"),
    )
