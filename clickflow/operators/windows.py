"""Event-time window aggregations over click records.

Windows are half-open ``[start, start + size)`` and aligned to the epoch. The
window start is plain integer arithmetic on ``ts_ms``, so grouping is an
ordinary hash aggregate with map-side combining: a busy window or a hot URL is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import col_of, window_start
from clickflow.operators.partitioning import by_key

# Log2 of the number of HyperLogLog buckets in the unique-visitor sketches:
# 2^14 buckets give a relative standard error of about 0.8 %.
HLL_LG_K = 14

# Sliding windows are counted in stretches of time this many times as long as a window.
STRETCH = 64


def with_window(df: DataFrame, size_ms: int, ts_col: str = "ts_ms") -> DataFrame:
    start = window_start(ts_col, size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", F.col("window_start_ms") + size_ms)


def with_sliding_windows(df: DataFrame, size_ms: int, slide_ms: int, ts_col: str = "ts_ms") -> DataFrame:
    """One row per (row, window) for windows ``[s, s + size)`` with ``s`` a multiple of ``slide``.

    Each row lies in ``ceil(size / slide)`` windows (fewer when ``size`` is not a
    multiple of ``slide`` and the row falls near an edge).
    """
    ts = col_of(ts_col)
    last = window_start(ts, slide_ms)
    first = last - F.lit(((size_ms - 1) // slide_ms) * slide_ms)
    starts = F.filter(F.sequence(first, last, F.lit(slide_ms).cast("long")), lambda s: s + size_ms > ts)
    return (
        df.withColumn("window_start_ms", F.explode(starts))
        .withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    )


def count_per_window(df: DataFrame, size_ms: int, keys: list[str], out: str) -> DataFrame:
    """Rows per key and tumbling window: ``*keys, window_start_ms, window_end_ms, out``."""
    return (
        with_window(df, size_ms)
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias(out))
    )


def url_view_count(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Views per URL and tumbling window: ``url, view_count, window_start_ms, window_end_ms``."""
    return count_per_window(clicks, size_ms, ["url"], "view_count").select(
        "url", "view_count", "window_start_ms", "window_end_ms"
    )


def window_user_clicks(clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Clicks per user and tumbling window: ``user_name, window_start_ms, window_end_ms, clicks``."""
    return count_per_window(clicks, size_ms, ["user_name"], "clicks")


def distinct_users(user: str | Column = "user_name") -> Column:
    """Exact number of distinct non-null users (nulls are not visitors)."""
    return F.count_distinct(col_of(user))


def window_uv(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Exact unique visitors per tumbling window: ``window_start_ms, window_end_ms, uv``.

    A single distinct aggregate is planned by Spark as an aggregate on
    ``(window, user)`` followed by a count per window, both partial, so no
    window's set of users is ever held in one place.
    """
    return (
        with_window(clicks, size_ms)
        .groupBy("window_start_ms", "window_end_ms")
        .agg(distinct_users().alias("uv"))
    )


def pv_uv(clicks: DataFrame, size_ms: int) -> DataFrame:
    """Page views and exact unique visitors per tumbling window."""
    return (
        with_window(clicks, size_ms)
        .groupBy("window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("pv"), distinct_users().alias("uv"))
    )


def sliding_pv_per_uv(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int = 2_000) -> DataFrame:
    """Views per visitor over sliding windows: ``window_start_ms, window_end_ms, pv, uv, pv_per_uv``.

    ``pv_per_uv`` is a double and null when a window has no named visitor.
    Clicks are first counted per user and pane, a time that lies whole in each
    window or outside it, so only those counts are copied to every window. All
    that concerns a user's windows of one longer stretch of time is done in one
    task: clicks are shuffled once, not once for each window, and a user with very
    many clicks is spread over the stretches.
    """
    pane = window_start("ts_ms", math.gcd(size_ms, slide_ms))
    stretch_ms = STRETCH * math.ceil(size_ms / slide_ms) * slide_ms
    # The first windows of a click may start in the stretch before its own.
    stretches = F.array_distinct(F.array(window_start(pane - (size_ms - 1), stretch_ms), window_start(pane, stretch_ms)))
    dealt = by_key(clicks.select("user_name", pane.alias("ts_ms"), F.explode(stretches).alias("stretch")), "user_name", "stretch")
    panes = dealt.groupBy("user_name", "stretch", "ts_ms").agg(F.count(F.lit(1)).alias("views"))
    users = (
        with_sliding_windows(panes, size_ms, slide_ms)
        .where(window_start("window_start_ms", stretch_ms) == F.col("stretch"))
        .groupBy("user_name", "stretch", "window_start_ms", "window_end_ms")
        .agg(F.sum("views").alias("views"))
    )
    agg = users.groupBy("window_start_ms", "window_end_ms").agg(F.sum("views").alias("pv"), F.count("user_name").alias("uv"))
    return agg.withColumn(
        "pv_per_uv", F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv"))
    )


def window_mean_time(clicks: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """Integer mean event time per tumbling window: ``floor(sum(ts_ms) / count)``.

    Offsets from the window start are summed, which stays exact and far from
    overflow however many clicks a window holds.
    """
    agg = (
        with_window(clicks.select("ts_ms"), size_ms)
        .groupBy("window_start_ms", "window_end_ms")
        .agg(F.sum(F.col("ts_ms") - F.col("window_start_ms")).alias("s"), F.count("ts_ms").alias("n"))
    )
    return agg.select(
        "window_start_ms",
        "window_end_ms",
        (F.col("window_start_ms") + F.expr("s div n")).alias("mean_ts_ms"),
    )


def uv_estimate(user: str | Column = "user_name", lg_k: int = HLL_LG_K) -> Column:
    """HyperLogLog estimate of distinct non-null users (mergeable, fixed memory)."""
    return _merged_estimate(F.hll_sketch_agg(col_of(user), lg_k))


def _merged_estimate(sketch: str | Column) -> Column:
    """Estimate of a sketch as a union: unlike that of a sketch just built, it does not depend on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def hourly_uv_sketches(clicks: DataFrame, keys: list[str], size_ms: int = 3_600_000, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of users per key and window (column ``sketch``).

    Sketches merge with ``hll_union_agg``, so hourly sketches roll up to days or
    across URLs without rereading clicks.
    """
    return (
        with_window(clicks, size_ms)
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.hll_sketch_agg("user_name", lg_k).alias("sketch"))
    )


def approx_uv(clicks: DataFrame, keys: list[str], size_ms: int = 3_600_000, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated unique visitors per key and window: ``*keys, window_start_ms, window_end_ms, uv_estimate``."""
    sketches = hourly_uv_sketches(clicks, keys, size_ms, lg_k)
    return sketches.select(
        *keys, "window_start_ms", "window_end_ms", _merged_estimate("sketch").alias("uv_estimate")
    )


def rollup_uv(sketches: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    """Estimated unique visitors per ``keys`` and coarser window, merged from finer sketches.

    ``sketches`` comes from ``hourly_uv_sketches``; ``size_ms`` must be a
    multiple of its window size. Merging sketches (``hll_union_agg``) gives
    the same estimate as sketching the clicks at the coarse grain directly,
    without reading them again. Returns ``*keys, window_start_ms,
    window_end_ms, uv_estimate``.
    """
    coarse = sketches.withColumn("window_start_ms", window_start("window_start_ms", size_ms))
    merged = coarse.groupBy(*keys, "window_start_ms").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
        _merged_estimate("sketch").alias("uv_estimate"),
    )


WindowFunction = Callable[[Iterator[pd.DataFrame]], int]


def distinct_user_count(batches: Iterator[pd.DataFrame]) -> int:
    """Window function: distinct non-null ``user_name`` values of a window's clicks."""
    seen: set[str] = set()
    for batch in batches:
        seen.update(batch["user_name"].to_numpy())
    seen.discard(None)
    return len(seen)


class _SortedGroups:
    """Walks Arrow batches sorted by a key column, one key's rows at a time.

    Run boundaries are found once per batch, so walking a batch is linear in
    its rows however many keys it holds.
    """

    def __init__(self, batches: Iterator[pd.DataFrame], key: str):
        self._batches = iter(batches)
        self._key = key
        self._frame: pd.DataFrame | None = None
        self._keys = np.empty(0)
        self._ends = np.empty(0, dtype=np.int64)
        self._pos = 0
        self._run = 0

    def _fill(self) -> bool:
        while self._frame is None or self._pos >= len(self._frame):
            nxt = next(self._batches, None)
            if nxt is None:
                return False
            if nxt.empty:
                continue
            self._frame = nxt.reset_index(drop=True)
            self._keys = self._frame[self._key].to_numpy()
            changes = np.flatnonzero(self._keys[1:] != self._keys[:-1]) + 1
            self._ends = np.append(changes, len(self._keys))
            self._pos, self._run = 0, 0
        return True

    def next_key(self):
        return self._keys[self._pos] if self._fill() else None

    def rows_of(self, key) -> Iterator[pd.DataFrame]:
        """Yield the current key's rows batch by batch, reading ahead only as needed."""
        while self._fill() and self._keys[self._pos] == key:
            end = int(self._ends[self._run])
            part = self._frame.iloc[self._pos:end]
            self._pos, self._run = end, self._run + 1
            yield part


def process_windows(
    clicks: DataFrame,
    fn: WindowFunction,
    size_ms: int = 10_000,
    columns: tuple[str, ...] = ("user_name",),
    result: str = "uv",
) -> DataFrame:
    """Hand all clicks of each tumbling window to ``fn`` and return its result.

    ``fn`` receives one window's clicks as an iterator of pandas batches
    (columns ``window_start_ms`` and ``columns``) and returns one integer,
    stored in ``result``. Returns ``window_start_ms, window_end_ms, result``.

    Windows are hash-partitioned and sorted within each partition, then one
    ``mapInPandas`` pass per partition walks the sorted Arrow batches and calls
    ``fn`` once per window. A busy window streams through ``fn`` batch by
    batch (memory is bounded by what ``fn`` keeps), and there is no per-group
    Python start-up cost, which dominates when windows are many and small.
    """
    windowed = with_window(clicks.select(*columns, "ts_ms"), size_ms).select("window_start_ms", *columns)
    partitions = windowed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    arranged = windowed.repartition(int(partitions), "window_start_ms").sortWithinPartitions("window_start_ms")

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = _SortedGroups(batches, "window_start_ms")
        starts, values = [], []
        while (key := groups.next_key()) is not None:
            rows = groups.rows_of(key)
            values.append(int(fn(rows)))
            for _ in rows:
                pass
            starts.append(int(key))
        if starts:
            yield pd.DataFrame(
                {"window_start_ms": starts, "window_end_ms": [s + size_ms for s in starts], result: values}
            )

    return arranged.mapInPandas(per_partition, schema=f"window_start_ms long, window_end_ms long, {result} long")
