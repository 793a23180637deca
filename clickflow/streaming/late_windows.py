"""Counts per key and tumbling window on a stream that corrects totals and hands late rows back.

The watermark of a batch is the largest event time of all earlier batches, less
the allowed disorder and 1 ms. A window publishes its first total when the
watermark passes its end. Rows that come later, but within the allowed
lateness, each publish a corrected total. Rows after that are set aside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import floor_div
from clickflow.operators.partitioning import by_key
from clickflow.operators.windows import STRETCH
from clickflow.streaming.carried import Clock

_LONG = range(-(1 << 63), 1 << 63)


def _long(value: int) -> Column:
    return F.lit(min(max(value, _LONG[0]), _LONG[-1])).cast("long")


class WindowTotals:
    """A stream's counts per ``key`` and window of ``size_ms``; rows need ``ts_ms``, any 64-bit time.

    Results are ``key, window_start_ms, window_end_ms, emission, view_count``:
    the emissions of a window are numbered from 1, and ``view_count`` rises by
    one from each to the next. Rows set aside keep all their columns and go to
    the output ``too_late``; rows without an event time go there as well.
    Windows are numbered by start, so that none lies outside the 64-bit range;
    a bound that does is null.
    """

    def __init__(self, key: str, size_ms: int, delay_ms: int, lateness_ms: int = 0):
        self.key, self.size_ms, self.delay_ms, self.lateness_ms = key, size_ms, delay_ms, lateness_ms

    def event_time(self) -> Column:
        return F.col("ts_ms")

    def _ended(self, latest: dict[str, int], lateness_ms: int = 0) -> Column:
        """True for windows that the watermark has passed by ``lateness_ms``."""
        if not latest:
            return F.lit(False)
        last = (min(latest.values()) - self.delay_ms - lateness_ms) // self.size_ms - 1
        return F.col("window") <= _long(last)

    def _with_window(self, batch: DataFrame) -> DataFrame:
        return batch.withColumn("window", floor_div("ts_ms", self.size_ms))

    def set_aside(self, batch: DataFrame, clock: Clock) -> dict[str, DataFrame]:
        late = F.col("window").isNull() | self._ended(clock.before, self.lateness_ms)
        return {"too_late": self._with_window(batch).where(late).drop("window", "input")}

    def update(self, batch: DataFrame, state: DataFrame | None, clock: Clock) -> DataFrame:
        kept = self._with_window(batch).where(F.col("window").isNotNull() & ~self._ended(clock.before, self.lateness_ms))
        late = self._ended(clock.before).cast("long")
        rows = kept.select(self.key, "window", (1 - late).alias("total"), F.lit(0).cast("long").alias("emitted"), late.alias("late"))
        if state is not None:
            # Both totals below hold once the results of the last batch are out.
            emitted = F.col("emitted") + F.col("late") + F.col("first").cast("long")
            known = state.where(~self._ended(clock.before, self.lateness_ms)).select(
                self.key, "window", (F.col("total") + F.col("late")).alias("total"), emitted.alias("emitted"), F.lit(0).cast("long").alias("late")
            )
            rows = rows.unionByName(known)
        totals = rows.groupBy(self.key, "window").agg(*(F.sum(name).alias(name) for name in ("total", "emitted", "late")))
        first = (F.col("emitted") + F.col("late") == 0) & self._ended(clock.after)
        return totals.withColumn("first", first)

    def _published(self, rows: DataFrame) -> DataFrame:
        size = F.lit(self.size_ms).cast("long")
        start = F.try_multiply("window", size)
        return rows.select(
            self.key, start.alias("window_start_ms"), F.try_add(start, size).alias("window_end_ms"), "emission", "view_count"
        )

    def results(self, state: DataFrame) -> DataFrame:
        first = state.where("first").select(self.key, "window", F.lit(1).cast("long").alias("emission"), F.col("total").alias("view_count"))
        late = state.where("late > 0").withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "late")))
        late = late.select(self.key, "window", (F.col("emitted") + F.col("n")).alias("emission"), (F.col("total") + F.col("n")).alias("view_count"))
        return self._published(first.unionByName(late))

    def last_results(self, state: DataFrame) -> DataFrame:
        silent = state.where("emitted + late = 0 AND NOT first")
        return self._published(silent.withColumns({"emission": F.lit(1).cast("long"), "view_count": F.col("total")}))


class LogWindowTotals(WindowTotals):
    """The same for parsed log lines; lines that did not parse go to the output ``rejects``."""

    def set_aside(self, batch: DataFrame, clock: Clock) -> dict[str, DataFrame]:
        clicks = batch.where(F.col("reason").isNull()).select("line_id", "user_name", "url", "ts_ms", "input")
        rejects = batch.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
        return super().set_aside(clicks, clock) | {"rejects": rejects}


class SlidingVisitors:
    """A stream's views and visitors in overlapping windows of ``size_ms``, one every ``slide_ms``.

    Clicks are counted per user and pane, a stretch of time that lies whole in
    each window or outside it. Only these counts are copied to the windows, and
    only when a window is published. A late click still counts in windows that
    are open; if all of its windows are closed, it goes to the output ``too_late``.
    """

    def __init__(self, size_ms: int, slide_ms: int, delay_ms: int = 0):
        self.size_ms, self.slide_ms, self.delay_ms = size_ms, slide_ms, delay_ms
        self.pane_ms = math.gcd(size_ms, slide_ms)
        # Windows that start in one stretch of time; those of a user are counted in one task.
        self.stretch = STRETCH * math.ceil(size_ms / slide_ms)

    def event_time(self) -> Column:
        return F.col("ts_ms")

    def _last_closed(self, latest: dict[str, int]) -> int:
        """The last window, numbered by start, that the watermark has passed."""
        return (min(latest.values()) - self.delay_ms - self.size_ms) // self.slide_ms if latest else _LONG[0]

    def _is_open(self, time: str | Column, clock: Clock) -> Column:
        return floor_div(time, self.slide_ms) > _long(self._last_closed(clock.before))

    def set_aside(self, batch: DataFrame, clock: Clock) -> dict[str, DataFrame]:
        return {"too_late": batch.where(~F.coalesce(self._is_open("ts_ms", clock), F.lit(False))).drop("input")}

    def update(self, batch: DataFrame, state: DataFrame | None, clock: Clock) -> DataFrame:
        pane = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(self.pane_ms))).alias("pane")
        views = batch.where(self._is_open("ts_ms", clock)).select("user_name", pane, F.lit(1).cast("long").alias("views"))
        if state is not None:
            views = views.unionByName(state.where(self._is_open("pane", clock)).select("user_name", "pane", "views"))
        closed = {"closed": _long(self._last_closed(clock.before)), "closing": _long(self._last_closed(clock.after))}
        totals = by_key(views, "user_name", "pane").groupBy("user_name", "pane").agg(F.sum("views").alias("views"))
        return totals.withColumns(closed)

    def _windows(self, state: DataFrame, after: Column, until: Column) -> DataFrame:
        """Views and visitors of the windows after one number and up to another."""
        first = floor_div(F.col("pane") + self.pane_ms - self.size_ms - 1, self.slide_ms) + 1
        first, last = F.greatest(first, after + 1), F.least(floor_div("pane", self.slide_ms), until)
        copies = state.withColumns({"first": first, "last": last}).where("first <= last")
        stretches = F.array_distinct(F.array(*(floor_div(window, self.stretch) for window in ("first", "last"))))
        dealt = by_key(copies.select("user_name", "views", "first", "last", F.explode(stretches).alias("stretch")), "user_name", "stretch")
        copies = dealt.select("user_name", "stretch", "views", F.explode(F.sequence("first", "last")).alias("window"))
        copies = copies.where(floor_div("window", self.stretch) == F.col("stretch"))
        users = copies.groupBy("user_name", "stretch", "window").agg(F.sum("views").alias("views"))
        totals = users.groupBy("window").agg(F.sum("views").alias("pv"), F.count("user_name").alias("uv"))
        start = F.col("window") * self.slide_ms
        return totals.select(
            start.alias("window_start_ms"),
            (start + self.size_ms).alias("window_end_ms"),
            "pv",
            "uv",
            F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv")).alias("pv_per_uv"),
        )

    def results(self, state: DataFrame) -> DataFrame:
        return self._windows(state, F.col("closed"), F.col("closing"))

    def last_results(self, state: DataFrame) -> DataFrame:
        return self._windows(state, F.col("closing"), F.lit(_LONG[-1]))
