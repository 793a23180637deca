"""Event-time watermarks, allowed lateness and late-row side outputs, in batch.

A bounded-disorder watermark in force before a record is the largest event
time of all earlier records, minus the disorder bound, minus 1 ms. A window
``[start, end)`` closes once that watermark reaches ``end - 1``; it stays open
for late rows (which correct its total) until the watermark reaches
``end - 1 + lateness``; anything later is handed to a side output instead of
being dropped.

Arrival order is global, so the watermark is a running maximum over the whole
input; it is computed with the two-level prefix scan, never with a window
over all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import floor_div, to_timestamp_ms
from clickflow.plans.prefix_scan import prefix_scan
from clickflow.plans.threshold_lookup import first_to_reach

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_latest_before(df: DataFrame, order: list[str], cuts: list[float] | None = None) -> DataFrame:
    """Add ``_latest``: the largest ``ts_ms`` of all earlier rows (null for the first row).

    Rows with a null ``ts_ms`` do not count. ``cuts`` are the ranges of the order
    column if already known (see ``order_cuts``).
    """
    return prefix_scan(df, order=order, aggregates={"_latest": ("max", F.col("ts_ms"))}, inclusive=False, cuts=cuts)


def _watermark(delay_ms: int) -> Column:
    """The watermark after ``_latest``; null where it would lie below the 64-bit range."""
    return F.try_subtract(F.col("_latest"), F.lit(delay_ms + 1).cast("long"))


def click_watermarks(clicks: DataFrame, delay_ms: int = 2_000, order: str = "seq") -> DataFrame:
    """Event time and bounded-disorder watermark per click: ``seq, ts_ms, ts, watermark_ms``."""
    marked = with_latest_before(clicks.select(order, "ts_ms"), [order])
    return marked.select(order, "ts_ms", to_timestamp_ms("ts_ms").alias("ts"), _watermark(delay_ms).alias("watermark_ms"))


def union_watermark(web: DataFrame, app: DataFrame, delay_ms: int = 2_000) -> DataFrame:
    """Merged watermark of two click streams, following the slower input.

    Rows are merged by ``seq`` (web before app on equal ``seq``). Each input's
    mark is the largest non-null ``ts_ms`` among its earlier merged rows, less
    the delay and 1 ms; the merged watermark is the smaller mark, null until
    both inputs have one. Returns ``channel, seq, watermark_ms``.
    """
    merged = web.select(F.lit("web").alias("channel"), F.lit(0).alias("_rank"), "seq", "ts_ms").unionByName(
        app.select(F.lit("app").alias("channel"), F.lit(1).alias("_rank"), "seq", "ts_ms")
    )
    scanned = prefix_scan(
        merged,
        order=["seq", "_rank"],
        inclusive=False,
        aggregates={
            "_web": ("max", F.when(F.col("_rank") == 0, F.col("ts_ms"))),
            "_app": ("max", F.when(F.col("_rank") == 1, F.col("ts_ms"))),
        },
    )
    mark = F.when(
        F.col("_web").isNotNull() & F.col("_app").isNotNull(), F.least("_web", "_app") - delay_ms - 1
    )
    return scanned.select("channel", "seq", mark.alias("watermark_ms"))


def classify_lateness(
    clicks: DataFrame,
    size_ms: int = 10_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 60_000,
    order: str = "line_id",
    cuts: list[float] | None = None,
) -> DataFrame:
    """Class of every row for its tumbling window: ``on_time``, ``late`` or ``too_late``.

    Adds ``window_start_ms, window_end_ms, watermark_ms, class``. A row older
    than the watermark is still on time while its window is open. Any 64-bit
    ``ts_ms`` is classed; a window start or end beyond that range is null.
    """
    ts = F.col("ts_ms")
    into_window = F.pmod(ts, F.lit(size_ms).cast("long"))

    def after_start(ms: int) -> Column:
        return F.try_add(ts, F.lit(ms) - into_window)

    def still_before(ms: int) -> Column:
        # A time beyond the 64-bit range (null) is after every row.
        return F.coalesce(F.col("_latest") < after_start(ms), F.lit(True)) & ts.isNotNull()

    cls = (
        F.when(F.col("_latest").isNull() | still_before(size_ms + delay_ms), F.lit(ON_TIME))
        .when(still_before(size_ms + delay_ms + lateness_ms), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return with_latest_before(clicks, [order], cuts).select(
        *clicks.columns,
        _watermark(delay_ms).alias("watermark_ms"),
        after_start(0).alias("window_start_ms"),
        after_start(size_ms).alias("window_end_ms"),
        cls.alias("class"),
    )


def corrected_counts(classified: DataFrame, key: str = "url") -> DataFrame:
    """Per key and window, rows classed on time or late: ``key, window_start_ms, window_end_ms, view_count``."""
    return (
        classified.where(F.col("class") != TOO_LATE)
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def too_late_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows that came after their window's allowed lateness."""
    return classified.where(F.col("class") == TOO_LATE).select("line_id", "user_name", "url", "ts_ms")


def lateness_emissions(
    classified: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000, key: str = "url", order: str = "line_id"
) -> DataFrame:
    """Every result a lateness-aware windowed count emits, with the row that triggered it.

    * ``fire``: a window holding on-time rows fires at the first row that pushes
      the watermark to its end, i.e. the first row (in arrival order) with
      ``ts_ms >= window_end + delay``, with its on-time count;
    * ``late``: each late row re-emits its window's corrected total;
    * ``final``: windows still open at the end of input fire with no trigger.

    Returns ``trigger_line_id, key, window_start_ms, window_end_ms, view_count, kind``.
    """
    classified = classified.withColumn("_cell", floor_div("ts_ms", size_ms))
    on_time = (
        classified.where(F.col("class") == ON_TIME)
        .groupBy(key, "_cell", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("on_time_count"))
    )
    # The last window whose end lies at least the delay before the row.
    closed = floor_div(F.try_subtract(F.col("ts_ms"), F.lit(delay_ms).cast("long")), size_ms) - 1
    triggers = first_to_reach(classified, closed, order, on_time.select("_cell").distinct(), out="_trigger")
    fired = on_time.join(triggers, "_cell", "left").select(
        F.col("_trigger").alias("trigger_line_id"),
        key,
        "window_start_ms",
        "window_end_ms",
        F.col("on_time_count").alias("view_count"),
        F.when(F.col("_trigger").isNull(), F.lit("final")).otherwise(F.lit("fire")).alias("kind"),
    )
    # All on-time rows of a window precede its late rows (a late row needs the
    # watermark past the window end, which is when the window fired), so a
    # late row's total is the on-time count plus the late rows so far.
    per_window = Window.partitionBy(key, "_cell").orderBy(order)
    late = (
        classified.where(F.col("class") == LATE)
        .select(order, key, "_cell", "window_start_ms", "window_end_ms", F.row_number().over(per_window).alias("_n"))
        .join(on_time.select(key, "_cell", "on_time_count"), [key, "_cell"], "left")
        .select(
            F.col(order).alias("trigger_line_id"),
            key,
            "window_start_ms",
            "window_end_ms",
            (F.coalesce("on_time_count", F.lit(0)) + F.col("_n")).alias("view_count"),
            F.lit("late").alias("kind"),
        )
    )
    return fired.unionByName(late)
