"""Reports over whole visits, days and orders, built from clicks, orders and payments.

Every report first shrinks its input with a map-side combined aggregate (a row
per click, user and stretch of time, or page and stretch of time), so a crawler
account or a very popular page costs a few small rows in later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import floor_div, window_start
from clickflow.operators.lateness import with_latest_before
from clickflow.operators.user_functions import Aggregate, aggregate_with
from clickflow.operators.windows import with_sliding_windows
from clickflow.plans.prefix_scan import prefix_scan

DAY_MS = 86_400_000


def event_day(ts_ms: str | Column = "ts_ms") -> Column:
    """Whole UTC days since the epoch."""
    return floor_div(ts_ms, DAY_MS)


def channel_clicks(web: DataFrame, app: DataFrame) -> DataFrame:
    """Deliveries of both channels: ``channel, click_id, seq, user_name, url, ts_ms``."""
    columns = ["click_id", "seq", "user_name", "url", "ts_ms"]
    return web.select(F.lit("web").alias("channel"), *columns).unionByName(
        app.select(F.lit("app").alias("channel"), *columns)
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each click once, as it was first delivered, with its number of deliveries.

    Returns ``channel, click_id, first_seq, user_name, url, ts_ms, deliveries``;
    the same ``click_id`` in two channels is two clicks.
    """
    first = F.min(F.struct("seq", "user_name", "url", "ts_ms")).alias("first")
    return (
        deliveries.groupBy("channel", "click_id")
        .agg(first, F.count(F.lit(1)).alias("deliveries"))
        .select("channel", "click_id", F.col("first.seq").alias("first_seq"), "first.user_name", "first.url", "first.ts_ms", "deliveries")
    )


def visits(clicks: DataFrame, orders: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Every user's visits: runs of clicks and orders at most ``gap_ms`` apart.

    ``clicks`` come from ``first_deliveries``; those without user or time are left
    out. Activities of a user in one cell of ``gap_ms + 1`` are never further apart
    than the gap, so they are combined before visits are told apart: a user has
    one row per cell at most, however many clicks they make.
    """
    clicks = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    app_last = (F.col("channel") == "app").cast("int").alias("app")
    clicks = clicks.select(
        "user_name",
        "ts_ms",
        F.struct("ts_ms", "first_seq", app_last, "url").alias("click"),
        F.lit(0).alias("orders"),
        F.lit(0).cast("long").alias("order_cents"),
    )
    placed = orders.select(
        "user_name", "ts_ms", F.lit(1).alias("orders"), F.coalesce("total_cents", F.lit(0)).alias("order_cents")
    )
    totals = [F.sum(name).alias(name) for name in ("orders", "order_cents")]
    cells = (
        clicks.unionByName(placed, allowMissingColumns=True)
        .groupBy("user_name", floor_div("ts_ms", gap_ms + 1).alias("cell"))
        .agg(
            F.min("ts_ms").alias("start"),
            F.max("ts_ms").alias("end"),
            F.count("click").alias("clicks"),
            F.min("click").alias("entry"),
            F.max("click").alias("exit"),
            *totals,
        )
    )
    in_time = Window.partitionBy("user_name").orderBy("cell")
    starts = F.coalesce(F.col("start") - F.lag("end").over(in_time) > gap_ms, F.lit(True))
    visit = F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        cells.withColumn("starts", starts.cast("int"))
        .withColumn("visit", visit)
        .groupBy("user_name", "visit")
        .agg(
            F.min("start").alias("visit_start_ms"),
            F.max("end").alias("visit_end_ms"),
            F.sum("clicks").alias("clicks"),
            *totals,
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
        )
        .select(
            "user_name", "visit_start_ms", "visit_end_ms", "clicks", "orders", "order_cents",
            F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"),
        )
    )


def conversion_funnel(
    clicks: DataFrame, orders: DataFrame, product_prefix: str = "./prod?id=", cart_url: str = "./cart"
) -> DataFrame:
    """Per day, how many users visit, then view a product, then open the cart, then order.

    Returns ``event_day, visitors, viewers, cart_users, buyers``. A step counts
    when it happens at or after the one before it on the same day.
    """
    keys = ["event_day", "user_name"]
    clicks = clicks.where(F.col("user_name").isNotNull()).select(event_day().alias("event_day"), "user_name", "url", "ts_ms")
    viewed = F.min(F.when(F.col("url").startswith(product_prefix), F.col("ts_ms"))).alias("viewed")
    users = clicks.groupBy(*keys).agg(viewed)
    # A user opens the cart rarely within one millisecond, but a page that reloads itself may.
    carts = clicks.where(F.col("url") == cart_url).select(*keys, "ts_ms").distinct()
    carts = carts.join(users, keys).where("ts_ms >= viewed").groupBy(*keys).agg(F.min("ts_ms").alias("in_cart"))
    bought = orders.groupBy(event_day().alias("event_day"), "user_name").agg(F.max("ts_ms").alias("ordered"))
    return (
        users.join(carts, keys, "left")
        .join(bought, keys, "left")
        .groupBy("event_day")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count("viewed").alias("viewers"),
            F.count("in_cart").alias("cart_users"),
            F.count_if(F.col("ordered") >= F.col("in_cart")).alias("buyers"),
        )
    )


def settle_payments(orders: DataFrame, app: DataFrame, gateway: DataFrame) -> DataFrame:
    """What the app took and the payment provider confirmed for each order.

    Returns ``order_id, ordered, app_cents, gateway_cents, outcome`` for every
    order in any table. Payments delivered again verbatim count once. Outcomes:
    ``unpaid``, ``unconfirmed``, ``unclaimed`` (confirmed, but not in the app),
    ``unknown`` (a confirmed amount is missing), ``settled`` and ``differs``.
    """

    def side(rows: DataFrame, name: str, counts: Column, cents: Column) -> DataFrame:
        return rows.select("order_id", F.lit(name).alias("side"), counts.alias("counts"), cents.alias("cents"))

    yes, none = F.lit(True), F.lit(None).cast("long")
    confirmed = F.coalesce(F.lower("status") == "success", F.lit(False))
    rows = (
        side(orders, "order", yes, none)
        .unionByName(side(app.distinct(), "app", yes, F.col("amount_cents")))
        .unionByName(side(gateway.distinct(), "gateway", confirmed, F.col("amount_cents")))
    )
    is_app, is_gateway = F.col("side") == "app", (F.col("side") == "gateway") & F.col("counts")
    totals = rows.groupBy("order_id").agg(
        F.max(F.col("side") == "order").alias("ordered"),
        F.sum(F.when(is_app, F.col("cents"))).alias("app_cents"),
        F.sum(F.when(is_gateway, F.col("cents"))).alias("confirmed_cents"),
        F.count_if(is_app).alias("taken"),
        F.count_if(is_gateway).alias("confirmed"),
        F.count_if(is_gateway & F.col("cents").isNull()).alias("missing"),
    )
    totals = totals.withColumn("gateway_cents", F.when(F.col("missing") == 0, F.col("confirmed_cents")))
    outcome = (
        F.when((F.col("taken") == 0) & (F.col("confirmed") == 0), "unpaid")
        .when(F.col("confirmed") == 0, "unconfirmed")
        .when(F.col("taken") == 0, "unclaimed")
        .when(F.col("gateway_cents").isNull(), "unknown")
        .when(F.col("app_cents") == F.col("gateway_cents"), "settled")
        .otherwise("differs")
    )
    return totals.select("order_id", "ordered", "app_cents", "gateway_cents", outcome.alias("outcome"))


def hot_pages(clicks: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 300_000, places: int = 10) -> DataFrame:
    """The most viewed pages of each sliding window: ``window_start_ms, window_end_ms, place, url, view_count``.

    Pages with equal views share a place and all stay. ``size_ms`` must be a
    multiple of ``slide_ms``: views are counted once per slide and page, and only
    those counts are copied to the windows.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    views = clicks.where(F.col("url").isNotNull()).groupBy("url", window_start("ts_ms", slide_ms).alias("ts_ms")).count()
    views = (
        with_sliding_windows(views, size_ms, slide_ms)
        .groupBy("window_start_ms", "window_end_ms", "url")
        .agg(F.sum("count").alias("view_count"))
    )
    place = F.rank().over(Window.partitionBy("window_start_ms").orderBy(F.desc("view_count")))
    return views.withColumn("place", place).where(F.col("place") <= places).select(
        "window_start_ms", "window_end_ms", F.col("place").cast("long").alias("place"), "url", "view_count"
    )


def delay_for_share(
    clicks: DataFrame, permille: tuple[int, ...] = (900, 990, 999, 1000), size_ms: int = 10_000, order: str = "seq"
) -> DataFrame:
    """The smallest watermark delay with which a share of clicks reaches its window in time.

    Returns ``keep_permille, delay_ms, late_clicks``. The delay that a click
    needs follows from the largest event time before it in ``order``; a count of
    clicks for each needed delay then answers every share.
    """
    total = clicks.count()
    late_by = F.col("_latest") - (window_start("ts_ms", size_ms) + size_ms) + 1
    needed = with_latest_before(clicks.select(order, "ts_ms"), [order]).select(
        F.greatest(F.coalesce(late_by, F.lit(0)), F.lit(0)).cast("long").alias("delay_ms")
    )
    counts = needed.groupBy("delay_ms").count()
    within = prefix_scan(counts, order=["delay_ms"], aggregates={"within": ("sum", F.col("count"))})
    share = F.explode(F.array(*[F.lit(p) for p in permille])).alias("keep_permille")
    return (
        within.select("delay_ms", "within", share)
        .where(F.col("within") * 1000 >= F.col("keep_permille") * F.lit(total).cast("long"))
        .groupBy("keep_permille")
        .agg(F.min("delay_ms").alias("delay_ms"), (F.lit(total).cast("long") - F.min("within")).alias("late_clicks"))
    )


def crawler_accounts(clicks: DataFrame, busy_clicks: int = 20, busy_share: float = 0.5) -> DataFrame:
    """Accounts that click at a pace no person keeps up.

    A minute with ``busy_clicks`` clicks or more is busy. People have such a
    minute now and then; an account that makes at least ``busy_share`` of its
    clicks in them is a crawler. ``clicks`` come from ``first_deliveries``, so
    redeliveries do not make an account look busy. Returns ``user_name, clicks,
    busy_minutes, peak_minute_clicks, busy_share``.
    """
    known = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    minutes = known.groupBy("user_name", floor_div("ts_ms", 60_000).alias("minute")).count()
    busy = F.col("count") >= busy_clicks
    return (
        minutes.groupBy("user_name")
        .agg(
            F.sum("count").alias("clicks"),
            F.count_if(busy).alias("busy_minutes"),
            F.max("count").alias("peak_minute_clicks"),
            (F.sum(F.when(busy, F.col("count")).otherwise(0)) / F.sum("count")).alias("busy_share"),
        )
        .where(F.col("busy_share") >= busy_share)
    )


def covered_time(span_ms: int, ts_ms: str = "ts_ms") -> Aggregate:
    """The total time within ``span_ms`` after any row, as an aggregate. Its partial results are spans that do not touch."""

    def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged

    return Aggregate(
        create=list,
        add=lambda spans, rows: union(spans + [(ts, ts + span_ms) for ts in rows[ts_ms]]),
        merge=lambda one, other: union(one + other),
        finish=lambda spans: sum(end - start for start, end in spans),
    )


def active_time(clicks: DataFrame, span_ms: int = 30_000) -> DataFrame:
    """How long each user was active on each day: ``user_name, event_day, active_ms``.

    A click makes its user active for ``span_ms``; time in several spans counts
    once, and a span past midnight belongs to the day of its click.
    """
    timed = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    by_day = timed.select("user_name", event_day().alias("event_day"), "ts_ms")
    return aggregate_with(by_day, ["user_name", "event_day"], covered_time(span_ms), "active_ms long")
