"""Alerts on carts that a customer has looked at without ordering, over live clicks and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.functions.columns import floor_div
from clickflow.streaming.carried import Clock
from clickflow.streaming.payment_sessions import VALID_MS

TABLES = ("web_clicks", "shop_orders")


class AbandonedCarts:
    """Finds cart views that neither an order nor another cart view of the user follows within ``wait_ms``.

    Takes cart views of ``web_clicks`` and rows of ``shop_orders`` (column
    ``input``). A row over ``disorder_ms`` older than the newest one of earlier
    batches of its own table, or without a valid time, goes unchanged to the output
    ``late_web_clicks`` or ``late_shop_orders``. Alerts are ``user_name,
    cart_ms``; each is published once, when no row that may still come can
    change it.
    """

    def __init__(self, wait_ms: int = 1_800_000, disorder_ms: int = 3_600_000):
        self.wait_ms, self.disorder_ms = wait_ms, disorder_ms

    def event_time(self) -> Column:
        return F.when(F.col("ts_ms").between(*VALID_MS), F.col("ts_ms"))

    def _late(self, clock: Clock) -> Column:
        late = self.event_time().isNull()
        for name, latest in clock.before.items():
            late = late | ((F.col("input") == name) & (F.col("ts_ms") < latest - self.disorder_ms))
        return late

    def set_aside(self, batch: DataFrame, clock: Clock) -> dict[str, DataFrame]:
        late = batch.where(self._late(clock))
        return {f"late_{name}": late.where(F.col("input") == name).select(schemas.TABLES[name].names) for name in TABLES}

    def update(self, batch: DataFrame, state: DataFrame | None, clock: Clock) -> DataFrame:
        is_order = F.col("input") == "shop_orders"
        moments = batch.where(~self._late(clock)).select("user_name", "ts_ms", (~is_order).alias("viewed"), is_order.alias("ordered"))
        if state is not None:
            moments = moments.unionByName(state.where("NOT closed").select(*moments.columns))
        moments = moments.groupBy("user_name", "ts_ms").agg(F.max("viewed").alias("viewed"), F.max("ordered").alias("ordered"))
        closed = F.lit(False)
        if len(clock.after) == len(TABLES):
            closed = F.col("ts_ms") + self.wait_ms < min(clock.after.values()) - self.disorder_ms
        followed = F.coalesce(F.col("next_ms") - F.col("ts_ms") <= self.wait_ms, F.lit(False))
        abandoned = F.col("viewed") & ~F.col("ordered") & ~followed
        return self._with_next(moments).select(
            "user_name", "ts_ms", "viewed", "ordered", abandoned.alias("abandoned"), closed.alias("closed")
        )

    def _with_next(self, moments: DataFrame) -> DataFrame:
        """Add ``next_ms``, the user's next moment if it is at most ``wait_ms`` later.

        Time is cut into cells of ``wait_ms``. What follows in time is in the same cell or
        the first moment of the next, so a busy user's moments spread over many tasks.
        """
        in_cells = moments.withColumn("cell", floor_div("ts_ms", self.wait_ms))
        first = in_cells.groupBy("user_name", "cell").agg(F.min("ts_ms").alias("ts_ms")).withColumn("cell", F.col("cell") - 1)
        in_time = Window.partitionBy("user_name", "cell").orderBy("ts_ms")
        both = in_cells.unionByName(first, allowMissingColumns=True)
        return both.withColumn("next_ms", F.lead("ts_ms").over(in_time)).where("viewed IS NOT NULL")

    def _alerts(self, moments: DataFrame) -> DataFrame:
        return moments.where("abandoned").select("user_name", F.col("ts_ms").alias("cart_ms"))

    def results(self, state: DataFrame) -> DataFrame:
        return self._alerts(state.where("closed"))

    def last_results(self, state: DataFrame) -> DataFrame:
        return self._alerts(state.where("NOT closed"))
