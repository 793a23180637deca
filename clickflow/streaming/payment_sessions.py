"""Payment reconciliation on two live streams that loses no payment.

An order's payments more than the timeout apart do not touch each other, so its
history falls into sessions. A session is reconciled by the rules of the batch
job once no payment that may still come can belong to it, and then forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.operators.reconcile import APP_SIDE, THIRD_SIDE, reconcile_events
from clickflow.streaming.carried import Clock

# Years 1 to 9999, which a timestamp can hold.
VALID_MS = (-62_135_596_800_000, 253_402_300_799_999)
TABLES = {"app_payments": APP_SIDE, "gateway_payments": THIRD_SIDE}


class PaymentSessions:
    """Reconciles payments of ``app_payments`` and ``gateway_payments`` (column ``input``) by order.

    A payment over ``disorder_ms`` older than the newest one of earlier batches
    of its own table is set aside, as is one without a valid time: it goes unchanged
    to the output ``late_app_payments`` or ``late_gateway_payments``. All others
    are reconciled just as the batch job would, even if one table is read far
    ahead of the other. Results are ``order_id, outcome, app_ts_ms, third_ts_ms``.
    """

    def __init__(self, timeout_ms: int = 5_000, disorder_ms: int = 3_600_000):
        self.timeout_ms, self.disorder_ms = timeout_ms, disorder_ms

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
        side = F.when(F.col("input") == "app_payments", APP_SIDE).otherwise(THIRD_SIDE)
        events = batch.where(~self._late(clock)).select("order_id", "ts_ms", side.alias("side"))
        if state is not None:
            waiting = state.where(~F.col("closed")).select("order_id", F.explode("events").alias("event")).select("order_id", "event.*")
            events = events.unionByName(waiting)
        sessions = events.groupBy(
            "order_id", F.session_window(F.timestamp_millis("ts_ms"), f"{self.timeout_ms + 1} milliseconds").alias("session")
        ).agg(F.array_sort(F.collect_list(F.struct("ts_ms", "side"))).alias("events"))
        # No payment before this time can still come; with a silent table, any may.
        closed = F.lit(False)
        if len(clock.after) == len(TABLES):
            earliest = min(clock.after.values()) - self.disorder_ms
            closed = F.element_at("events", -1)["ts_ms"] + self.timeout_ms < earliest
        return sessions.select("order_id", "events", closed.alias("closed"))

    def _outcomes(self, sessions: DataFrame) -> DataFrame:
        outcome = F.explode(reconcile_events(F.col("events"), self.timeout_ms)).alias("o")
        return sessions.select("order_id", outcome).select("order_id", "o.outcome", "o.app_ts_ms", "o.third_ts_ms")

    def results(self, state: DataFrame) -> DataFrame:
        return self._outcomes(state.where("closed"))

    def last_results(self, state: DataFrame) -> DataFrame:
        return self._outcomes(state.where("NOT closed"))
