"""Reconciliation of app payments against third-party payment callbacks.

Rules, per order id, over both sides' events in time order (app first on
equal times):

* before a row, every pending deadline earlier than its time fires; a firing
  deadline raises an alert for whatever row is waiting (``missing_third`` for a
  waiting app payment, ``missing_app`` for a waiting callback) and clears it;
* a row whose other side is waiting is ``matched`` with it and clears it;
* otherwise it waits, replacing a waiting row of its own side, and sets a
  deadline at its time + timeout. Deadlines are never cancelled;
* at the end all remaining deadlines fire.

Batch plan: once an order's events are more than ``timeout`` apart, every
deadline has fired and the state is empty, so an order's history splits into
independent sessions (``session_window`` with a gap of ``timeout + 1`` ms).
Each session's events are sorted and folded through the rules with Spark's
``aggregate`` higher-order function, in the JVM. A busy order id is thereby cut
into many small groups instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED, MISSING_THIRD, MISSING_APP = "matched", "missing_third", "missing_app"
APP_SIDE, THIRD_SIDE = 0, 1

_OUTCOME = "struct<outcome:string,app_ts_ms:bigint,third_ts_ms:bigint>"


def tagged_payments(app: DataFrame, third: DataFrame) -> DataFrame:
    """Both sides as ``order_id, ts_ms, side`` (0 = app, 1 = third party)."""
    return app.select("order_id", "ts_ms", F.lit(APP_SIDE).alias("side")).unionByName(
        third.select("order_id", "ts_ms", F.lit(THIRD_SIDE).alias("side"))
    )


def _alert(state: Column) -> Column:
    waiting_app = state["w_side"] == APP_SIDE
    return F.struct(
        F.when(waiting_app, F.lit(MISSING_THIRD)).otherwise(F.lit(MISSING_APP)).alias("outcome"),
        F.when(waiting_app, state["w_ts"]).alias("app_ts_ms"),
        F.when(~waiting_app, state["w_ts"]).alias("third_ts_ms"),
    )


def _step(timeout_ms: int):
    def step(state: Column, event: Column) -> Column:
        ts, side = event["ts_ms"], event["side"]
        # 1. Deadlines earlier than this row fire; the first one alerts on the
        #    waiting row and clears it, the rest find nothing waiting.
        fire = F.exists(state["dls"], lambda d: d < ts)
        out = F.when(fire & state["w_side"].isNotNull(), F.array_append(state["out"], _alert(state))).otherwise(
            state["out"]
        )
        w_side = F.when(fire, F.lit(None).cast("int")).otherwise(state["w_side"])
        w_ts = F.when(fire, F.lit(None).cast("long")).otherwise(state["w_ts"])
        dls = F.when(fire, F.filter(state["dls"], lambda d: d >= ts)).otherwise(state["dls"])
        # 2. Match the other side if it waits, else wait with a new deadline.
        match = w_side.isNotNull() & (w_side != side)
        matched = F.struct(
            F.lit(MATCHED).alias("outcome"),
            F.when(side == APP_SIDE, ts).otherwise(w_ts).alias("app_ts_ms"),
            F.when(side == THIRD_SIDE, ts).otherwise(w_ts).alias("third_ts_ms"),
        )
        return F.struct(
            F.when(match, F.lit(None).cast("int")).otherwise(side).alias("w_side"),
            F.when(match, F.lit(None).cast("long")).otherwise(ts).alias("w_ts"),
            F.when(match, dls).otherwise(F.array_append(dls, ts + F.lit(timeout_ms))).alias("dls"),
            F.when(match, F.array_append(out, matched)).otherwise(out).alias("out"),
        )

    return step


def _finish(state: Column) -> Column:
    # Remaining deadlines fire at the end; a waiting row always has one.
    return F.when(state["w_side"].isNotNull(), F.array_append(state["out"], _alert(state))).otherwise(state["out"])


def reconcile_events(events: Column, timeout_ms: int) -> Column:
    """Outcomes of one order's time-sorted ``struct<ts_ms, side>`` events, as an array."""
    start = F.struct(
        F.lit(None).cast("int").alias("w_side"),
        F.lit(None).cast("long").alias("w_ts"),
        F.array().cast("array<bigint>").alias("dls"),
        F.array().cast(f"array<{_OUTCOME}>").alias("out"),
    )
    return F.aggregate(events, start, _step(timeout_ms), _finish)


def reconcile_payments(app: DataFrame, third: DataFrame, timeout_ms: int = 5_000) -> DataFrame:
    """Outcomes of reconciling the two payment sides: ``order_id, outcome, app_ts_ms, third_ts_ms``.

    ``app`` and ``third`` need ``order_id, ts_ms``; status and amounts are not
    compared. A gap of exactly ``timeout_ms`` still matches.
    """
    events = tagged_payments(app, third).where(F.col("ts_ms").isNotNull())
    sessions = events.groupBy(
        "order_id",
        F.session_window(F.timestamp_millis("ts_ms"), f"{timeout_ms + 1} milliseconds").alias("session"),
    ).agg(F.array_sort(F.collect_list(F.struct("ts_ms", "side"))).alias("events"))
    outcomes = sessions.select("order_id", F.explode(reconcile_events(F.col("events"), timeout_ms)).alias("o"))
    return outcomes.select("order_id", "o.outcome", "o.app_ts_ms", "o.third_ts_ms")


def reconciliation_summary(outcomes: DataFrame) -> DataFrame:
    """Number of outcomes of each kind: ``outcome, cnt``."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("cnt"))
