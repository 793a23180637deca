"""Streams that stop and go on, and streams whose inputs advance at different speeds."""

from __future__ import annotations

import pytest

from clickflow.jobs import streams
from clickflow.operators import windows
from clickflow.streaming.bounded import StreamRun

CLICKS = "seq long, user_name string, url string, ts_ms long"
PAYMENTS = "order_id string, ts_ms long"


def _add(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_stopped_stream_counts_what_arrives_later(spark, scratch):
    run = StreamRun(spark, f"{scratch}/run", flush=False)
    _add(spark, scratch, "web_clicks", [(i, "ann", "./home", 1_000 * i) for i in range(100)], CLICKS)
    streams.stream_url_view_count(spark, scratch, run=run)
    _add(spark, scratch, "web_clicks", [(i, "ann", "./home", 1_000 * i) for i in range(100, 200)], CLICKS)
    last = StreamRun(spark, f"{scratch}/run")
    counts = streams.stream_url_view_count(spark, scratch, run=last)
    assert counts.agg({"view_count": "sum"}).first()[0] == 200


def test_a_flush_that_was_stopped_is_completed(spark, scratch, monkeypatch):
    _add(spark, scratch, "web_clicks", [(i, "ann", "./home", 1_000 * i) for i in range(50)], CLICKS)
    run, finish, asked = StreamRun(spark, f"{scratch}/run"), StreamRun.finish, []

    def stop_after_first(self, schema):
        if asked:
            raise KeyboardInterrupt
        asked.append(finish(self, schema))

    monkeypatch.setattr(StreamRun, "finish", stop_after_first)
    with pytest.raises(KeyboardInterrupt):
        streams.stream_window_user_clicks(spark, scratch, run=run)
    monkeypatch.setattr(StreamRun, "finish", finish)
    counts = streams.stream_window_user_clicks(spark, scratch, run=run)
    assert sorted((row.window_start_ms, row.clicks) for row in counts.collect()) == [(5_000 * i, 5) for i in range(10)]
    with pytest.raises(RuntimeError, match="flushed"):
        streams.stream_window_user_clicks(spark, scratch, run=run)


def test_payments_match_when_one_input_runs_ahead(spark, scratch):
    hour = 3_600_000
    for part in range(4):  # the app's file of hour n arrives with the gateway's file of hour n - 2
        app = [(f"o{part}-{i}", part * 3 * hour + 60_000 * i) for i in range(4)]
        _add(spark, scratch, "app_payments", app, PAYMENTS)
        third = [(order, at + 1_000) for order, at in app]
        _add(spark, scratch, "gateway_payments", third[:2], PAYMENTS)
        _add(spark, scratch, "gateway_payments", third[2:], PAYMENTS)
    outcomes = streams.stream_reconcile_payments(spark, scratch, max_files=1).groupBy("outcome").count().collect()
    assert len(outcomes) == 1 and outcomes[0]["count"] == 16


def test_mean_time_is_exact_in_a_busy_window(spark):
    clicks = spark.range(3_000_000).selectExpr("1715000000000 + id % 5000 AS ts_ms")
    row = windows.window_mean_time(clicks).collect()
    assert [r.mean_ts_ms for r in row] == [1_715_000_002_499]
    early = spark.createDataFrame([(-3,), (-4,)], "ts_ms long")
    assert windows.window_mean_time(early).first().mean_ts_ms == -4


def test_visitor_estimate_does_not_depend_on_row_order(spark):
    users = spark.range(20_000).selectExpr("concat('u', id) AS user_name", "id")
    estimates = {
        users.repartition(parts, "id").orderBy(order).coalesce(parts).agg(windows.uv_estimate()).first()[0]
        for parts, order in ((1, "id"), (3, "user_name"), (7, "id"))
    }
    assert len(estimates) == 1 and abs(estimates.pop() - 20_000) < 1_000
