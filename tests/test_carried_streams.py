"""Streams that account for every row: payments, late clicks and corrected totals, over several batches and restarts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.jobs import streams
from clickflow.operators import lateness, partitioning, reconcile, windows
from clickflow.sources.click_log import parse_click_log
from clickflow.streaming.bounded import StreamRun
from clickflow.streaming.carried import Clock
from clickflow.streaming.late_windows import SlidingVisitors
from tests.test_streams import as_multiset, payment_rows, web_rows, write_parts

HOUR = 3_600_000
OUTCOME = ["order_id", "outcome", "app_ts_ms", "third_ts_ms"]


def _write_payments(spark, data_dir, app, third, parts=1):
    write_parts(spark, data_dir, "app_payments", [(order, "app", ts, 100) for order, ts in app], parts)
    write_parts(spark, data_dir, "gateway_payments", [(order, "third-party", "success", ts, 100) for order, ts in third], parts)


@pytest.mark.parametrize("stops", [False, True])
def test_late_payments_are_handed_back_unchanged(spark, scratch, stops):
    app, third = payment_rows()
    latest = max(ts for _, ts in app + third)
    ahead = [(f"later-{i}", latest + 9 * HOUR + i * 1000) for i in range(5)]
    late = [("late-1", latest + HOUR // 2)]  # over eight hours behind by then
    also_fine = [("in-time", latest + 8 * HOUR + 5_000)]
    run = StreamRun.new(spark, "test_late_payments")
    for app_part, third_part in ((app, third), (ahead, ahead), (late + also_fine, late + also_fine)):
        _write_payments(spark, scratch, app_part, third_part)
        if stops:
            streams.stream_reconcile_payments(spark, scratch, run=run, finish=False)
    got = streams.stream_reconcile_payments(spark, scratch, run=run, max_files=1)
    kept = [spark.createDataFrame(rows + ahead + also_fine, "order_id string, ts_ms long") for rows in (app, third)]
    assert as_multiset(got, OUTCOME) == as_multiset(reconcile.reconcile_payments(*kept), OUTCOME)
    aside = spark.read.parquet(run.output("late_app_payments")).select(schemas.TABLES["app_payments"].names).collect()
    assert [tuple(row) for row in aside] == [("late-1", "app", late[0][1], 100)]
    aside = spark.read.parquet(run.output("late_gateway_payments")).select(schemas.TABLES["gateway_payments"].names).collect()
    assert [tuple(row) for row in aside] == [("late-1", "third-party", "success", late[0][1], 100)]


def test_payments_without_a_valid_time_do_not_stop_the_stream(spark, scratch):
    _write_payments(spark, scratch, [("a", 1000), ("b", 2**63 - 1)], [("a", 2000), ("b", -(2**63))])
    _write_payments(spark, scratch, [("c", 3000)], [])
    run = StreamRun.new(spark, "test_invalid_times")
    got = streams.stream_reconcile_payments(spark, scratch, run=run, max_files=1)
    assert as_multiset(got, OUTCOME) == Counter({("a", "matched", 1000, 2000): 1, ("c", "missing_third", 3000, None): 1})
    assert spark.read.parquet(run.output("late_app_payments")).count() == 1


def test_input_after_the_end_goes_on_where_the_stream_was(spark, scratch):
    app, third = payment_rows()
    run = StreamRun.new(spark, "test_after_end")
    for begin, end in ((0, 15), (15, 40)):
        _write_payments(spark, scratch, app[begin:end], third[begin:end])
        got = streams.stream_reconcile_payments(spark, scratch, run=run)  # closes everything, each time
    again = streams.stream_reconcile_payments(spark, scratch, run=run)
    both = [spark.createDataFrame(rows[:40], "order_id string, ts_ms long") for rows in (app, third)]
    expected = as_multiset(reconcile.reconcile_payments(*both), OUTCOME)
    assert as_multiset(got, OUTCOME) == expected == as_multiset(again, OUTCOME)


def test_clicks_left_out_of_their_window_are_handed_back(spark, scratch):
    rows = web_rows(300)
    rows[200] = (*rows[200][:4], rows[0][4] - 50_000, *rows[200][5:])
    write_parts(spark, scratch, "web_clicks", rows, 5)
    run = StreamRun.new(spark, "test_left_out")
    counts = streams.stream_url_view_count(spark, scratch, run=run, max_files=1)
    late = spark.read.parquet(run.output("too_late"))
    assert rows[200][0] in {row.seq for row in late.collect()}
    cell = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(10_000))).alias("window_start_ms")
    counted = Counter({(row.url, row.window_start_ms): row.view_count for row in counts.collect()})
    counted.update((row.url, row.window_start_ms) for row in late.select("url", cell).collect())
    everything = spark.createDataFrame(rows, schemas.WEB_CLICKS).select("url", cell).collect()
    assert counted == Counter((row.url, row.window_start_ms) for row in everything)
    assert counts.count() == counts.select("url", "window_start_ms").distinct().count()


def _log_lines(extremes=()):
    # Made-up log lines for the test: in order, late, and far too late.
    rng = random.Random(9)
    t, lines = 1_715_000_000_000, []
    for i in range(300):
        t += rng.randint(0, 800)
        ts = t - rng.choice([0, 0, 0, 5_000, 20_000, 70_000, 200_000])
        lines.append((i, "shipper", f"u{rng.randint(0, 4)}, ./p{rng.randint(0, 2)}, {ts}"))
    return [*lines, *((300 + i, "shipper", line) for i, line in enumerate(extremes))]


@pytest.mark.parametrize("stops", [False, True])
def test_windows_publish_a_total_for_each_late_click(spark, scratch, stops):
    lines, run = _log_lines(), StreamRun.new(spark, "test_emissions")
    for part in range(6):
        write_parts(spark, scratch, "click_log_lines", lines[part * 50 : part * 50 + 50], 1)
        if stops:
            streams.stream_lateness_emissions(spark, scratch, run=run, finish=False)
    emissions = streams.stream_lateness_emissions(spark, scratch, run=run, max_files=1).collect()
    published = defaultdict(list)
    for row in sorted(emissions, key=lambda row: row.emission):
        published[row.url, row.window_start_ms].append((row.emission, row.view_count))
    for totals in published.values():
        first = totals[0][1]
        assert totals == [(n + 1, first + n) for n in range(len(totals))]
    assert max(map(len, published.values())) > 2

    parsed = parse_click_log(spark.createDataFrame(lines, schemas.CLICK_LOG_LINES)).clicks
    on_time, everything = Counter(), Counter()
    for row in lateness.classify_lateness(parsed).collect():
        everything[row.url, row.window_start_ms] += 1
        on_time[row.url, row.window_start_ms] += row["class"] == "on_time"
    assert all(published[window][0][1] >= count for window, count in on_time.items() if count)
    last = Counter({window: totals[-1][1] for window, totals in published.items()})
    for row in spark.read.parquet(run.output("too_late")).collect():
        last[row.url, row.ts_ms - row.ts_ms % 10_000] += 1
    assert last == everything


def test_extreme_times_do_not_stop_the_late_counts(spark, scratch):
    extremes = ["x, ./far, 9223372036854775807", "x, ./far, -9223372036854775808", "x, ./far", "x, ./p1, 1715000000000"]
    lines, run = _log_lines(extremes), StreamRun.new(spark, "test_extremes")
    for part in (lines[:300], lines[300:302], lines[302:]):
        write_parts(spark, scratch, "click_log_lines", part, 1)
    counts = streams.stream_late_click_url_counts(spark, scratch, run=run, max_files=1).collect()
    late = spark.read.parquet(run.output("too_late")).count()
    assert sum(row.view_count for row in counts) + late == 303
    assert spark.read.parquet(run.output("rejects")).count() == 1


@pytest.mark.parametrize("ordered", [True, False])
def test_sliding_windows_equal_the_batch_job(spark, scratch, ordered):
    rows = web_rows(150, ordered_time=ordered)
    write_parts(spark, scratch, "web_clicks", rows, 3)
    got = streams.stream_sliding_pv_per_uv(spark, scratch, max_files=1)
    full = {row.window_start_ms: row for row in windows.sliding_pv_per_uv(spark.createDataFrame(rows, schemas.WEB_CLICKS)).collect()}
    assert got.select("window_start_ms").distinct().count() == got.count() == len(full)
    for row in got.collect():
        expected = full[row.window_start_ms]
        assert row.window_end_ms == expected.window_end_ms
        assert (row.pv, row.uv, row.pv_per_uv) == (expected.pv, expected.uv, expected.pv_per_uv) or (
            not ordered and row.pv <= expected.pv and row.uv <= expected.uv
        )


def test_no_input_gives_an_empty_result(spark, scratch):
    _write_payments(spark, scratch, [], [])
    assert streams.stream_reconcile_payments(spark, scratch).count() == 0


def test_sliding_state_takes_more_tasks_for_more_clicks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    clicks = spark.range(300).selectExpr("'u' || id % 7 AS user_name", "id * 900 AS ts_ms")
    state = SlidingVisitors(10_000, 2_000).update(clicks, None, Clock({}, {"web": 269_100}))
    assert re.search(r"hashpartitioning\(user_name#\d+, pane#\d+L, 31\)", state._jdf.queryExecution().executedPlan().toString())
