"""Streaming jobs: several micro-batches, a stop and restart from the checkpoint,
and the same final result as the batch form."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.jobs import streams
from clickflow.operators import reconcile, running, windows, words
from clickflow.sinks.files import click_lines
from clickflow.sinks.keyed_table import KeyedTable
from clickflow.sources.click_log import parse_click_log
from clickflow.streaming.bounded import StreamRun


def write_parts(spark, data_dir, name, rows, parts):
    """Store ``rows`` as table ``name`` in ``parts`` files, in order (one write per file)."""
    schema = schemas.TABLES[name]
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(
            os.path.join(data_dir, f"{name}.parquet")
        )


def web_rows(n=300, seed=5, ordered_time=False):
    rng = random.Random(seed)
    users = ["crawler"] * 5 + ["ann", "bob", "Bob", None]
    urls = ["./home", "./home/", "./cart", None]
    out, ts = [], 1_715_000_000_000
    for i in range(n):
        ts += rng.randint(0, 1500) if ordered_time else rng.randint(-2000, 2500)
        out.append((1000 + i * 7, i, rng.choice(users), rng.choice(urls), ts, "s", None, "ua", None))
    return out


def as_multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture
def data_dir(scratch):
    return os.path.join(scratch, "tables")


def test_running_user_clicks_resume(spark, data_dir):
    rows = web_rows()
    write_parts(spark, data_dir, "web_clicks", rows[:150], 2)
    run = StreamRun.new(spark, "test_running")
    streams.stream_running_user_clicks(spark, data_dir, run=run, max_files=1)
    write_parts(spark, data_dir, "web_clicks", rows[150:], 2)
    got = streams.stream_running_user_clicks(spark, data_dir, run=run, max_files=1)
    clicks = spark.createDataFrame(rows, schemas.WEB_CLICKS).select("seq", "user_name")
    expected = running.running_count(clicks, "user_name")
    assert as_multiset(got, ["seq", "user_name", "clicks"]) == as_multiset(expected, ["seq", "user_name", "clicks"])


def test_url_view_count_resume_and_flush(spark, data_dir):
    rows = web_rows(ordered_time=True)
    write_parts(spark, data_dir, "web_clicks", rows[:200], 2)
    run = StreamRun.new(spark, "test_views")
    streams.stream_url_view_count(spark, data_dir, run=run, max_files=1, finish=False)
    write_parts(spark, data_dir, "web_clicks", rows[200:], 2)
    got = streams.stream_url_view_count(spark, data_dir, run=run, max_files=1)
    clicks = spark.createDataFrame(rows, schemas.WEB_CLICKS)
    cols = ["url", "view_count", "window_start_ms", "window_end_ms"]
    assert as_multiset(got, cols) == as_multiset(windows.url_view_count(clicks), cols)


def test_url_view_count_stream_drops_only_late_rows(spark, data_dir):
    rows = web_rows()
    write_parts(spark, data_dir, "web_clicks", rows, 6)
    got = {(r.url, r.window_start_ms): r.view_count for r in streams.stream_url_view_count(spark, data_dir, max_files=1).collect()}
    full = {(r.url, r.window_start_ms): r.view_count for r in windows.url_view_count(spark.createDataFrame(rows, schemas.WEB_CLICKS)).collect()}
    assert set(got) <= set(full)
    assert all(got[k] <= full[k] for k in got)


def payment_rows():
    rng = random.Random(2)
    app, third = [], []
    t = 1_715_000_000_000
    for i in range(60):
        t += rng.randint(0, 4000)
        order = f"ord-{i % 25}"
        (app if rng.random() < 0.55 else third).append((order, t))
    return app, third


def test_reconcile_stream_matches_batch(spark, data_dir):
    app, third = payment_rows()
    write_parts(spark, data_dir, "app_payments", [(o, "app", t, 100) for o, t in app], 3)
    write_parts(spark, data_dir, "gateway_payments", [(o, "third-party", "success", t, 100) for o, t in third], 3)
    got = streams.stream_reconcile_payments(spark, data_dir, max_files=1)
    a = spark.createDataFrame([(o, t) for o, t in app], "order_id string, ts_ms long")
    b = spark.createDataFrame([(o, t) for o, t in third], "order_id string, ts_ms long")
    cols = ["order_id", "outcome", "app_ts_ms", "third_ts_ms"]
    assert as_multiset(got, cols) == as_multiset(reconcile.reconcile_payments(a, b), cols)


def test_word_count_and_log_ingest_resume(spark, data_dir):
    # Made-up text and log lines for the test, some malformed.
    lines = [(i, "notes.txt", v) for i, v in enumerate(["a b", "b  c ", "", " ", "x\ty a", "a"] * 10)]
    log = [(i, "shipper", v) for i, v in enumerate(["u1, ./a, 1000", "u2,./b", "u3, ./c, 1.5", " u4 ,./d,+20"] * 10)]
    write_parts(spark, data_dir, "word_lines", lines[:30], 2)
    write_parts(spark, data_dir, "click_log_lines", log[:20], 2)
    wrun, lrun = StreamRun.new(spark, "test_words"), StreamRun.new(spark, "test_log")
    streams.stream_word_count(spark, data_dir, run=wrun, max_files=1)
    streams.stream_click_log_ingest(spark, data_dir, run=lrun, max_files=1)
    write_parts(spark, data_dir, "word_lines", lines[30:], 2)
    write_parts(spark, data_dir, "click_log_lines", log[20:], 2)
    got_words = streams.stream_word_count(spark, data_dir, run=wrun, max_files=1)
    got_log = streams.stream_click_log_ingest(spark, data_dir, run=lrun, max_files=1)
    expected_words = words.word_count(spark.createDataFrame(lines, schemas.WORD_LINES))
    assert as_multiset(got_words, ["word", "cnt"]) == as_multiset(expected_words, ["word", "cnt"])
    expected_log = parse_click_log(spark.createDataFrame(log, schemas.CLICK_LOG_LINES)).clicks
    cols = ["line_id", "user_name", "url", "ts_ms"]
    assert as_multiset(got_log, cols) == as_multiset(expected_log, cols)


def test_upsert_counts_each_batch_once(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "totals"), ["user_name"], {"clicks": "add"}, "user_name string, clicks long")
    batch0 = spark.createDataFrame([("a", 2), (None, 1)], "user_name string, clicks long")
    batch1 = spark.createDataFrame([("a", 1), ("b", 5), (None, 2)], "user_name string, clicks long")
    table.merge(batch0, 0)
    table.merge(batch0, 0)
    table.merge(batch1, 1)
    table.merge(batch1, 1)
    assert as_multiset(table.read(), ["user_name", "clicks"]) == Counter({("a", 3): 1, ("b", 5): 1, (None, 3): 1})


def test_user_click_totals_upsert_resume(spark, data_dir):
    rows = web_rows(120)
    write_parts(spark, data_dir, "web_clicks", rows[:60], 2)
    run = StreamRun.new(spark, "test_upsert")
    streams.user_click_totals_upsert(spark, data_dir, run=run, max_files=1)
    write_parts(spark, data_dir, "web_clicks", rows[60:], 2)
    got = streams.user_click_totals_upsert(spark, data_dir, run=run, max_files=1)
    expected = Counter(r[2] for r in rows)
    assert {r.user_name: r.clicks for r in got.collect()} == dict(expected)


def test_stream_text_export_is_exactly_once(spark, data_dir):
    rows = web_rows(50)
    write_parts(spark, data_dir, "web_clicks", rows, 3)
    got = streams.stream_click_text_export(spark, data_dir)
    expected = click_lines(spark.createDataFrame(rows, schemas.WEB_CLICKS))
    assert as_multiset(got, ["value"]) == as_multiset(expected, ["value"])
    assert got.where(F.col("value").isNull()).count() == 0


def test_reconcile_stream_resumes_from_checkpoint(spark, data_dir):
    app, third = payment_rows()
    half_a, half_t = len(app) // 2, len(third) // 2
    write_parts(spark, data_dir, "app_payments", [(o, "app", t, 1) for o, t in app[:half_a]], 1)
    write_parts(spark, data_dir, "gateway_payments", [(o, "third-party", "success", t, 1) for o, t in third[:half_t]], 1)
    run = StreamRun.new(spark, "test_reconcile_resume")
    streams.stream_reconcile_payments(spark, data_dir, run=run, finish=False)
    write_parts(spark, data_dir, "app_payments", [(o, "app", t, 1) for o, t in app[half_a:]], 2)
    write_parts(spark, data_dir, "gateway_payments", [(o, "third-party", "success", t, 1) for o, t in third[half_t:]], 2)
    got = streams.stream_reconcile_payments(spark, data_dir, run=run, max_files=1)
    a = spark.createDataFrame(app, "order_id string, ts_ms long")
    b = spark.createDataFrame(third, "order_id string, ts_ms long")
    cols = ["order_id", "outcome", "app_ts_ms", "third_ts_ms"]
    assert as_multiset(got, cols) == as_multiset(reconcile.reconcile_payments(a, b), cols)


def test_keyed_table_compaction_keeps_totals(spark, scratch):
    table = KeyedTable(
        spark, os.path.join(scratch, "compact"), ["k"], {"n": "add", "last": "replace"},
        "k string, n long, last long", generation_batches=2,
    )
    expected_n, expected_last = Counter(), {}
    for batch_id in range(5):
        rows = [("a", 1, batch_id), (None, 2, batch_id)] + ([("b", 3, batch_id)] if batch_id % 2 else [])
        table.merge(spark.createDataFrame(rows, "k string, n long, last long"), batch_id)
        table.merge(spark.createDataFrame(rows, "k string, n long, last long"), batch_id)
        for k, n, last in rows:
            expected_n[k] += n
            expected_last[k] = last
    got = {r.k: (r.n, r.last) for r in table.read().collect()}
    assert got == {k: (expected_n[k], expected_last[k]) for k in expected_n}
    opened_anew = KeyedTable(
        spark, table.path, ["k"], {"n": "add", "last": "replace"}, "k string, n long, last long", generation_batches=2
    )
    assert {r.k: (r.n, r.last) for r in opened_anew.read().collect()} == got


def test_cost_of_a_merge_does_not_grow_with_the_batches(spark, scratch):
    table = KeyedTable(spark, scratch, ["k"], {"n": "add"}, "k int, n long", generation_batches=3)
    folders = []
    for batch_id in range(12):
        rows = spark.createDataFrame([(batch_id % 2, 1)], "k int, n long")
        table.merge(rows, batch_id)
        table.merge(rows, batch_id)
        folders.append(len({os.path.dirname(file) for file in table.read().inputFiles()}))
    assert max(folders[:6]) == max(folders[6:]) == 4
    assert {row.k: row.n for row in table.read().collect()} == {0: 6, 1: 6}


def test_text_folder_word_count_resumes(spark, scratch):
    from clickflow.sinks.files import write_lines

    # Made-up text for the test, with empty and space-only lines.
    first = spark.createDataFrame([("a b",), ("",), ("b  c ",)], "value string")
    second = spark.createDataFrame([(" ",), ("a",), ("héllo a",)], "value string")
    folder = os.path.join(scratch, "incoming")
    write_lines(first, os.path.join(folder, "part1"), lines_per_file=2)
    run = StreamRun.new(spark, "test_text_words")
    streams.stream_text_word_count(spark, os.path.join(folder, "*"), run=run, max_files=1)
    write_lines(second, os.path.join(folder, "part2"), lines_per_file=2)
    got = streams.stream_text_word_count(spark, os.path.join(folder, "*"), run=run, max_files=1)
    expected = words.word_count(first.unionByName(second))
    assert as_multiset(got, ["word", "cnt"]) == as_multiset(expected, ["word", "cnt"])
