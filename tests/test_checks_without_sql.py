"""Jobs whose result has no exact SQL statement: accuracy bounds, batch/stream
agreement on several micro-batches, and documented bounds of streaming results."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.jobs import clicks, streams
from clickflow.operators import joins, lateness
from clickflow.sources.click_log import parse_click_log
from clickflow.sources.streams import kafka_records_as_lines
from clickflow.streaming.bounded import StreamRun
from tests.test_streams import as_multiset, web_rows, write_parts


def _within(est, exact, tight, loose):
    errors = [abs(e - u) for e, u in zip(est, exact)]
    ok_tight = sum(err <= tight * u + 1 for err, u in zip(errors, exact))
    return ok_tight >= 0.95 * len(exact) and all(err <= loose * u + 1 for err, u in zip(errors, exact))


def test_hourly_uv_sketches_are_accurate(spark, sf_medium):
    exact = {r.window_start_ms: r.uv for r in clicks.hourly_pv_uv(spark, sf_medium).collect()}
    est = {r.window_start_ms: r.uv_estimate for r in clicks.hourly_uv_approx(spark, sf_medium).collect()}
    assert set(est) == set(exact)
    keys = sorted(exact)
    assert _within([est[k] for k in keys], [exact[k] for k in keys], 0.05, 0.15)


def test_url_hourly_uv_sketches_are_accurate(spark, sf_medium):
    web = spark.read.parquet(os.path.join(sf_medium, "web_clicks.parquet"))
    exact = {
        (r.url, r.w): r.uv
        for r in web.groupBy("url", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("w"))
        .agg(F.count_distinct("user_name").alias("uv"))
        .collect()
    }
    est = {(r.url, r.window_start_ms): r.uv_estimate for r in clicks.url_hourly_uv_approx(spark, sf_medium).collect()}
    assert set(est) == set(exact)
    keys = list(exact)
    assert _within([est[k] for k in keys], [exact[k] for k in keys], 0.05, 0.15)


def order_rows(clicks_rows, seed=4):
    rng = random.Random(seed)
    out = []
    for i, row in enumerate(clicks_rows[::6]):
        out.append((f"ord-{i:04d}", row[2] if rng.random() < 0.8 else "ann", row[4] + rng.randint(-3000, 3000), 100, 1))
    return sorted(out, key=lambda r: r[2])


def test_stream_joins_over_several_batches(spark, scratch):
    data_dir = os.path.join(scratch, "tables")
    rows = web_rows(240, ordered_time=True)
    orders = order_rows(rows)
    write_parts(spark, data_dir, "web_clicks", rows, 3)
    write_parts(spark, data_dir, "shop_orders", orders, 3)
    c = spark.createDataFrame(rows, schemas.WEB_CLICKS)
    o = spark.createDataFrame(orders, schemas.SHOP_ORDERS)
    got = streams.stream_interval_join(spark, data_dir)
    cols = ["order_id", "seq", "user_name", "order_ts_ms", "click_ts_ms", "url"]
    assert as_multiset(got, cols) == as_multiset(joins.interval_join(o, c), cols)
    got = streams.stream_window_cogroup(spark, data_dir)
    expected = joins.window_cogroup(o, c)
    cols = ["user_name", "window_start_ms", "window_end_ms"]
    assert as_multiset(got, cols) == as_multiset(expected, cols)


def test_stream_late_counts_within_bounds(spark, scratch):
    data_dir = os.path.join(scratch, "tables")
    rng = random.Random(9)
    t, lines = 1_715_000_000_000, []
    for i in range(300):
        t += rng.randint(0, 800)
        ts = t - (rng.choice([0, 0, 0, 5_000, 70_000, 200_000]))
        lines.append((i, "shipper", f"u{rng.randint(0, 4)}, ./p{rng.randint(0, 2)}, {ts}"))
    write_parts(spark, data_dir, "click_log_lines", lines, 5)
    got = {(r.url, r.window_start_ms): r.view_count for r in streams.stream_late_click_url_counts(spark, data_dir, max_files=1).collect()}
    parsed = parse_click_log(spark.createDataFrame(lines, schemas.CLICK_LOG_LINES)).clicks
    classified = lateness.classify_lateness(parsed).collect()
    prev_max, low, high, on_time = None, {}, {}, set()
    for r in sorted(classified, key=lambda r: r.line_id):
        key = (r.url, r.window_start_ms)
        high[key] = high.get(key, 0) + 1
        if prev_max is None or r.ts_ms > prev_max - 62_000:
            low[key] = low.get(key, 0) + 1
        if r["class"] == "on_time":
            on_time.add(key)
        prev_max = r.ts_ms if prev_max is None else max(prev_max, r.ts_ms)
    assert on_time <= set(got)
    for key, n in got.items():
        assert low.get(key, 0) <= n <= high[key]


def test_stream_watermark_never_ahead_of_exact(spark, scratch):
    data_dir = os.path.join(scratch, "tables")
    rows = web_rows(120, ordered_time=True)
    write_parts(spark, data_dir, "web_clicks", rows, 4)
    app = [(r[0] + 3, r[1], r[2], r[3], r[4] - 500, "m", "ios", "1.0", None) for r in rows[::2]]
    write_parts(spark, data_dir, "app_clicks", app, 4)
    got = {(r.channel, r.seq): r.watermark_ms for r in streams.stream_union_watermark(spark, data_dir).collect()}
    exact = {
        (r.channel, r.seq): r.watermark_ms
        for r in clicks.union_watermark(spark, data_dir).collect()
    }
    assert set(got) == set(exact)
    assert all(got[k] is None or (exact[k] is not None and got[k] <= exact[k]) for k in got)
    assert any(v is not None for v in got.values())


def test_stream_watermark_follows_the_slower_input_across_a_stop(spark, scratch):
    data_dir = os.path.join(scratch, "tables")
    # The last event time of each file; the other rows have none. The third web file comes late.
    latest = {"web_clicks": [10_000, 30_000, 20_000, 50_000], "app_clicks": [9_000, None, 40_000, 41_000]}
    run = StreamRun.new(spark, "test_union_watermark")
    for part in range(4):
        for name, times in latest.items():
            rows = [(100 * part + i, i, "ann", "./a", times[part] if i == 7 else None, "s", None, None, None) for i in range(100)]
            write_parts(spark, data_dir, name, rows, 1)
        if part == 1:
            streams.stream_union_watermark(spark, data_dir, run=run)
    got = streams.stream_union_watermark(spark, data_dir, run=run)
    marks = [None, 6_999, 6_999, 27_999]
    expected = Counter((channel, seq, marks[seq // 100]) for channel in ("web", "app") for seq in range(400))
    assert as_multiset(got, ["channel", "seq", "watermark_ms"]) == expected
    # The tasks that read a batch write it: one for each of its two files, however many shuffle partitions there are.
    assert got.select(F.input_file_name()).distinct().count() == 8


def test_kafka_records_decode_to_lines(spark):
    # Made-up broker records for the test.
    records = spark.createDataFrame(
        [(0, 5, bytearray(b"ann, ./a, 1000")), (2, 7, bytearray("bö, ./b, 2".encode()))],
        "partition int, offset long, value binary",
    )
    got = [tuple(r) for r in kafka_records_as_lines(records).orderBy("line_id").collect()]
    assert got == [(5, "ann, ./a, 1000"), ((2 << 40) + 7, "bö, ./b, 2")]
    parsed = parse_click_log(kafka_records_as_lines(records)).clicks
    assert parsed.count() == 2


def test_daily_rollup_of_hourly_sketches_equals_direct_sketch(spark, sf_medium):
    from clickflow.operators import windows
    from clickflow.sources.tables import read_clicks

    clicks_df = read_clicks(spark, sf_medium)
    day = 86_400_000
    rolled = windows.rollup_uv(windows.hourly_uv_sketches(clicks_df, ["url"]), ["url"], day)
    direct = windows.approx_uv(clicks_df, ["url"], day)
    cols = ["url", "window_start_ms", "window_end_ms", "uv_estimate"]
    assert as_multiset(rolled, cols) == as_multiset(direct, cols)
