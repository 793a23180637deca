"""Operator tests on small hand-built inputs, against worked examples and plain-Python models."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickflow.operators import joins, lateness, partitioning, projections, reconcile, running, windows, words
from clickflow.plans.prefix_scan import ROWS_PER_BUCKET_CONF, add_order_bucket, order_cuts
from clickflow.sources.click_log import RejectedLineError, parse_click_log, parse_click_log_strict

CLICK = "seq long, user_name string, url string, ts_ms long"


@pytest.fixture
def tiny_buckets(spark):
    """Force the prefix scan into buckets of a few rows, to exercise the carry-in."""
    spark.conf.set(ROWS_PER_BUCKET_CONF, "3")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def seven_clicks(spark):
    rows = [
        (1, "Mary", "./home", 1000),
        (2, "Bob", "./cart", 2000),
        (3, "Alice", "./prod?id=100", 3000),
        (4, "Bob", "./prod?id=1", 3000),
        (5, "Bob", "./home", 4000),
        (6, "Bob", "./prod?id=2", 5000),
        (7, "Bob", "./prod?id=3", 6000),
        (8, "Bob", "./fav", 6000),
    ]
    return spark.createDataFrame(rows, CLICK)


def eight_clicks(spark):
    rows = [
        (1, "Mary", "./home", 1000),
        (2, "Bob", "./cart", 2000),
        (3, "Alice", "./prod?id=100", 3000),
        (4, "Bob", "./prod?id=1", 3300),
        (5, "Alice", "./prod?id=100", 3200),
        (6, "Bob", "./home", 3500),
        (7, "Bob", "./prod?id=2", 3800),
        (8, "Bob", "./prod?id=3", 4200),
    ]
    return spark.createDataFrame(rows, CLICK)


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


# --- running aggregates --------------------------------------------------------------

def test_running_max_keeps_first_url(spark, tiny_buckets):
    out = running.running_max(seven_clicks(spark))
    assert by_seq(out, "url", "max_ts_ms") == [
        ("./home", 1000),
        ("./cart", 2000),
        ("./prod?id=100", 3000),
        ("./cart", 3000),
        ("./cart", 4000),
        ("./cart", 5000),
        ("./cart", 6000),
        ("./cart", 6000),
    ]


def test_running_max_by_keeps_earlier_on_tie(spark, tiny_buckets):
    out = running.running_max_by(seven_clicks(spark))
    assert by_seq(out, "best_seq", "url")[-2:] == [(7, "./prod?id=3"), (7, "./prod?id=3")]
    assert by_seq(out, "best_seq")[:7] == [(i,) for i in range(1, 8)]


def test_running_counts_and_leader(spark, tiny_buckets):
    counts = running.running_count(eight_clicks(spark), "user_name")
    assert by_seq(counts, "clicks") == [(n,) for n in (1, 1, 1, 2, 2, 3, 4, 5)]
    leader = running.running_leader(counts)
    assert by_seq(leader, "leader_user", "leader_clicks") == [
        ("Mary", 1), ("Bob", 1), ("Alice", 1), ("Bob", 2), ("Alice", 2), ("Bob", 3), ("Bob", 4), ("Bob", 5),
    ]
    top = running.most_active(eight_clicks(spark)).collect()
    assert [(r.user_name, r.clicks) for r in top] == [("Bob", 5)]


def test_prefix_scan_matches_model_on_random_skewed_input(spark, tiny_buckets):
    rng = random.Random(7)
    users = ["hot"] * 6 + ["a", "b", None]
    rows = [(s, rng.choice(users), f"./u{rng.randint(0, 3)}", rng.randint(0, 50)) for s in rng.sample(range(1000), 120)]
    df = spark.createDataFrame(rows, CLICK)
    got = {r.seq: (r.clicks,) for r in running.running_count(df, "user_name").collect()}
    got_max = {r.seq: (r.url, r.max_ts_ms) for r in running.running_max(df).collect()}
    got_by = {r.seq: (r.best_seq, r.ts_ms) for r in running.running_max_by(df).collect()}
    seen: dict = {}
    for seq, user, url, ts in sorted(rows):
        hist = seen.setdefault(user, [])
        hist.append((seq, url, ts))
        assert got[seq] == (len(hist),)
        assert got_max[seq] == (hist[0][1], max(t for _, _, t in hist))
        best = max(hist, key=lambda h: (h[2], -h[0]))
        assert got_by[seq] == (best[0], best[2])


def test_trace_leader_matches_model(spark, tiny_buckets):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", "z", None]), "./a", i) for i in range(1, 80)]
    df = spark.createDataFrame(rows, CLICK)
    got = {r.seq: (r.leader_user, r.leader_clicks) for r in running.running_leader(running.running_count(df, "user_name")).collect()}
    counts: Counter = Counter()
    leader = None
    for seq, user, _, _ in rows:
        counts[user] += 1
        if leader is None or not leader[1] > counts[user]:
            leader = (user, counts[user])
        assert got[seq] == leader


# --- words -----------------------------------------------------------------------------

def test_tokenize_edge_cases(spark):
    lines = spark.createDataFrame(
        [(1, "a  b "), (2, " a"), (3, ""), (4, " "), (5, "x\ty"), (6, "Word word")], "line_id long, value string"
    )
    got = [(r.line_id, r.pos, r.word) for r in words.tokenize(lines).orderBy("line_id", "pos").collect()]
    assert got == [
        (1, 1, "a"), (1, 2, ""), (1, 3, "b"),
        (2, 1, ""), (2, 2, "a"),
        (3, 1, ""),
        (5, 1, "x\ty"),
        (6, 1, "Word"), (6, 2, "word"),
    ]


def test_word_counts(spark, tiny_buckets):
    lines = spark.createDataFrame(
        [(1, "hello world"), (2, "hello stream"), (3, "hello java")], "line_id long, value string"
    )
    assert {r.word: r.cnt for r in words.word_count(lines).collect()} == {
        "hello": 3, "world": 1, "stream": 1, "java": 1,
    }
    got = [(r.word, r.cnt) for r in words.running_word_count(lines).orderBy("line_id", "pos").collect()]
    assert got == [("hello", 1), ("world", 1), ("hello", 2), ("stream", 1), ("hello", 3), ("java", 1)]


# --- log parsing -----------------------------------------------------------------------

def test_parse_click_log(spark):
    # Made-up log lines for the test, including malformed ones.
    lines = spark.createDataFrame(
        [
            (1, "Bob,./cart,2000,extra"),
            (2, "Bob,./cart"),
            (3, "Bob,./cart,1.5"),
            (4, ""),
            (5, "  Mary ,\t./home , +3000 \t"),
            (6, "Ann,./x,99999999999999999999"),
            (7, "Ann,./x,,,"),
            (8, " Eve,./y,-12"),
        ],
        "line_id long, value string",
    )
    parsed = parse_click_log(lines)
    assert [tuple(r) for r in parsed.clicks.orderBy("line_id").collect()] == [
        (1, "Bob", "./cart", 2000), (5, "Mary", "./home", 3000), (8, " Eve", "./y", -12),
    ]
    assert [(r.line_id, r.reason) for r in parsed.rejects.orderBy("line_id").collect()] == [
        (2, "missing_field"), (3, "bad_timestamp"), (4, "missing_field"), (6, "bad_timestamp"), (7, "missing_field"),
    ]
    with pytest.raises(RejectedLineError):
        parse_click_log_strict(lines)


# --- lateness --------------------------------------------------------------------------

def late_lines(spark):
    ts = [1000, 12000, 9000, 15000, 8000, 11000, 72000, 73000, 7000]
    return spark.createDataFrame(
        [(i + 1, "Mary", "./home", t) for i, t in enumerate(ts)], "line_id long, user_name string, url string, ts_ms long"
    )


def test_lateness_classes_and_emissions(spark, tiny_buckets):
    classified = lateness.classify_lateness(late_lines(spark), 10_000, 2_000, 60_000)
    classes = [r["class"] for r in classified.orderBy("line_id").collect()]
    assert classes == ["on_time", "on_time", "late", "on_time", "late", "on_time", "on_time", "on_time", "too_late"]
    emitted = sorted(
        (r.trigger_line_id or 0, r.window_start_ms, r.view_count, r.kind)
        for r in lateness.lateness_emissions(classified, 10_000, 2_000).collect()
    )
    assert emitted == [
        (0, 70000, 2, "final"),
        (2, 0, 1, "fire"),
        (3, 0, 2, "late"),
        (5, 0, 3, "late"),
        (7, 10000, 3, "fire"),
    ]
    assert [r.line_id for r in lateness.too_late_rows(classified).collect()] == [9]


def test_extreme_timestamps_are_classed(spark):
    # Made-up times at both ends of the 64-bit range.
    low, high = -(2**63), 2**63 - 1
    rows = [(1, "a", "./x", low), (2, "a", "./x", 5_000), (3, "a", "./x", high), (4, "a", "./x", high), (5, "a", "./x", low)]
    df = spark.createDataFrame(rows, "line_id long, user_name string, url string, ts_ms long")
    classified = lateness.classify_lateness(df)
    assert [r["class"] for r in classified.orderBy("line_id").collect()] == ["on_time"] * 4 + ["too_late"]
    emitted = {(r.trigger_line_id, r.view_count, r.kind) for r in lateness.lateness_emissions(classified).collect()}
    assert emitted == {(2, 1, "fire"), (3, 1, "fire"), (None, 2, "final")}


@pytest.mark.parametrize("order", ["(id % 4) << 40 | id div 4", "id", "if(id = 7, 1L << 60, id)"])
def test_order_ranges_hold_like_numbers_of_rows(spark, order):
    rows = spark.range(400_000).selectExpr(f"{order} AS seq")
    cuts = order_cuts(rows, "seq", rows_per_bucket=1_000)
    sizes = [r["count"] for r in add_order_bucket(rows, "seq", cuts).groupBy("_bucket").count().collect()]
    assert len(sizes) >= 390 and max(sizes) <= 2_000


# --- joins and windows -----------------------------------------------------------------

def test_interval_join_bounds_inclusive(spark):
    orders = spark.createDataFrame(
        [("Mary", "order-1", 5000), ("Alice", "order-2", 5000), ("Bob", "order-3", 20000),
         ("Alice", "order-4", 20000), ("Cary", "order-5", 51000)],
        "user_name string, order_id string, ts_ms long",
    )
    clicks = spark.createDataFrame(
        [(1, "Bob", "./cart", 2000), (2, "Alice", "./prod?id=100", 3000), (3, "Alice", "./prod?id=200", 3500),
         (4, "Bob", "./prod?id=2", 2500), (5, "Alice", "./prod?id=300", 36000), (6, "Bob", "./home", 30000),
         (7, "Bob", "./prod?id=1", 23000), (8, "Bob", "./prod?id=3", 33000)],
        CLICK,
    )
    got = sorted((r.order_id, r.url, r.click_ts_ms) for r in joins.interval_join(orders, clicks).collect())
    assert got == [
        ("order-2", "./prod?id=100", 3000), ("order-2", "./prod?id=200", 3500),
        ("order-3", "./home", 30000), ("order-3", "./prod?id=1", 23000),
    ]
    counts = {r.order_id: r.clicks for r in joins.order_click_attribution(orders, clicks).collect()}
    assert counts == {"order-1": 0, "order-2": 2, "order-3": 2, "order-4": 0, "order-5": 0}


def test_window_join_and_cogroup(spark):
    left = spark.createDataFrame([("a", "o1", 1000), ("b", "o2", 1000), ("a", "o3", 2000), ("b", "o4", 2000)],
                                 "user_name string, order_id string, ts_ms long")
    right = spark.createDataFrame([(1, "a", "./x", 3000), (2, "b", "./x", 3000), (3, "a", "./x", 4000),
                                   (4, "b", "./x", 4000), (5, "a", "./x", 5000)], CLICK)
    assert joins.window_join(left, right).count() == 8
    assert joins.window_join(left, right, how="full").count() == 9
    groups = {(r.user_name, r.window_start_ms): (r.order_ids, r.click_seqs) for r in joins.window_cogroup(left, right).collect()}
    assert groups == {
        ("a", 0): (["o1", "o3"], [1, 3]), ("b", 0): (["o2", "o4"], [2, 4]), ("a", 5000): ([], [5]),
    }


def test_window_aggregates_on_eight_clicks(spark):
    clicks = eight_clicks(spark)
    assert {r.user_name: r.clicks for r in windows.window_user_clicks(clicks, 5000).collect()} == {
        "Mary": 1, "Bob": 5, "Alice": 2,
    }
    assert [r.uv for r in windows.window_uv(clicks).collect()] == [3]
    assert [r.uv for r in windows.process_windows(clicks, windows.distinct_user_count).collect()] == [3]
    assert [r.mean_ts_ms for r in windows.window_mean_time(clicks).collect()] == [3000]
    sliding = {r.window_start_ms: (r.pv, r.uv) for r in windows.sliding_pv_per_uv(clicks).collect()}
    assert sliding == {-8000: (1, 1), -6000: (7, 3), -4000: (8, 3), -2000: (8, 3), 0: (8, 3), 2000: (7, 2), 4000: (1, 1)}


def test_window_mean_time_does_not_overflow(spark):
    big = spark.range(0, 3000).select((F.lit(9_000_000_000_000_000) + F.col("id")).alias("ts_ms"))
    got = windows.window_mean_time(big, 10_000_000).agg(F.sum(F.col("mean_ts_ms") - F.col("window_start_ms"))).first()[0]
    assert got is not None


# --- reconciliation --------------------------------------------------------------------

def reconcile_model(app, third, timeout=5000):
    """Plain-Python form of the reconciliation rules, one order at a time."""
    out = []
    orders = {o for o, _ in app} | {o for o, _ in third}
    for order in orders:
        events = sorted([(t, 0) for o, t in app if o == order] + [(t, 1) for o, t in third if o == order])
        waiting, deadlines = None, []
        for ts, side in events:
            fired = [d for d in deadlines if d < ts]
            if fired:
                if waiting:
                    out.append((order, "missing_third" if waiting[0] == 0 else "missing_app",
                                waiting[1] if waiting[0] == 0 else None, waiting[1] if waiting[0] == 1 else None))
                waiting = None
                deadlines = [d for d in deadlines if d >= ts]
            if waiting and waiting[0] != side:
                app_ts, third_ts = (ts, waiting[1]) if side == 0 else (waiting[1], ts)
                out.append((order, "matched", app_ts, third_ts))
                waiting = None
            else:
                waiting = (side, ts)
                deadlines.append(ts + timeout)
        if waiting:
            out.append((order, "missing_third" if waiting[0] == 0 else "missing_app",
                        waiting[1] if waiting[0] == 0 else None, waiting[1] if waiting[0] == 1 else None))
    return Counter(out)


def run_reconcile(spark, app, third):
    a = spark.createDataFrame([(o, "app", t) for o, t in app], "order_id string, channel string, ts_ms long")
    b = spark.createDataFrame([(o, "third-party", "success", t) for o, t in third],
                              "order_id string, channel string, status string, ts_ms long")
    return Counter(tuple(r) for r in reconcile.reconcile_payments(a, b).collect())


def test_reconcile_worked_cases(spark):
    app = [("order-1", 1000), ("order-2", 2000), ("edge", 10000), ("over", 10000), ("repeat", 10000),
           ("repeat", 11000), ("stale", 10000), ("stale", 14000)]
    third = [("order-1", 3000), ("order-3", 4000), ("edge", 15000), ("over", 15001), ("repeat", 12000),
             ("stale", 11000), ("stale", 16000)]
    got = run_reconcile(spark, app, third)
    assert got == Counter([
        ("order-1", "matched", 1000, 3000), ("order-2", "missing_third", 2000, None),
        ("order-3", "missing_app", None, 4000), ("edge", "matched", 10000, 15000),
        ("over", "missing_third", 10000, None), ("over", "missing_app", None, 15001),
        ("repeat", "matched", 11000, 12000), ("stale", "matched", 10000, 11000),
        ("stale", "missing_third", 14000, None), ("stale", "missing_app", None, 16000),
    ])


def test_reconcile_matches_model_on_random_histories(spark):
    rng = random.Random(11)
    app, third = [], []
    for i in range(40):
        order = f"o{i}"
        t = rng.randint(0, 3) * 1000
        for _ in range(rng.randint(0, 4)):
            t += rng.choice([0, 1000, 4999, 5000, 5001, 9000, 20000])
            (app if rng.random() < 0.5 else third).append((order, t))
    assert run_reconcile(spark, app, third) == reconcile_model(app, third)


# --- routing and partitioning ----------------------------------------------------------

def test_split_and_route(spark):
    clicks = spark.createDataFrame(
        [(1, "Mary", "./a", 1), (2, "Bob", "./b", 2), (3, None, "./c", 3), (4, "Alice", None, 4)], CLICK
    )
    branches = projections.split_by_filter(clicks, "Mary", "Bob")
    assert {k: sorted(r.seq for r in v.collect()) for k, v in branches.items()} == {"a": [1], "b": [2], "rest": [3, 4]}
    assert {r.seq: r.route for r in projections.route(clicks, "Mary", "Mary").collect()} == {
        1: "a", 2: "main", 3: "main", 4: "main",
    }
    assert projections.split_by_filter(clicks, "Mary", "Mary")["b"].count() == 1
    fields = projections.flat_map_fields(clicks).where("seq = 4").orderBy("pos").collect()
    assert [r.value for r in fields] == [None, "Alice", "4"]


def test_partitioning(spark):
    df = spark.range(1, 9).select(F.col("id").alias("seq"))
    custom = partitioning.partition_by_rule(df, 4, partitioning.key_modulo("seq", 2)).collect()
    assert {r.seq: r.partition_id for r in custom} == {s: s % 2 for s in range(1, 9)}
    spread = Counter(r.partition_id for r in partitioning.rebalance(spark.range(1000), 4).collect())
    assert sorted(spread) == [0, 1, 2, 3] and all(200 <= n <= 300 for n in spread.values())


def test_split_and_route_take_any_predicate(spark):
    @F.pandas_udf("boolean")
    def long_url(url: pd.Series) -> pd.Series:
        return url.str.len() > 3

    clicks = spark.createDataFrame(
        [(1, "Mary", "./a", 1), (2, "Bob", "./bbbb", 2), (3, None, None, 3)], CLICK
    )
    branches = projections.split_where(clicks, {"long": long_url("url"), "mary": F.col("user_name") == "Mary"})
    assert {k: sorted(r.seq for r in v.collect()) for k, v in branches.items()} == {
        "long": [2], "mary": [1], "rest": [3],
    }
    routed = projections.route_first(clicks, [("long", long_url("url")), ("mary", F.col("user_name") == "Mary")])
    assert {r.seq: r.route for r in routed.collect()} == {1: "mary", 2: "long", 3: "main"}
