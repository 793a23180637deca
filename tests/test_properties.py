"""Property tests: reconciliation and lateness against plain-Python models of their rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators import lateness
from clickflow.plans.prefix_scan import ROWS_PER_BUCKET_CONF
from tests.test_operators import reconcile_model, run_reconcile

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

payment = st.tuples(st.sampled_from(["o1", "o2", "o3"]), st.integers(0, 30).map(lambda t: t * 1000))


@SETTINGS
@given(app=st.lists(payment, max_size=8), third=st.lists(payment, max_size=8))
def test_reconcile_matches_model(spark, app, third):
    assert run_reconcile(spark, app, third) == reconcile_model(app, third)


def lateness_model(rows, size=10_000, delay=2_000, lateness_ms=60_000):
    """Classes and emissions of a lateness-aware count, row by row."""
    classes, emitted = {}, []
    on_time, total, fired = Counter(), Counter(), set()
    top = None
    for line_id, url, ts in rows:
        wm = None if top is None else top - delay - 1
        start = ts - ts % size
        last = start + size - 1
        key = (url, start)
        if wm is None or wm < last:
            cls = "on_time"
            on_time[key] += 1
            total[key] += 1
        elif wm < last + lateness_ms:
            cls = "late"
            total[key] += 1
            emitted.append((line_id, url, start, total[key], "late"))
        else:
            cls = "too_late"
        classes[line_id] = cls
        top = ts if top is None else max(top, ts)
        for k in list(on_time):
            if k not in fired and k[1] + size - 1 <= top - delay - 1:
                fired.add(k)
                emitted.append((line_id, k[0], k[1], on_time[k], "fire"))
    for k in on_time:
        if k not in fired:
            emitted.append((None, k[0], k[1], on_time[k], "final"))
    return classes, Counter(emitted)


event = st.tuples(st.sampled_from(["./a", "./b"]), st.integers(0, 120).map(lambda t: t * 1000))


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=25))
def test_lateness_matches_model(spark, events):
    rows = [(i + 1, url, ts) for i, (url, ts) in enumerate(events)]
    spark.conf.set(ROWS_PER_BUCKET_CONF, "4")
    try:
        df = spark.createDataFrame([(i, "u", url, ts) for i, url, ts in rows], "line_id long, user_name string, url string, ts_ms long")
        classified = lateness.classify_lateness(df)
        got_classes = {r.line_id: r["class"] for r in classified.collect()}
        got_emitted = Counter(
            (r.trigger_line_id, r.url, r.window_start_ms, r.view_count, r.kind)
            for r in lateness.lateness_emissions(classified).collect()
        )
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    classes, emitted = lateness_model(rows)
    assert got_classes == classes
    assert got_emitted == emitted
