"""Physical plans of the batch jobs: no all-pairs joins, no row-at-a-time Python,
and filters on stored columns pushed into the Parquet scan."""

from __future__ import annotations

import inspect
import re

import pytest

from clickflow.jobs import click_log, clicks, payments, words
from clickflow.operators import partitioning, windows

JOBS = [
    (name, fn)
    for module in (clicks, click_log, words, payments)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_all_pairs_join_or_row_python(spark, sf_small, name, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_user_filter_reaches_the_scan(spark, sf_small):
    plan = clicks.filter_user(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_name,qa_loadbot)" in plan


def test_text_lines_round_trip(spark, scratch):
    from clickflow.sinks.files import write_lines
    from clickflow.sources.text import read_lines

    # Made-up lines for the test, with an empty line and non-ASCII text.
    lines = spark.createDataFrame([("héllo world",), ("",), ("a  b ",)], "value string")
    write_lines(lines, f"{scratch}/text", lines_per_file=1)
    back = read_lines(spark, f"{scratch}/text")
    assert sorted(r.value for r in back.collect()) == ["", "a  b ", "héllo world"]
    assert back.select("line_id").distinct().count() == 3


def test_running_windows_split_hot_keys_by_range(spark, sf_small):
    """Per-user running windows are partitioned by (user, order range), never by user alone."""
    import re

    plan = clicks.running_user_clicks(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    row_level = [s for s in specs if "_tag" in s]
    assert row_level and all(re.match(r"user_name#\d+, _bucket#\d+", s) for s in row_level), specs


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_single_partition_window_over_rows(spark, sf_small, name, job):
    """A window without a partition key may only run over the small per-range
    or per-time-cell summary tables, never over the rows themselves."""
    import re

    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0]
        if " ASC " in first or " DESC " in first:
            assert re.match(r"\s*_(bucket|cell)#\d+L? (ASC|DESC)", first), f"{name}: unpartitioned window on {first}"


def test_sliding_windows_take_more_tasks_for_more_rows(spark, monkeypatch):
    clicks = spark.range(300).selectExpr("'u' || id % 7 AS user_name", "id * 900 - 60000 AS ts_ms")
    expected = sorted(windows.sliding_pv_per_uv(clicks).collect())
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    many = windows.sliding_pv_per_uv(clicks)
    assert sorted(many.collect()) == expected
    assert re.search(r"hashpartitioning\(user_name#\d+, stretch#\d+L, 3\d\)", many._jdf.queryExecution().executedPlan().toString())
