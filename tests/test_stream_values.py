"""Windowed streams over several batches give the values of the batch jobs when no row comes late."""

from __future__ import annotations

from collections import Counter

import pytest

from clickflow.jobs import clicks, streams
from clickflow.operators import projections
from tests.test_streams import as_multiset, web_rows, write_parts


@pytest.fixture(scope="module")
def ordered_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ordered"))
    rows = web_rows(240, ordered_time=True)
    write_parts(spark, folder, "web_clicks", rows, 3)
    orders = [(f"ord-{row[0]}", row[2], row[4] + 700, 100, 1) for row in rows[::4] if row[2]]
    write_parts(spark, folder, "shop_orders", orders, 3)
    return folder


@pytest.mark.parametrize("name", ["window_user_clicks", "window_uv", "window_mean_time", "window_join", "window_cogroup"])
def test_ordered_stream_equals_batch(spark, ordered_tables, name):
    expected = getattr(clicks, name)(spark, ordered_tables)
    got = getattr(streams, f"stream_{name}")(spark, ordered_tables, max_files=1)
    as_text = [f"CAST({column} AS STRING) AS {column}" for column in expected.columns]
    assert set(got.columns) == set(expected.columns)
    counted = as_multiset(got.selectExpr(*as_text), expected.columns)
    assert counted == as_multiset(expected.selectExpr(*as_text), expected.columns) and counted


def test_routes_are_written_to_their_own_folders(spark, scratch):
    rows = [("a", 1), ("b", 2), ("c", 3), (None, 4), ("a", 5)]
    routed = spark.createDataFrame([(user, n, user if user in ("a", "b") else "main") for user, n in rows], "user_name string, n int, route string")
    projections.write_routes(routed, f"{scratch}/routes")
    for route, numbers in (("a", [1, 5]), ("b", [2]), ("main", [3, 4])):
        assert Counter(row.n for row in spark.read.parquet(f"{scratch}/routes/route={route}").collect()) == Counter(numbers)
