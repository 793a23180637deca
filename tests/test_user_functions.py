"""Aggregates and co-groups with the caller's own functions, against Spark's own results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.operators import joins, reports, user_functions
from clickflow.operators.user_functions import Aggregate, aggregate_with, cogroup_with

MEAN = Aggregate(
    create=lambda: (0, 0),
    add=lambda total, rows: (total[0] + sum(rows["n"]), total[1] + len(rows["n"])),
    merge=lambda one, other: (one[0] + other[0], one[1] + other[1]),
    finish=lambda total: total[0] / total[1],
)


@pytest.fixture(scope="module")
def rows(spark):
    # A hot key, a null key and keys whose parts would run together.
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("k"), F.col("id") % 900))
    return spark.range(30_000).select(key.alias("user"), (F.col("id") % 2).alias("day"), (F.col("id") % 101).alias("n")).repartition(5)


@pytest.mark.parametrize("held", [10, 50_000])
def test_mean_equals_the_built_in_one(rows, monkeypatch, held):
    monkeypatch.setattr(user_functions, "HELD_RESULTS", held)
    got = {(row.user, row.day): row.mean for row in aggregate_with(rows, ["user", "day"], MEAN, "mean double").collect()}
    expected = {(row.user, row.day): row.mean for row in rows.groupBy("user", "day").agg(F.avg("n").alias("mean")).collect()}
    assert got == pytest.approx(expected) and (None, 0) in got


def test_no_rows_no_results(rows):
    assert aggregate_with(rows.limit(0), ["user"], MEAN, "mean double").count() == 0


def test_a_hot_key_is_added_up_before_the_shuffle(rows):
    """A key that a third of all rows have must reach the merge as one partial result per task."""
    sizes = Aggregate(create=lambda: 0, add=lambda n, part: n, merge=lambda a, b: a + b + 1, finish=lambda merges: merges)
    merges = {row.user: row.merges for row in aggregate_with(rows, ["user"], sizes, "merges long").collect()}
    assert merges["hot"] == 4


def test_active_time_counts_covered_time_once(spark):
    day = reports.DAY_MS
    clicks = [("a", 0), ("a", 10), ("a", 0), ("a", 1_000), ("a", day - 1), ("b", -5), (None, 3), ("c", None)]
    got = reports.active_time(spark.createDataFrame(clicks, "user_name string, ts_ms long").repartition(4), span_ms=100).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 110 + 100 + 100), ("b", -1, 100)]


def test_cogroup_function_sees_both_sides(spark):
    orders = spark.createDataFrame([("a", 1_000, "o1"), ("a", 6_000, "o2"), ("b", 1, "o3"), (None, 1, "o4")], "user_name string, ts_ms long, order_id string")
    clicks = spark.createDataFrame([("a", 1_500, 1), ("a", 4_999, 2), ("c", 5, 3), (None, 1, 4)], "user_name string, ts_ms long, seq long")
    keyed = [
        df.where("user_name IS NOT NULL").withColumn("window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(5_000)))
        for df in (orders, clicks)
    ]

    def lists(key, left, right):
        yield *key, sorted(left["order_id"].to_pylist()), sorted(right["seq"].to_pylist())

    output = "user_name string, window_start_ms long, order_ids array<string>, click_seqs array<long>"
    got = cogroup_with(*keyed, ["user_name", "window_start_ms"], lists, output)
    expected = joins.window_cogroup(orders, clicks).select(got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    nothing = cogroup_with(*keyed, ["user_name"], lambda key, left, right: [], "x long")
    assert nothing.count() == 0
