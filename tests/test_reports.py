"""Laws of the reports that a statement over the stored tables does not show."""

from __future__ import annotations

import os

from clickflow.jobs import streams
from clickflow.operators import reports
from clickflow.sinks.click_history import load_slice, read_history
from clickflow.sources.click_log import parse_click_log
from clickflow.sources.streams import kafka_records_as_lines
from clickflow.sources.tables import read_table
from clickflow.streaming.bounded import StreamRun

DELIVERIES = "channel string, click_id long, seq long, user_name string, url string, ts_ms long"


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_history_does_not_depend_on_slices_or_reloads(spark, scratch):
    day = reports.DAY_MS
    # Deliveries made up for this test: one repeated across slices, one without event time, one before the epoch.
    rows = [
        ("web", 1, 10, "a", "./home", day + 5), ("web", 1, 30, "a", "./home", day + 5), ("app", 1, 11, "a", None, -1),
        ("web", 2, 12, None, "./cart", None), ("web", 2, 31, "b", "./cart", 7), ("web", 3, 32, "b", "./x", 3 * day),
    ]
    deliveries = spark.createDataFrame(rows, DELIVERIES)
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    load_slice(deliveries, whole, "all")
    for _ in range(2):
        load_slice(deliveries.where("seq >= 20"), parts, "late")
        load_slice(deliveries.where("seq < 20"), parts, "early")
    expected = read_history(spark, whole)
    assert _rows(expected.clicks) == _rows(read_history(spark, parts).clicks)
    assert _rows(expected.quarantine) == _rows(read_history(spark, parts).quarantine)
    assert [row["click_id"] for row in expected.quarantine.collect()] == [2]
    assert {(r["channel"], r["click_id"]): (r["event_day"], r["deliveries"]) for r in expected.clicks.collect()} == {
        ("web", 1): (1, 2), ("app", 1): (-1, 1), ("web", 3): (3, 1)
    }
    assert {"event_day=1", "event_day=3"} <= set(os.listdir(f"{whole}/load=all"))


def test_visits_split_only_after_the_gap(spark):
    clicks = [("web", i, i, "a", f"./{i}", ts) for i, ts in enumerate([0, 100, 200, 301, 302])]
    firsts = reports.first_deliveries(spark.createDataFrame(clicks, DELIVERIES))
    orders = spark.createDataFrame([("a", 402, None), ("b", 5, 9)], "user_name string, ts_ms long, total_cents long")
    got = _rows(reports.visits(firsts, orders, gap_ms=100))
    assert got == [("a", 0, 200, 3, 0, 0, "./0", "./2"), ("a", 301, 402, 2, 1, 0, "./3", "./4"), ("b", 5, 5, 0, 1, 9, None, None)]


def test_stored_topic_is_ingested_once_across_a_restart(spark, sf_small):
    records = read_table(spark, sf_small, "topic_records").where("topic = 'clicks'")
    records = records.selectExpr("partition_id AS partition", "record_offset AS offset", "value")
    expected = parse_click_log(kafka_records_as_lines(records))
    run = StreamRun.new(spark, "topic")
    for _ in range(2):
        got = streams.stored_topic_ingest(spark, sf_small, run=run)
        assert _rows(got) == _rows(expected.clicks)
    assert expected.clicks.count() + spark.read.parquet(run.output("rejects")).count() == records.count()
