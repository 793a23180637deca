"""Customer reports without a reference statement, and alerts on abandoned carts over several batches."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from clickflow import schemas
from clickflow.jobs import customers, streams
from clickflow.operators import customers as operators
from clickflow.sources.tables import read_table
from clickflow.streaming.bounded import StreamRun
from tests.compare import assert_same
from tests.test_streams import write_parts

MINUTE = 60_000
BLANK = "".join(map(chr, range(0x21)))


def _directory(clicks, orders):
    """Entries by plain Python from ``(channel, click_id, name)`` rows and the names of orders."""
    spellings, seen, ordered = defaultdict(set), defaultdict(set), defaultdict(int)
    for channel, click_id, name in [*clicks, *(("order", None, name) for name in orders)]:
        customer = (name or "").strip(BLANK).casefold()
        if customer:
            spellings[customer].add(name)
            ordered[customer] += channel == "order"
            seen[customer, channel].add(click_id)
    return sorted(
        (c, sorted(names), len(seen[c, "web"]), len(seen[c, "app"]), ordered[c]) for c, names in spellings.items()
    )


def test_directory_merges_spellings(spark):
    # Names made up for this test: other case, blanks at the ends, accents, a no-break space, one click under two spellings.
    names = ["STRASSE", "straße", " Ann\t", "ann", "Änn", " ann", "", " \x00", None, "a n n"]
    clicks = [("web" if i % 3 else "app", i, name) for i, name in enumerate(names)]
    clicks += [("web", 1, "Straße"), ("web", 1, "bob"), ("web", 1, "bob")]
    orders = ["ANN", "ann", "nobody else"]
    rows = spark.createDataFrame(clicks, "channel string, click_id long, user_name string")
    got = operators.customer_directory(rows, spark.createDataFrame([(name,) for name in orders], "user_name string"))
    assert sorted(map(tuple, got.collect())) == _directory(clicks, orders)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_of_stored_tables(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    clicks = [
        (channel, *row)
        for channel in ("web", "app")
        for row in read_table(spark, data_dir, f"{channel}_clicks").select("click_id", "user_name").collect()
    ]
    orders = [row.user_name for row in read_table(spark, data_dir, "shop_orders").select("user_name").collect()]
    assert sorted(map(tuple, customers.customer_directory(spark, data_dir).collect())) == _directory(clicks, orders)


def _write(spark, data_dir, name, moments):
    columns = schemas.TABLES[name].names
    rows = [{"user_name": user, "ts_ms": minute * MINUTE, "url": "./cart"} for user, minute in moments]
    write_parts(spark, data_dir, name, [tuple(row.get(column) for column in columns) for row in rows], 1)


@pytest.mark.parametrize("stops", [False, True])
def test_each_abandoned_cart_is_published_once(spark, scratch, stops):
    slices = [
        # (cart views, orders) in minutes: "b" orders in time, "c" one minute late, "d" looks again.
        ([("a", 0), ("a", 0), ("b", 1), ("c", 2), ("d", 3), ("d", 33)], [("b", 31), ("c", 33)]),
        ([("e", 300)], [("x", 90)]),  # clicks far ahead of orders
        ([("a", 0), ("e", 300), ("f", 290)], [("e", 310), ("x", 400)]),  # a redelivery hours later is set aside
        ([("g", 500)], [("a", 20), ("x", 520)]),  # and so is an order that comes too late
    ]
    run = StreamRun.new(spark, "test_abandoned_carts")
    for views, orders in slices:
        _write(spark, scratch, "web_clicks", views)
        _write(spark, scratch, "shop_orders", orders)
        if stops:
            streams.stream_abandoned_carts(spark, scratch, run=run, finish=False)
    got = streams.stream_abandoned_carts(spark, scratch, run=run, max_files=1)
    assert sorted((row.user_name, row.cart_ms // MINUTE) for row in got.collect()) == [
        ("a", 0), ("c", 2), ("d", 33), ("f", 290), ("g", 500)
    ]
    for name, late in (("web_clicks", ("a", 0)), ("shop_orders", ("a", 20 * MINUTE))):
        aside = spark.read.parquet(run.output(f"late_{name}")).select("user_name", "ts_ms").collect()
        assert [tuple(row) for row in aside] == [late]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_abandoned_carts_of_stored_tables(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(streams.stream_abandoned_carts(spark, data_dir), data_dir, streams.STREAM_ABANDONED_CARTS_SQL)
