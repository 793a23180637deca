"""Reports about customers: who they are, what brings them, what they view and whether they come back."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickflow.functions.columns import trim_control
from clickflow.operators.reports import event_day
from clickflow.plans.prefix_scan import prefix_scan


@F.pandas_udf(StringType())
def fold_case(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Full Unicode case folding, which Spark's ``lower`` is not: ``STRASSE`` and ``straße`` fold to the same."""
    for batch in names:
        yield batch.map(str.casefold, na_action="ignore")


def customer_directory(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """One entry per customer with all spellings of the name and how often it occurs.

    ``clicks`` come from ``channel_clicks``. Names that differ only in case or in
    control characters and spaces at their ends are one customer; blank names are
    nobody. Returns ``customer, spellings, web_clicks, app_clicks, orders``, where
    a click delivered several times counts once, under whatever spellings.

    Clicks are first counted by the set of names that they were delivered with,
    so case folding, which needs Python, sees each name a few times only.
    """
    delivered = clicks.groupBy("channel", "click_id").agg(F.array_sort(F.collect_set("user_name")).alias("names"))
    counts = delivered.groupBy("channel", "names").count()
    ordered = orders.groupBy("user_name").count().select(F.lit("order").alias("channel"), F.array("user_name").alias("names"), "count")
    named = counts.unionByName(ordered).select("*", F.explode("names").alias("name")).where("name IS NOT NULL")
    entries = (
        named.withColumn("customer", fold_case(trim_control("name")))
        .where("customer <> ''")
        .groupBy("customer", "channel", "names")
        .agg(F.collect_set("name").alias("spellings"), F.first("count").alias("count"))
    )

    def total(channel: str, name: str):
        return F.sum(F.when(F.col("channel") == channel, F.col("count")).otherwise(0)).alias(name)

    spellings = F.array_sort(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias("spellings")
    return entries.groupBy("customer").agg(
        spellings, total("web", "web_clicks"), total("app", "app_clicks"), total("order", "orders")
    )


def visitor_retention(clicks: DataFrame) -> DataFrame:
    """How many users first seen on a day come back later: ``first_day, days_later, users``.

    A user's days are gathered map-side, so a user costs one row however much they click.
    """
    timed = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    users = timed.groupBy("user_name").agg(F.collect_set(event_day()).alias("days"))
    seen = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return seen.groupBy("first_day", (F.col("day") - F.col("first_day")).alias("days_later")).agg(F.count("*").alias("users"))


def referral_revenue(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per day and the outside link that last brought the customer.

    Returns ``event_day, referrer, orders, order_cents``. An order is credited to
    its user's latest click with a referrer at or before it (on ties the largest
    ``seq``), however long ago; a null referrer stands for orders without one.
    """
    links = clicks.where(F.col("referrer").isNotNull() & F.col("user_name").isNotNull())
    links = links.select("user_name", "ts_ms", F.struct("ts_ms", "seq", "referrer").alias("link"))
    placed = orders.select("user_name", "ts_ms", F.lit(1).alias("orders"), F.coalesce("total_cents", F.lit(0)).alias("order_cents"))
    moments = (
        links.unionByName(placed, allowMissingColumns=True)
        .groupBy("user_name", "ts_ms")
        .agg(F.max("link").alias("link"), F.sum("orders").alias("orders"), F.sum("order_cents").alias("order_cents"))
    )
    credited = prefix_scan(moments, keys=["user_name"], order=["ts_ms"], aggregates={"last_link": ("max", F.col("link"))})
    return (
        credited.where("orders > 0")
        .groupBy(event_day().alias("event_day"), F.col("last_link.referrer").alias("referrer"))
        .agg(F.sum("orders").alias("orders"), F.sum("order_cents").alias("order_cents"))
    )


def also_viewed(clicks: DataFrame, product_prefix: str = "./prod?id=", places: int = 10) -> DataFrame:
    """For every product the others that most visitors viewed in the same session.

    Returns ``product, place, other_product, visitors``. A visitor counts once
    for two products, in however many sessions; equal numbers are ordered by
    product. Each pair is built and counted in one direction only, and turned round when
    the counts are known.
    """
    product = F.substring_index(F.substring("url", len(product_prefix) + 1, 2**31 - 1), "&", 1)
    session = ["user_name", "session_id"]
    viewed = clicks.where(F.col("url").startswith(product_prefix)).select(*session, product.alias("product"))
    viewed = viewed.where("product <> '' AND user_name IS NOT NULL AND session_id IS NOT NULL").distinct()
    pairs = viewed.join(viewed.withColumnRenamed("product", "other_product"), session).where("product < other_product")
    counts = pairs.select("user_name", "product", "other_product").distinct().groupBy("product", "other_product").count()
    there, back = F.struct("product", "other_product"), F.struct(F.col("other_product").alias("product"), F.col("product").alias("other_product"))
    both = counts.select(F.explode(F.array(there, back)).alias("pair"), F.col("count").alias("visitors")).select("pair.*", "visitors")
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("visitors"), "other_product"))
    ranked = both.withColumn("place", place).where(F.col("place") <= places)
    return ranked.select("product", F.col("place").cast("long").alias("place"), "other_product", "visitors")
