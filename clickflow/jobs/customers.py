"""Customer reports: directory of names, retention, revenue by referring link and products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import customers
from clickflow.operators.reports import channel_clicks
from clickflow.sources.tables import read_table


def _both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_clicks(read_table(spark, data_dir, "web_clicks"), read_table(spark, data_dir, "app_clicks"))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings under which each customer appears on the website, in the app and in orders."""
    return customers.customer_directory(_both_channels(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return customers.visitor_retention(_both_channels(spark, data_dir))


VISITOR_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT user_name, CAST(floor(ts_ms / 86400000) AS BIGINT) AS day
  FROM (SELECT user_name, ts_ms FROM web_clicks UNION ALL SELECT user_name, ts_ms FROM app_clicks)
  WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
), firsts AS (SELECT user_name, min(day) AS first_day FROM days GROUP BY user_name)
SELECT first_day, day - first_day AS days_later, count(*) AS users FROM days JOIN firsts USING (user_name) GROUP BY ALL
"""


def referral_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day and outside link that last brought the customer."""
    return customers.referral_revenue(read_table(spark, data_dir, "web_clicks"), read_table(spark, data_dir, "shop_orders"))


REFERRAL_REVENUE_SQL = """
WITH links AS (
  SELECT user_name, ts_ms, arg_max(referrer, seq) AS referrer
  FROM web_clicks WHERE referrer IS NOT NULL AND user_name IS NOT NULL GROUP BY user_name, ts_ms
)
SELECT CAST(floor(o.ts_ms / 86400000) AS BIGINT) AS event_day, referrer, count(*) AS orders,
       CAST(sum(coalesce(total_cents, 0)) AS BIGINT) AS order_cents
FROM shop_orders o ASOF LEFT JOIN links ON o.user_name = links.user_name AND o.ts_ms >= links.ts_ms
GROUP BY ALL
"""


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product the ten others that most visitors viewed in the same session."""
    return customers.also_viewed(read_table(spark, data_dir, "web_clicks"))


ALSO_VIEWED_PRODUCTS_SQL = """
WITH viewed AS (
  SELECT DISTINCT user_name, session_id, split_part(substr(url, 11), '&', 1) AS product
  FROM web_clicks WHERE starts_with(url, './prod?id=') AND user_name IS NOT NULL AND session_id IS NOT NULL
), pairs AS (
  SELECT a.product, b.product AS other_product, count(DISTINCT user_name) AS visitors
  FROM viewed a JOIN viewed b USING (user_name, session_id)
  WHERE a.product <> b.product AND a.product <> '' AND b.product <> '' GROUP BY ALL
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY visitors DESC, other_product) AS place, other_product, visitors
FROM pairs QUALIFY place <= 10
"""
