"""Reports for the shop: visits, conversion, settlement, hot pages, crawlers and the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import reports
from clickflow.session import run_folder
from clickflow.sinks.click_history import load_slice, read_history
from clickflow.sources.tables import read_clicks, read_table


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_clicks(read_table(spark, data_dir, "web_clicks"), read_table(spark, data_dir, "app_clicks"))


_FIRST_SQL = """
WITH both_channels AS (
  SELECT 'web' AS channel, click_id, seq, user_name, url, ts_ms FROM web_clicks
  UNION ALL SELECT 'app', click_id, seq, user_name, url, ts_ms FROM app_clicks
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY channel, click_id ORDER BY seq) AS n,
         count(*) OVER (PARTITION BY channel, click_id) AS deliveries
  FROM both_channels
), firsts AS (SELECT * FROM numbered WHERE n = 1)
"""


def click_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both channels loaded into one click history by day, every click once."""
    folder = run_folder(spark, "click_history")
    load_slice(_deliveries(spark, data_dir), folder, "all")
    return read_history(spark, folder).clicks.select(
        "channel", "click_id", "first_seq", "user_name", "url", "ts_ms", "event_day", "deliveries"
    )


CLICK_HISTORY_LOAD_SQL = _FIRST_SQL + """
SELECT channel, click_id, seq AS first_seq, user_name, url, ts_ms,
       CAST(floor(ts_ms / 86400000) AS BIGINT) AS event_day, deliveries
FROM firsts WHERE ts_ms IS NOT NULL
"""


def visit_report(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Every user's visits with clicks, entry and exit page, orders and order value."""
    clicks = reports.first_deliveries(_deliveries(spark, data_dir))
    return reports.visits(clicks, read_table(spark, data_dir, "shop_orders"), gap_ms)


VISIT_REPORT_SQL = _FIRST_SQL + """
, activities AS (
  SELECT user_name, ts_ms, {'t': ts_ms, 's': seq, 'c': CASE channel WHEN 'web' THEN 0 ELSE 1 END, 'url': url} AS click,
         0 AS orders, 0 AS cents
  FROM firsts WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
  UNION ALL SELECT user_name, ts_ms, NULL, 1, coalesce(total_cents, 0) FROM shop_orders
), gaps AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM activities
), numbered_visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts_ms) AS visit FROM gaps
)
SELECT user_name, min(ts_ms) AS visit_start_ms, max(ts_ms) AS visit_end_ms, count(click) AS clicks,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(cents) AS BIGINT) AS order_cents,
       (min(click) FILTER (WHERE click IS NOT NULL)).url AS entry_url,
       (max(click) FILTER (WHERE click IS NOT NULL)).url AS exit_url
FROM numbered_visits GROUP BY user_name, visit
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visitors view a product, open the cart and order."""
    return reports.conversion_funnel(read_clicks(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


CONVERSION_FUNNEL_SQL = """
WITH c AS (SELECT user_name, url, ts_ms, CAST(floor(ts_ms / 86400000) AS BIGINT) AS event_day FROM web_clicks WHERE user_name IS NOT NULL),
v AS (SELECT event_day, user_name, ts_ms FROM c WHERE starts_with(url, './prod?id=')),
k AS (
  SELECT DISTINCT c.event_day, c.user_name, c.ts_ms
  FROM c JOIN v ON c.event_day = v.event_day AND c.user_name = v.user_name AND c.ts_ms >= v.ts_ms WHERE c.url = './cart'
), b AS (
  SELECT DISTINCT k.event_day, k.user_name
  FROM k JOIN shop_orders o ON o.user_name = k.user_name AND o.ts_ms >= k.ts_ms AND floor(o.ts_ms / 86400000) = k.event_day
)
SELECT event_day, count(DISTINCT user_name) AS visitors,
       (SELECT count(DISTINCT user_name) FROM v WHERE v.event_day = c.event_day) AS viewers,
       (SELECT count(DISTINCT user_name) FROM k WHERE k.event_day = c.event_day) AS cart_users,
       (SELECT count(*) FROM b WHERE b.event_day = c.event_day) AS buyers
FROM c GROUP BY event_day
"""


def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the app took against what the payment provider confirmed, per order."""
    tables = (read_table(spark, data_dir, name) for name in ("shop_orders", "app_payments", "gateway_payments"))
    return reports.settle_payments(*tables)


PAYMENT_SETTLEMENT_SQL = """
WITH a AS (SELECT order_id, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM app_payments) GROUP BY order_id),
g AS (
  SELECT order_id, CASE WHEN count(*) = count(amount_cents) THEN sum(amount_cents) END AS cents
  FROM (SELECT DISTINCT * FROM gateway_payments) WHERE lower(status) = 'success' GROUP BY order_id
), ids AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM app_payments UNION SELECT order_id FROM gateway_payments
)
SELECT order_id, order_id IN (SELECT order_id FROM shop_orders) AS ordered,
       CAST(a.cents AS BIGINT) AS app_cents, CAST(g.cents AS BIGINT) AS gateway_cents,
       CASE WHEN a.order_id IS NULL AND g.order_id IS NULL THEN 'unpaid' WHEN g.order_id IS NULL THEN 'unconfirmed'
            WHEN a.order_id IS NULL THEN 'unclaimed' WHEN g.cents IS NULL THEN 'unknown'
            WHEN a.cents = g.cents THEN 'settled' ELSE 'differs' END AS outcome
FROM ids LEFT JOIN a USING (order_id) LEFT JOIN g USING (order_id)
"""


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed pages of the past hour, every five minutes."""
    return reports.hot_pages(read_clicks(spark, data_dir))


HOT_PAGES_SQL = """
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 300000) + 300000) % 300000) - 300000 * k AS window_start_ms
  FROM web_clicks, range(0, 12) r(k) WHERE url IS NOT NULL
), c AS (SELECT window_start_ms, url, count(*) AS view_count FROM w GROUP BY ALL)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms,
       rank() OVER (PARTITION BY window_start_ms ORDER BY view_count DESC) AS place, url, view_count
FROM c QUALIFY place <= 10
"""


def watermark_delay_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long event-time jobs must wait so that a wanted share of clicks is in time."""
    return reports.delay_for_share(read_clicks(spark, data_dir))


WATERMARK_DELAY_PLANNING_SQL = """
WITH latest AS (
  SELECT ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM web_clicks
), needed AS (
  SELECT greatest(0, coalesce(latest - (ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000) + 1, 0)) AS delay_ms FROM latest
), chosen AS (
  SELECT keep_permille,
         (SELECT min(delay_ms) FROM (SELECT delay_ms, cume_dist() OVER (ORDER BY delay_ms) AS share FROM needed)
          WHERE round(share * (SELECT count(*) FROM needed)) * 1000 >= keep_permille * (SELECT count(*) FROM needed)) AS delay_ms
  FROM (VALUES (900), (990), (999), (1000)) wanted(keep_permille)
)
SELECT keep_permille, delay_ms, (SELECT count(*) FROM needed WHERE needed.delay_ms > chosen.delay_ms) AS late_clicks
FROM chosen WHERE delay_ms IS NOT NULL
"""


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that click like machines, to be left out of page-view and visitor reports."""
    return reports.crawler_accounts(reports.first_deliveries(_deliveries(spark, data_dir)))


CRAWLER_ACCOUNTS_SQL = _FIRST_SQL + """
, minutes AS (
  SELECT user_name, floor(ts_ms / 60000) AS minute, count(*) AS n
  FROM firsts WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
)
SELECT user_name, CAST(sum(n) AS BIGINT) AS clicks, count(*) FILTER (WHERE n >= 20) AS busy_minutes,
       max(n) AS peak_minute_clicks, coalesce(sum(n) FILTER (WHERE n >= 20), 0) / sum(n) AS busy_share
FROM minutes GROUP BY user_name HAVING coalesce(sum(n) FILTER (WHERE n >= 20), 0) / sum(n) >= 0.5
"""


def user_active_time(spark: SparkSession, data_dir: str, span_ms: int = 30_000) -> DataFrame:
    """How long each user was active per day, a click counting for half a minute."""
    return reports.active_time(read_clicks(spark, data_dir), span_ms)


USER_ACTIVE_TIME_SQL = """
WITH timed AS (
  SELECT user_name, CAST(floor(ts_ms / 86400000) AS BIGINT) AS event_day, ts_ms,
         lead(ts_ms) OVER (PARTITION BY user_name, CAST(floor(ts_ms / 86400000) AS BIGINT) ORDER BY ts_ms) AS next_ms
  FROM web_clicks WHERE user_name IS NOT NULL
)
SELECT user_name, event_day, CAST(sum(least(30000, coalesce(next_ms - ts_ms, 30000))) AS BIGINT) AS active_ms
FROM timed GROUP BY user_name, event_day
"""
