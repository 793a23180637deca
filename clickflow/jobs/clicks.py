"""Batch jobs over the stored browser and app click tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily. Jobs with an
exactly defined result carry a DuckDB statement over the same tables
(registered as views under their table names) that states that result; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import joins, lateness, partitioning, projections, running, windows
from clickflow.plans.prefix_scan import global_buckets, order_cuts
from clickflow.session import configure
from clickflow.sources.tables import click_events as project_click_events
from clickflow.sources.tables import read_clicks, read_table

# Parameters of the named-user jobs: the crawler account and a second user.
USER = "qa_loadbot"
USER_A = "qa_loadbot"
USER_B = "Feraqüa_1z7k"


def _web(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clicks(spark, data_dir, "web_clicks")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders").select("order_id", "user_name", "ts_ms")


# --- loading and stateless operators -------------------------------------------------

def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser clicks as typed click events with a UTC event-time column.

    The session is set to UTC so the ``ts`` instants also render in UTC.
    """
    configure(spark)
    return project_click_events(read_table(spark, data_dir, "web_clicks"))


CLICK_EVENTS_SQL = """
SELECT seq, user_name, url, ts_ms, make_timestamp(ts_ms * 1000) AS ts FROM web_clicks
"""


def project_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its user."""
    return projections.project_user(_web(spark, data_dir))


PROJECT_USER_SQL = "SELECT seq, user_name FROM web_clicks"


def filter_user(spark: SparkSession, data_dir: str, user: str = USER) -> DataFrame:
    """The clicks of one named user."""
    return projections.filter_user(_web(spark, data_dir), user)


FILTER_USER_SQL = f"SELECT seq, user_name, url, ts_ms FROM web_clicks WHERE user_name = '{USER}'"


def flat_map_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs of the clicks of two named users."""
    return projections.flat_map_conditional(_web(spark, data_dir), USER_A, USER_B)


FLAT_MAP_CONDITIONAL_SQL = f"SELECT seq, url FROM web_clicks WHERE user_name IN ('{USER_A}', '{USER_B}')"


def flat_map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click fanned out into url, user and timestamp rows."""
    return projections.flat_map_fields(_web(spark, data_dir))


FLAT_MAP_FIELDS_SQL = """
SELECT seq, 1 AS pos, url AS value FROM web_clicks
UNION ALL SELECT seq, 2, user_name FROM web_clicks
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM web_clicks
"""


def split_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two named-user branches and a remainder, tagged with the branch name."""
    return projections.tagged_branches(projections.split_by_filter(_web(spark, data_dir), USER_A, USER_B))


SPLIT_BY_FILTER_SQL = f"""
SELECT 'a' AS branch, seq, user_name, url, ts_ms FROM web_clicks WHERE user_name = '{USER_A}'
UNION ALL SELECT 'b', seq, user_name, url, ts_ms FROM web_clicks WHERE user_name = '{USER_B}'
UNION ALL SELECT 'rest', seq, user_name, url, ts_ms FROM web_clicks
  WHERE user_name IS NULL OR (user_name <> '{USER_A}' AND user_name <> '{USER_B}')
"""


def route_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click routed to ``a``, ``b`` or ``main``, first match winning."""
    return projections.route(_web(spark, data_dir), USER_A, USER_B)


ROUTE_SIDE_OUTPUTS_SQL = f"""
SELECT CASE WHEN user_name = '{USER_A}' THEN 'a' WHEN user_name = '{USER_B}' THEN 'b' ELSE 'main' END AS route,
       seq, user_name, url, ts_ms
FROM web_clicks
"""


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and orders mapped into one activity feed."""
    return projections.co_map(_web(spark, data_dir), read_table(spark, data_dir, "shop_orders"))


CO_MAP_SQL = """
SELECT 'click' AS kind, CAST(seq AS VARCHAR) AS id, user_name, ts_ms, 'Click' || url AS detail FROM web_clicks
UNION ALL
SELECT 'order', order_id, user_name, ts_ms, 'Order' || order_id FROM shop_orders
"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser and app clicks merged into one click stream."""
    return projections.union_clicks(_web(spark, data_dir), read_clicks(spark, data_dir, "app_clicks"))


UNION_STREAMS_SQL = """
SELECT 'web' AS channel, seq, user_name, url, ts_ms FROM web_clicks
UNION ALL SELECT 'app', seq, user_name, url, ts_ms FROM app_clicks
"""


def rebalance(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks spread evenly over ``n`` partitions."""
    return partitioning.rebalance(_web(spark, data_dir).select("seq"), n).select(
        "seq", F.col("partition_id").cast("int").alias("partition_id")
    )


def partition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks placed by the rule ``seq mod 2`` in ``n`` partitions."""
    clicks = _web(spark, data_dir).select("seq")
    return partitioning.partition_by_rule(clicks, n, partitioning.key_modulo("seq", 2)).select(
        "seq", F.col("partition_id").cast("int").alias("partition_id")
    )


PARTITION_CUSTOM_SQL = "SELECT seq, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS partition_id FROM web_clicks"


# --- windows ---------------------------------------------------------------------------

def _start(size: int) -> str:
    return f"(ts_ms - (((ts_ms % {size}) + {size}) % {size}))"


def url_view_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Views per URL in tumbling windows."""
    return windows.url_view_count(_web(spark, data_dir), size_ms)


URL_VIEW_COUNT_SQL = f"""
SELECT url, count(*) AS view_count, {_start(10000)} AS window_start_ms, {_start(10000)} + 10000 AS window_end_ms
FROM web_clicks GROUP BY ALL
"""


def window_user_clicks(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Clicks per user in tumbling windows."""
    return windows.window_user_clicks(_web(spark, data_dir), size_ms)


WINDOW_USER_CLICKS_SQL = f"""
SELECT user_name, {_start(5000)} AS window_start_ms, {_start(5000)} + 5000 AS window_end_ms, count(*) AS clicks
FROM web_clicks GROUP BY ALL
"""


def window_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Exact unique visitors per tumbling window."""
    return windows.window_uv(_web(spark, data_dir), size_ms)


WINDOW_UV_SQL = f"""
SELECT {_start(10000)} AS window_start_ms, {_start(10000)} + 10000 AS window_end_ms,
       count(DISTINCT user_name) AS uv
FROM web_clicks GROUP BY ALL
"""


def window_process_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Unique visitors per window from a function that sees each window's clicks."""
    return windows.process_windows(_web(spark, data_dir), windows.distinct_user_count, size_ms)


WINDOW_PROCESS_UV_SQL = WINDOW_UV_SQL


def window_mean_time(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Integer mean event time per tumbling window."""
    return windows.window_mean_time(_web(spark, data_dir), size_ms)


WINDOW_MEAN_TIME_SQL = f"""
SELECT {_start(5000)} AS window_start_ms, {_start(5000)} + 5000 AS window_end_ms,
       CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS mean_ts_ms
FROM web_clicks GROUP BY ALL
"""


def sliding_pv_per_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000, slide_ms: int = 2_000) -> DataFrame:
    """Views per visitor in sliding windows."""
    return windows.sliding_pv_per_uv(_web(spark, data_dir), size_ms, slide_ms)


SLIDING_PV_PER_UV_SQL = """
WITH w AS (
  SELECT user_name, (ts_ms - (((ts_ms % 2000) + 2000) % 2000)) - 2000 * k AS window_start_ms
  FROM web_clicks, range(0, 5) r(k)
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, count(*) AS pv,
       count(DISTINCT user_name) AS uv,
       CASE WHEN count(DISTINCT user_name) > 0 THEN count(*) / count(DISTINCT user_name) END AS pv_per_uv
FROM w GROUP BY window_start_ms
"""


def hourly_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per hour."""
    return windows.pv_uv(_web(spark, data_dir), 3_600_000)


HOURLY_PV_UV_SQL = f"""
SELECT {_start(3600000)} AS window_start_ms, {_start(3600000)} + 3600000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT user_name) AS uv
FROM web_clicks GROUP BY ALL
"""


def cross_channel_window_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Views and unique visitors per window over browser and app clicks together."""
    merged = projections.union_clicks(_web(spark, data_dir), read_clicks(spark, data_dir, "app_clicks"))
    return windows.pv_uv(merged.where(F.col("ts_ms").isNotNull()), size_ms)


CROSS_CHANNEL_WINDOW_UV_SQL = f"""
WITH u AS (SELECT user_name, ts_ms FROM web_clicks UNION ALL SELECT user_name, ts_ms FROM app_clicks)
SELECT {_start(10000)} AS window_start_ms, {_start(10000)} + 10000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT user_name) AS uv
FROM u WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def hourly_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated unique visitors per hour from HyperLogLog sketches."""
    return windows.approx_uv(_web(spark, data_dir), [], 3_600_000)


def url_hourly_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated unique visitors per URL and hour from mergeable sketches."""
    return windows.approx_uv(_web(spark, data_dir), ["url"], 3_600_000)


# --- joins ------------------------------------------------------------------------------

def window_join(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Orders paired with the same user's clicks in the same tumbling window."""
    return joins.window_join(_orders(spark, data_dir), _web(spark, data_dir), size_ms)


WINDOW_JOIN_SQL = f"""
SELECT o.order_id, c.seq, o.user_name, (o.ts_ms - (((o.ts_ms % 5000) + 5000) % 5000)) AS window_start_ms,
       o.ts_ms AS order_ts_ms, c.ts_ms AS click_ts_ms
FROM shop_orders o JOIN web_clicks c
  ON o.user_name = c.user_name
 AND (o.ts_ms - (((o.ts_ms % 5000) + 5000) % 5000)) = {_start(5000).replace('ts_ms', 'c.ts_ms')}
"""


def outer_window_join(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Full outer window join of orders and clicks."""
    return joins.window_join(_orders(spark, data_dir), _web(spark, data_dir), size_ms, how="full")


OUTER_WINDOW_JOIN_SQL = """
WITH o AS (SELECT order_id, user_name, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS w FROM shop_orders),
     c AS (SELECT seq, user_name, ts_ms, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS w FROM web_clicks)
SELECT o.order_id, c.seq, coalesce(o.user_name, c.user_name) AS user_name, coalesce(o.w, c.w) AS window_start_ms,
       o.ts_ms AS order_ts_ms, c.ts_ms AS click_ts_ms
FROM o FULL OUTER JOIN c ON o.user_name = c.user_name AND o.w = c.w
"""


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paired with the same user's clicks from 5 s before to 10 s after."""
    clicks = read_table(spark, data_dir, "web_clicks").select("seq", "user_name", "ts_ms", "url")
    return joins.interval_join(_orders(spark, data_dir), clicks, -5_000, 10_000)


INTERVAL_JOIN_SQL = """
SELECT o.order_id, c.seq, o.user_name, o.ts_ms AS order_ts_ms, c.ts_ms AS click_ts_ms, c.url
FROM shop_orders o JOIN web_clicks c
  ON o.user_name = c.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the user's clicks from 5 s before to 10 s after it."""
    clicks = read_table(spark, data_dir, "web_clicks").select("seq", "user_name", "ts_ms", "url")
    return joins.order_click_attribution(_orders(spark, data_dir), clicks, -5_000, 10_000)


ORDER_CLICK_ATTRIBUTION_SQL = """
SELECT o.order_id, o.user_name, o.ts_ms, count(c.seq) AS clicks
FROM shop_orders o LEFT JOIN web_clicks c
  ON o.user_name = c.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
GROUP BY o.order_id, o.user_name, o.ts_ms
"""


def window_cogroup(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Per user and window, the orders and clicks as two sorted lists."""
    return joins.window_cogroup(_orders(spark, data_dir), _web(spark, data_dir), size_ms)


WINDOW_COGROUP_SQL = """
WITH u AS (
  SELECT user_name, ts_ms, order_id, NULL::BIGINT AS seq FROM shop_orders WHERE user_name IS NOT NULL
  UNION ALL SELECT user_name, ts_ms, NULL, seq FROM web_clicks WHERE user_name IS NOT NULL
)
SELECT user_name, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       ts_ms - (((ts_ms % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       coalesce(list_sort(list(order_id) FILTER (WHERE order_id IS NOT NULL)), []::VARCHAR[]) AS order_ids,
       coalesce(list_sort(list(seq) FILTER (WHERE seq IS NOT NULL)), []::BIGINT[]) AS click_seqs
FROM u GROUP BY 1, 2, 3
"""


# --- running aggregates ----------------------------------------------------------------

def running_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its user's click count so far."""
    return running.running_count(_web(spark, data_dir).select("seq", "user_name"), "user_name", "seq").select(
        "seq", "user_name", "clicks"
    )


RUNNING_USER_CLICKS_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS clicks FROM web_clicks
"""


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its user's latest event time so far, url from the first click."""
    return running.running_max(_web(spark, data_dir))


RUNNING_MAX_SQL = """
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq) AS max_ts_ms
FROM web_clicks
"""


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its user's click holding the latest event time so far."""
    return running.running_max_by(_web(spark, data_dir))


RUNNING_MAX_BY_SQL = """
WITH r AS (
  SELECT seq, user_name,
         max({'t': ts_ms, 'n': -seq, 's': seq, 'u': url})
           OVER (PARTITION BY user_name ORDER BY seq) AS b
  FROM web_clicks
)
SELECT seq, user_name, b.s AS best_seq, b.u AS url, b.t AS ts_ms FROM r
"""


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most clicks; a tie goes to the newest last click."""
    return running.most_active(_web(spark, data_dir).select("seq", "user_name"))


MOST_ACTIVE_USER_SQL = """
SELECT user_name, count(*) AS clicks FROM web_clicks GROUP BY user_name
ORDER BY count(*) DESC, max(seq) DESC LIMIT 1
"""


def most_active_user_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the leading user and their click count so far."""
    clicks = _web(spark, data_dir).select("seq", "user_name")
    counts = running.running_count(clicks, "user_name", "seq")
    return running.running_leader(counts, cuts=order_cuts(clicks, "seq", min_buckets=global_buckets(clicks)))


MOST_ACTIVE_USER_TRACE_SQL = """
WITH c AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq) AS n FROM web_clicks),
     l AS (SELECT seq, max({'n': n, 's': seq, 'u': user_name}) OVER (ORDER BY seq) AS b FROM c)
SELECT seq, b.u AS leader_user, b.n AS leader_clicks FROM l
"""


# --- event time ------------------------------------------------------------------------

def click_watermarks(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Each click with the bounded-disorder watermark in force when it arrives (``ts`` in UTC)."""
    configure(spark)
    return lateness.click_watermarks(_web(spark, data_dir), delay_ms)


CLICK_WATERMARKS_SQL = """
SELECT seq, ts_ms, make_timestamp(ts_ms * 1000) AS ts,
       max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 - 1 AS watermark_ms
FROM web_clicks
"""


def union_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """The merged watermark of browser and app clicks, following the slower input."""
    return lateness.union_watermark(_web(spark, data_dir), read_clicks(spark, data_dir, "app_clicks"), delay_ms)


UNION_WATERMARK_SQL = """
WITH m AS (
  SELECT 'web' AS channel, 0 AS r, seq, ts_ms FROM web_clicks
  UNION ALL SELECT 'app', 1, seq, ts_ms FROM app_clicks
), k AS (
  SELECT channel, seq,
    max(CASE WHEN r = 0 THEN ts_ms END) OVER (ORDER BY seq, r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w,
    max(CASE WHEN r = 1 THEN ts_ms END) OVER (ORDER BY seq, r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a
  FROM m
)
SELECT channel, seq, CASE WHEN w IS NOT NULL AND a IS NOT NULL THEN least(w, a) - 2000 - 1 END AS watermark_ms
FROM k
"""
