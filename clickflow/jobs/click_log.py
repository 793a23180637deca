"""Batch jobs over raw shipped click-log lines: ingestion with quarantine, and
lateness-aware URL counts over the parsed clicks in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import lateness
from clickflow.plans.prefix_scan import global_buckets, order_cuts
from clickflow.session import checkpoint_root
from clickflow.sources.click_log import parse_click_log
from clickflow.sources.tables import read_table

# Window, disorder bound and allowed lateness of the lateness-aware URL count.
WINDOW_MS = 10_000
DELAY_MS = 2_000
LATENESS_MS = 60_000


def _parsed(spark: SparkSession, data_dir: str):
    return parse_click_log(read_table(spark, data_dir, "click_log_lines"))


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines parsed into typed clicks; lines that do not parse are left out."""
    return _parsed(spark, data_dir).clicks


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that do not parse, with the reason."""
    return _parsed(spark, data_dir).rejects


# The parsing rule in SQL: fields split at commas with trailing empty fields
# dropped, trimmed of U+0000..U+0020, and a signed decimal 64-bit timestamp.
_PARSE_SQL = r"""
WITH s AS (
  SELECT line_id, value,
         CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM click_log_lines
), t AS (
  SELECT line_id, value, len(f) AS n,
         regexp_replace(regexp_replace(f[1], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS user_name,
         regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS url,
         regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS ts_text
  FROM s
), p AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS ts_ms
  FROM t
)
"""

CLICK_LOG_INGEST_SQL = _PARSE_SQL + "SELECT line_id, user_name, url, ts_ms FROM p WHERE n >= 3 AND ts_ms IS NOT NULL"

CLICK_LOG_REJECTS_SQL = _PARSE_SQL + """
SELECT line_id, value, CASE WHEN n < 3 THEN 'missing_field' ELSE 'bad_timestamp' END AS reason
FROM p WHERE n < 3 OR ts_ms IS NULL
"""


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "click_log_lines")
    # Cut the arrival order by the raw line ids (one pruned column) rather than
    # by the parsed clicks, which would parse every line once more.
    cuts = order_cuts(lines, "line_id", min_buckets=global_buckets(lines))
    return lateness.classify_lateness(parse_click_log(lines).clicks, WINDOW_MS, DELAY_MS, LATENESS_MS, cuts=cuts)


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed click classed on time, late or too late for its window."""
    return _classified(spark, data_dir).select("line_id", "url", "ts_ms", "window_start_ms", "class")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks that came after their window's allowed lateness."""
    return lateness.too_late_rows(_classified(spark, data_dir))


def late_corrected_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL and window, corrected by late rows, without too-late rows."""
    return lateness.corrected_counts(_classified(spark, data_dir), "url")


def allowed_lateness_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result the lateness-aware count emits: firings, late corrections, final flush.

    The classified rows feed three branches (firings, thresholds, late rows),
    so they are checkpointed once to the shared checkpoint folder instead of
    re-running the parse and the watermark scan for each branch.
    """
    checkpoint_root(spark)
    classified = _classified(spark, data_dir).checkpoint(eager=True)
    return lateness.lateness_emissions(classified, WINDOW_MS, DELAY_MS, "url")


_CLASSES_SQL = _PARSE_SQL + """
, c AS (SELECT line_id, user_name, url, ts_ms FROM p WHERE n >= 3 AND ts_ms IS NOT NULL)
, m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
         ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms
  FROM c
)
, k AS (
  SELECT *, window_start_ms + 10000 AS window_end_ms,
         CASE WHEN wm IS NULL OR wm < window_start_ms + 9999 THEN 'on_time'
              WHEN wm < window_start_ms + 9999 + 60000 THEN 'late' ELSE 'too_late' END AS class
  FROM m
)
"""

LATENESS_CLASSES_SQL = _CLASSES_SQL + "SELECT line_id, url, ts_ms, window_start_ms, class FROM k"

LATE_EVENTS_SQL = _CLASSES_SQL + "SELECT line_id, user_name, url, ts_ms FROM k WHERE class = 'too_late'"

LATE_CORRECTED_URL_COUNTS_SQL = _CLASSES_SQL + """
SELECT url, window_start_ms, window_end_ms, count(*) AS view_count FROM k WHERE class <> 'too_late'
GROUP BY ALL
"""

ALLOWED_LATENESS_EMISSIONS_SQL = _CLASSES_SQL + """
, o AS (SELECT url, window_start_ms, window_end_ms, count(*) AS n FROM k WHERE class = 'on_time' GROUP BY ALL)
, f AS (
  SELECT (SELECT min(line_id) FROM c WHERE c.ts_ms >= o.window_end_ms + 2000) AS trigger_line_id,
         url, window_start_ms, window_end_ms, n AS view_count
  FROM o
)
SELECT trigger_line_id, url, window_start_ms, window_end_ms, view_count,
       CASE WHEN trigger_line_id IS NULL THEN 'final' ELSE 'fire' END AS kind
FROM f
UNION ALL
SELECT k.line_id, k.url, k.window_start_ms, k.window_end_ms,
       coalesce(o.n, 0) + row_number() OVER (PARTITION BY k.url, k.window_start_ms ORDER BY k.line_id),
       'late'
FROM k LEFT JOIN o USING (url, window_start_ms)
WHERE k.class = 'late'
"""
