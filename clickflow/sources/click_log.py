"""Parsing of shipped ``user, url, timestamp`` log lines into typed clicks.

A malformed line must not stop ingestion, so every line ends up in exactly one
of two outputs: a parsed click, or a quarantined reject with its reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import trim_control

# The timestamp field: an optional sign, then one or more ASCII digits.
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+$"

MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"


class ParsedLog(NamedTuple):
    clicks: DataFrame
    rejects: DataFrame


class RejectedLineError(ValueError):
    """Raised in strict mode when a line does not parse."""


def _fields(value: Column) -> Column:
    # Split at every comma; trailing empty fields are dropped.
    without_trailing = F.rtrim(value, F.lit(","))
    return F.when(without_trailing == "", F.array().cast("array<string>")).otherwise(
        F.split(without_trailing, ",", -1)
    )


def parse_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parse result of each line: ``user_name, url, ts_ms`` and ``reason``.

    ``reason`` is null for a line that parses. A line needs at least three
    fields (extra fields are ignored); each of the first three is trimmed of
    U+0000..U+0020; the third must be a signed decimal that fits 64 bits.
    """
    fields = _fields(F.col(value_col))
    ts_text = trim_control(F.get(fields, 2))
    ts_ok = ts_text.rlike(TIMESTAMP_PATTERN)
    ts_value = F.when(ts_ok, ts_text.try_cast("bigint"))
    reason = (
        F.when(F.size(fields) < 3, F.lit(MISSING_FIELD))
        .when(ts_value.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return lines.select(
        "*",
        trim_control(F.get(fields, 0)).alias("user_name"),
        trim_control(F.get(fields, 1)).alias("url"),
        ts_value.alias("ts_ms"),
        reason.alias("reason"),
    )


def parse_click_log(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> ParsedLog:
    """Split log lines into parsed clicks and quarantined rejects.

    ``clicks`` has ``line_id, user_name, url, ts_ms``; ``rejects`` has
    ``line_id, value, reason`` with reason ``missing_field`` or
    ``bad_timestamp``. Both come from one projection of the input, so writing
    them in one job reads the input once when the projection is persisted.
    """
    parsed = parse_fields(lines, value_col)
    clicks = parsed.where(F.col("reason").isNull()).select(
        F.col(id_col).alias("line_id"), "user_name", "url", "ts_ms"
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.col(id_col).alias("line_id"), F.col(value_col).alias("value"), "reason"
    )
    return ParsedLog(clicks, rejects)


def parse_click_log_strict(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Parse lines, failing on the first reject (in line order) instead of quarantining it."""
    parsed = parse_click_log(lines, id_col, value_col)
    first = parsed.rejects.orderBy("line_id").limit(1).collect()
    if first:
        row = first[0]
        raise RejectedLineError(f"line {row['line_id']} rejected ({row['reason']}): {row['value']!r}")
    return parsed.clicks
