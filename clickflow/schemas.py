"""Declared schemas of the stored tables and of the records the jobs pass around.

Every reader in the package applies one of these schemas instead of inferring
one, so a changed or damaged file fails loudly at the scan rather than
silently producing other column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEB_CLICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

APP_CLICKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLICK_LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("total_cents", T.LongType()),
        T.StructField("item_count", T.IntegerType()),
    ]
)

APP_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

GATEWAY_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("appended_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "web_clicks": WEB_CLICKS,
    "app_clicks": APP_CLICKS,
    "click_log_lines": CLICK_LOG_LINES,
    "word_lines": WORD_LINES,
    "shop_orders": SHOP_ORDERS,
    "app_payments": APP_PAYMENTS,
    "gateway_payments": GATEWAY_PAYMENTS,
    "topic_records": TOPIC_RECORDS,
}

# The click record every click job works on: who, where, when (epoch ms),
# plus the arrival order that replaces the implicit order of a stream.
CLICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

PARSED_CLICK = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

REJECTED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

RECONCILIATION = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("app_ts_ms", T.LongType()),
        T.StructField("third_ts_ms", T.LongType()),
    ]
)
