"""Batch payment reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import reconcile
from clickflow.sources.tables import read_table

TIMEOUT_MS = 5_000


def reconcile_payments(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """App payments matched with third-party callbacks per order, with alerts."""
    app = read_table(spark, data_dir, "app_payments")
    third = read_table(spark, data_dir, "gateway_payments")
    return reconcile.reconcile_payments(app, third, timeout_ms)


def reconciliation_summary(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Number of matches and of each kind of alert."""
    return reconcile.reconciliation_summary(reconcile_payments(spark, data_dir, timeout_ms))
