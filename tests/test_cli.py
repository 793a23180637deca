"""Command-line entry points write the same results as the library jobs."""

from __future__ import annotations

import os

import pytest

from clickflow import cli
from clickflow.jobs import click_log, clicks, payments
from clickflow.sources.click_log import RejectedLineError
from tests.test_streams import as_multiset


def test_url_view_count_and_reconcile_commands(spark, sf_small, scratch):
    cli.main(["url-view-count", "--data", sf_small, "--out", f"{scratch}/views", "--window-ms", "10000"])
    cols = ["url", "view_count", "window_start_ms", "window_end_ms"]
    assert as_multiset(spark.read.parquet(f"{scratch}/views"), cols) == as_multiset(
        clicks.url_view_count(spark, sf_small), cols
    )
    cli.main(["reconcile", "--data", sf_small, "--out", f"{scratch}/alerts", "--timeout-ms", "5000"])
    cols = ["order_id", "outcome", "app_ts_ms", "third_ts_ms"]
    assert as_multiset(spark.read.parquet(f"{scratch}/alerts"), cols) == as_multiset(
        payments.reconcile_payments(spark, sf_small), cols
    )


def test_log_commands(spark, sf_small, scratch):
    cli.main(["late-url-counts", "--data", sf_small, "--out", f"{scratch}/late"])
    cols = ["url", "window_start_ms", "window_end_ms", "view_count"]
    assert as_multiset(spark.read.parquet(f"{scratch}/late/counts"), cols) == as_multiset(
        click_log.late_corrected_url_counts(spark, sf_small), cols
    )
    assert os.path.isdir(f"{scratch}/late/rejects")
    with pytest.raises(RejectedLineError):
        cli.main(["ingest-log", "--data", sf_small, "--out", f"{scratch}/strict", "--strict"])
