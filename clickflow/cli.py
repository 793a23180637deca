"""Command-line entry points: run a job over a folder of tables and write its result.

    python -m clickflow url-view-count --data DIR --out PATH [--window-ms 10000]
    python -m clickflow word-count --input LINES --out PATH
    python -m clickflow reconcile --data DIR --out PATH [--timeout-ms 5000]
    python -m clickflow late-url-counts --data DIR --out PATH [--window-ms] [--delay-ms] [--lateness-ms]
    python -m clickflow ingest-log --data DIR --out PATH [--strict]
    python -m clickflow route --data DIR --out PATH [--user-a NAME] [--user-b NAME]
    python -m clickflow visits --data DIR --out PATH [--gap-ms 1800000]
    python -m clickflow settle --data DIR --out PATH
    python -m clickflow load-clicks --data DIR --out HISTORY --slice NAME
    python -m clickflow stream --job stream_url_view_count --data DIR --out RUN_DIR [--interval "10 seconds"]

Results are written as Parquet tables under ``--out`` (overwritten). On a
cluster, submit a two-line script that calls ``clickflow.cli.main()`` with
``spark-submit`` (shipping the package with ``--py-files``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickflow.jobs import reports, streams
from clickflow.jobs.clicks import USER_A, USER_B
from clickflow.operators import lateness, projections, reconcile, windows, words
from clickflow.operators.reports import channel_clicks
from clickflow.session import checkpoint_root, configure
from clickflow.sinks.click_history import load_slice
from clickflow.sources.click_log import parse_click_log, parse_click_log_strict
from clickflow.sources.tables import read_clicks, read_table
from clickflow.streaming.bounded import StreamRun


def _write(df, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def url_view_count(spark: SparkSession, args) -> None:
    """Views per URL and window, written as the windows' table."""
    _write(windows.url_view_count(read_clicks(spark, args.data), args.window_ms), args.out)


def word_count(spark: SparkSession, args) -> None:
    """Final word totals of a folder of text files (one record per line)."""
    lines = spark.read.text(args.input)
    _write(words.word_count(lines), args.out)


def reconcile_payments(spark: SparkSession, args) -> None:
    """Reconciliation outcomes of the two payment tables, written as an alert table."""
    app = read_table(spark, args.data, "app_payments")
    third = read_table(spark, args.data, "gateway_payments")
    _write(reconcile.reconcile_payments(app, third, args.timeout_ms), args.out)


def late_url_counts(spark: SparkSession, args) -> None:
    """Lateness-corrected URL counts, the too-late side table and the parse quarantine."""
    parsed = parse_click_log(read_table(spark, args.data, "click_log_lines"))
    classified = lateness.classify_lateness(parsed.clicks, args.window_ms, args.delay_ms, args.lateness_ms)
    classified = classified.checkpoint()
    _write(lateness.corrected_counts(classified, "url"), f"{args.out}/counts")
    _write(lateness.too_late_rows(classified), f"{args.out}/too_late")
    _write(parsed.rejects, f"{args.out}/rejects")


def ingest_log(spark: SparkSession, args) -> None:
    """Parsed clicks and the quarantine of rejected lines (or fail on the first reject)."""
    lines = read_table(spark, args.data, "click_log_lines")
    if args.strict:
        _write(parse_click_log_strict(lines), f"{args.out}/clicks")
        return
    parsed = parse_click_log(lines)
    _write(parsed.clicks, f"{args.out}/clicks")
    _write(parsed.rejects, f"{args.out}/rejects")


def route_clicks(spark: SparkSession, args) -> None:
    """Every click routed to ``a``, ``b`` or ``main`` in one pass; one folder per route."""
    routed = projections.route(read_clicks(spark, args.data), args.user_a, args.user_b)
    projections.write_routes(routed, args.out)


def visit_report(spark: SparkSession, args) -> None:
    """Every user's visits, written as a table."""
    _write(reports.visit_report(spark, args.data, args.gap_ms), args.out)


def settle(spark: SparkSession, args) -> None:
    """The settlement of every order, and the orders that are not settled as an alert table."""
    _write(reports.payment_settlement(spark, args.data), f"{args.out}/orders")
    _write(spark.read.parquet(f"{args.out}/orders").where("outcome <> 'settled'"), f"{args.out}/alerts")


def load_clicks(spark: SparkSession, args) -> None:
    """One slice of both click tables added to the click history in ``--out``."""
    web, app = (read_table(spark, args.data, name) for name in ("web_clicks", "app_clicks"))
    load_slice(channel_clicks(web, app), args.out, args.slice)


def stream(spark: SparkSession, args) -> None:
    """Run one streaming job with its checkpoint and outputs under ``--out``.

    With ``--interval`` the job runs on that trigger until stopped; without,
    it processes what is available and returns; ``--finish`` also closes what is
    still open. Rerunning with the same ``--out`` resumes from the checkpoint.
    """
    job = getattr(streams, args.job, None)
    if job is None or not args.job.startswith(("stream_", "user_click")):
        raise SystemExit(f"unknown streaming job {args.job!r}")
    job(spark, args.data, run=StreamRun(spark, args.out.rstrip("/"), args.interval, args.finish))


COMMANDS = {
    "url-view-count": url_view_count,
    "word-count": word_count,
    "reconcile": reconcile_payments,
    "late-url-counts": late_url_counts,
    "ingest-log": ingest_log,
    "route": route_clicks,
    "visits": visit_report,
    "settle": settle,
    "load-clicks": load_clicks,
    "stream": stream,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickflow", description="Run a clickflow job and write its result.")
    p.add_argument("command", choices=sorted(COMMANDS))
    p.add_argument("--data", help="folder holding the input tables")
    p.add_argument("--input", help="folder or file of text lines (word-count)")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--window-ms", type=int, default=10_000)
    p.add_argument("--delay-ms", type=int, default=2_000)
    p.add_argument("--lateness-ms", type=int, default=60_000)
    p.add_argument("--timeout-ms", type=int, default=5_000)
    p.add_argument("--gap-ms", type=int, default=1_800_000, help="longest pause within a visit (visits)")
    p.add_argument("--slice", default="all", help="name of the slice; loading it again replaces it (load-clicks)")
    p.add_argument("--strict", action="store_true", help="fail on the first line that does not parse")
    p.add_argument("--user-a", default=USER_A, help="first named user (route)")
    p.add_argument("--user-b", default=USER_B, help="second named user (route)")
    p.add_argument("--job", help="streaming job name, e.g. stream_url_view_count (stream)")
    p.add_argument("--interval", help="processing-time trigger, e.g. '10 seconds'; runs until stopped (stream)")
    p.add_argument("--finish", action="store_true", help="close all that is open at the end of the input (stream)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"clickflow-{args.command}").getOrCreate())
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    COMMANDS[args.command](spark, args)
