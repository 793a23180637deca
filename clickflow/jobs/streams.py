"""Streaming jobs over the stored tables, run to completion over what is there.

Each job reads its tables as streams, keeps progress (and any state) in a
checkpoint under the session's ``spark.checkpoint.dir``, writes to sinks in
the same run folder and returns the sink's contents as a batch DataFrame.
Jobs that hand back late rows keep their own state (``clickflow.streaming.carried``);
other event-time jobs are flushed with an end-of-input marker after the input is
used up (``clickflow.streaming.bounded``). The same functions with an existing
``StreamRun`` resume a stopped job from its checkpoint.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.jobs.clicks import USER_A, USER_B
from clickflow.operators import projections, running
from clickflow.sinks.files import click_lines, write_batch
from clickflow.sinks.jdbc import DERBY_DRIVER, append_jdbc, derby_url, read_jdbc
from clickflow.sinks.keyed_table import KeyedTable
from clickflow.sources.click_log import parse_click_log, parse_fields
from clickflow.sources.streams import kafka_lines, kafka_records_as_lines, stream_clicks, stream_table
from clickflow.sources.text import stream_lines
from clickflow.streaming import operators as sop
from clickflow.streaming import abandoned_carts, payment_sessions
from clickflow.streaming.bounded import StreamRun, run_bounded
from clickflow.streaming.carried import run_carried
from clickflow.streaming.late_windows import LogWindowTotals, SlidingVisitors, WindowTotals
from clickflow.streaming.merged_watermark import union_watermark

CLICK_MARKER = "seq long, user_name string, url string, ts_ms long"
ORDER_MARKER = "order_id string, user_name string, ts_ms long"


def _clicks_with_end(run: StreamRun, data_dir: str, name: str = "web_clicks", max_files: int | None = None) -> DataFrame:
    return stream_clicks(run.spark, data_dir, name, max_files).unionByName(run.end_markers(CLICK_MARKER))


def _append_parquet(result: DataFrame, run: StreamRun, name: str = "out"):
    return lambda: result.writeStream.outputMode("append").format("parquet").option("path", run.output(name))


def _bounded_clicks_job(
    spark: SparkSession,
    job: str,
    build,
    data_dir: str,
    run: StreamRun | None = None,
    max_files: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Run an event-time click job over what is available; with ``finish``, flush it.

    Pass the ``run`` of an earlier call to resume from its checkpoint.
    """
    run = run or StreamRun.new(spark, job)
    result = build(_clicks_with_end(run, data_dir, max_files=max_files))
    start = _append_parquet(result, run)
    if finish:
        run_bounded(run, start, CLICK_MARKER)
    else:
        run.process(start())
    return spark.read.parquet(run.output())


def _run(spark: SparkSession, job: str, run: StreamRun | None, finish: bool) -> StreamRun:
    """The given run or a new one, which closes what is open at the end if ``finish`` says so too."""
    run = run or StreamRun.new(spark, job)
    return replace(run, flush=run.flush and finish)


# --- event-time windows ----------------------------------------------------------------

def stream_url_view_count(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 10_000,
    delay_ms: int = 2_000,
    run: StreamRun | None = None,
    max_files: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Views per URL in 10 s windows on the live click stream, 2 s disorder bound.

    Clicks whose window had closed are not counted; they stay, with all their
    columns, in the run's output ``too_late``.
    """
    run = _run(spark, "stream_url_view_count", run, finish)
    clicks = stream_clicks(spark, data_dir, max_files_per_trigger=max_files).withColumn("input", F.lit("web"))
    windows = run_carried(run, clicks, WindowTotals("url", size_ms, delay_ms))
    return windows.select("url", "view_count", "window_start_ms", "window_end_ms")


def stream_window_user_clicks(spark: SparkSession, data_dir: str, **run_options) -> DataFrame:
    """Clicks per user in 5 s windows on the live click stream, ordered event time."""
    return _bounded_clicks_job(spark, "stream_window_user_clicks", lambda c: sop.window_user_clicks(c, 5_000, 0), data_dir, **run_options)


def stream_window_uv(spark: SparkSession, data_dir: str, **run_options) -> DataFrame:
    """Unique visitors in 10 s windows on the live click stream."""
    return _bounded_clicks_job(spark, "stream_window_uv", lambda c: sop.window_uv(c, 10_000, 0), data_dir, **run_options)


def stream_sliding_pv_per_uv(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None, finish: bool = True
) -> DataFrame:
    """Views per visitor over 10 s windows sliding by 2 s on the live click stream."""
    run = _run(spark, "stream_sliding_pv_per_uv", run, finish)
    clicks = stream_clicks(spark, data_dir, max_files_per_trigger=max_files).withColumn("input", F.lit("web"))
    return run_carried(run, clicks, SlidingVisitors(10_000, 2_000))


def stream_window_mean_time(spark: SparkSession, data_dir: str, **run_options) -> DataFrame:
    """Integer mean event time of each 5 s window on the live click stream."""
    return _bounded_clicks_job(spark, "stream_window_mean_time", lambda c: sop.window_mean_time(c, 5_000, 0), data_dir, **run_options)


# --- joins -----------------------------------------------------------------------------

def _orders_with_end(run: StreamRun, data_dir: str, max_files: int | None = None) -> DataFrame:
    orders = stream_table(run.spark, data_dir, "shop_orders", max_files).select("order_id", "user_name", "ts_ms")
    return orders.unionByName(run.end_markers(ORDER_MARKER))


def _bounded_join_job(
    spark: SparkSession, job: str, build, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    run = run or StreamRun.new(spark, job)
    orders = _orders_with_end(run, data_dir, max_files)
    result = build(orders, _clicks_with_end(run, data_dir, max_files=max_files))
    run_bounded(run, _append_parquet(result, run), CLICK_MARKER)
    return spark.read.parquet(run.output())


def stream_window_join(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """5 s window join of order and click streams with ordered-time watermarks."""
    return _bounded_join_job(spark, "stream_window_join", lambda o, c: sop.window_join(o, c, 5_000, 0), data_dir, run, max_files)


def stream_interval_join(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Interval join (-5 s to +10 s) of order and click streams, 15 s disorder bound."""
    return _bounded_join_job(
        spark, "stream_interval_join", lambda o, c: sop.interval_join(o, c, -5_000, 10_000, 15_000), data_dir, run, max_files
    )


def stream_window_cogroup(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Per user and 5 s window, order ids and click seqs of two streams, emitted when closed."""
    return _bounded_join_job(spark, "stream_window_cogroup", lambda o, c: sop.window_cogroup(o, c, 5_000, 0), data_dir, run, max_files)


def stream_reconcile_payments(
    spark: SparkSession,
    data_dir: str,
    timeout_ms: int = 5_000,
    run: StreamRun | None = None,
    max_files: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Reconciliation of the app and gateway payment streams with event-time timeouts.

    Payments over an hour behind their stream are not reconciled; they stay
    unchanged in the run's outputs ``late_app_payments`` and ``late_gateway_payments``.
    """
    run = _run(spark, "stream_reconcile_payments", run, finish)
    app, gateway = (stream_table(spark, data_dir, name, max_files).withColumn("input", F.lit(name)) for name in payment_sessions.TABLES)
    payments = app.unionByName(gateway, allowMissingColumns=True)
    return run_carried(run, payments, payment_sessions.PaymentSessions(timeout_ms))


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    wait_ms: int = 1_800_000,
    cart_url: str = "./cart",
    run: StreamRun | None = None,
    max_files: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Cart views that the user follows neither with an order nor with another cart view in half an hour.

    Rows over an hour behind their stream take no part; they stay unchanged in
    the run's outputs ``late_web_clicks`` and ``late_shop_orders``.
    """
    run = _run(spark, "stream_abandoned_carts", run, finish)
    views = stream_table(spark, data_dir, "web_clicks", max_files).where((F.col("url") == cart_url) & F.col("user_name").isNotNull())
    orders = stream_table(spark, data_dir, "shop_orders", max_files)
    rows = views.withColumn("input", F.lit("web_clicks")).unionByName(
        orders.withColumn("input", F.lit("shop_orders")), allowMissingColumns=True
    )
    return run_carried(run, rows, abandoned_carts.AbandonedCarts(wait_ms))


# What the stream finds when all rows arrive at once, so that none is late.
STREAM_ABANDONED_CARTS_SQL = """
SELECT DISTINCT user_name, ts_ms AS cart_ms FROM web_clicks v
WHERE url = './cart' AND user_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_name = v.user_name AND o.ts_ms BETWEEN v.ts_ms AND v.ts_ms + 1800000)
  AND NOT EXISTS (
    SELECT 1 FROM web_clicks n
    WHERE n.url = './cart' AND n.user_name = v.user_name AND n.ts_ms > v.ts_ms AND n.ts_ms <= v.ts_ms + 1800000
  )
"""


# --- stateless streams and sinks ---------------------------------------------------------

def stream_union_streams(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Browser and app click streams merged into one stream."""
    run = run or StreamRun.new(spark, "stream_union_streams")
    merged = projections.union_clicks(stream_clicks(spark, data_dir, "web_clicks"), stream_clicks(spark, data_dir, "app_clicks"))
    run.process(_append_parquet(merged, run)())
    return spark.read.parquet(run.output())


def stream_click_text_export(
    spark: SparkSession, data_dir: str, lines_per_file: int = 100_000, run: StreamRun | None = None
) -> DataFrame:
    """Arriving clicks appended as text lines to a folder, exactly once across restarts."""
    run = run or StreamRun.new(spark, "stream_click_text_export")
    lines = click_lines(stream_clicks(spark, data_dir))
    writer = (
        lines.writeStream.outputMode("append").format("text").option("path", run.output())
        .option("maxRecordsPerFile", lines_per_file)
    )
    run.process(writer)
    return spark.read.text(run.output())


def _ingest(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Parse arriving ``line_id, value`` lines; clicks and rejects get a folder per batch, so a replayed batch counts once."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_log(batch.persist())
        write_batch(parsed.clicks, run.output("clicks"), batch_id)
        write_batch(parsed.rejects, run.output("rejects"), batch_id)
        batch.unpersist()

    run.process(lines.writeStream.foreachBatch(each_batch))
    return run.spark.read.parquet(run.output("clicks")).select("line_id", "user_name", "url", "ts_ms")


def stream_click_log_ingest(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Arriving log lines parsed into clicks, rejects to a quarantine folder, once per line."""
    run = run or StreamRun.new(spark, "stream_click_log_ingest")
    return _ingest(stream_table(spark, data_dir, "click_log_lines", max_files), run)


def kafka_click_ingest(
    run: StreamRun, bootstrap_servers: str, topic: str, group_id: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Click-log lines of a Kafka topic parsed into clicks, rejects to a quarantine folder.

    A restart with the same ``run`` goes on from the offsets in its checkpoint;
    ``starting_offsets`` applies to the first start only. Needs the Kafka
    connector on the classpath and a reachable broker.
    """
    return _ingest(kafka_lines(run.spark, bootstrap_servers, topic, group_id, starting_offsets), run)


def stored_topic_ingest(
    spark: SparkSession, data_dir: str, topic: str = "clicks", run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """The same ingestion from a topic's records kept as a table, from the first record on."""
    run = run or StreamRun.new(spark, "stored_topic_ingest")
    records = stream_table(spark, data_dir, "topic_records", max_files).where(F.col("topic") == topic)
    records = records.select(F.col("partition_id").alias("partition"), F.col("record_offset").alias("offset"), "value")
    return _ingest(kafka_records_as_lines(records), run)


def stream_route_side_outputs(
    spark: SparkSession, data_dir: str, user_a: str = USER_A, user_b: str = USER_B, run: StreamRun | None = None
) -> DataFrame:
    """Arriving clicks routed in one pass to per-user side outputs and a main output."""
    run = run or StreamRun.new(spark, "stream_route_side_outputs")
    routed = projections.route(stream_clicks(spark, data_dir), user_a, user_b)
    routes = ("a", "b", "main")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name in routes:
            write_batch(batch.where(F.col("route") == name), run.output(f"route_{name}"), batch_id)
        batch.unpersist()

    run.process(routed.writeStream.foreachBatch(each_batch))
    frames = [spark.read.parquet(run.output(f"route_{name}")).drop("batch") for name in routes]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select("route", "seq", "user_name", "url", "ts_ms")


# --- keyed state and tables --------------------------------------------------------------

def stream_word_count(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-word totals over a stream of lines, merged into a result table each batch."""
    run = run or StreamRun.new(spark, "stream_word_count")
    counts = sop.words(stream_table(spark, data_dir, "word_lines", max_files)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    table = KeyedTable(spark, run.output("counts"), ["word"], {"cnt": "replace"}, "word string, cnt long")
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: table.merge(b, i))
    run.process(writer)
    return table.read()


def stream_text_word_count(
    spark: SparkSession, folder: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-word totals over a folder of plain text files (one record per line) as files arrive."""
    run = run or StreamRun.new(spark, "stream_text_word_count")
    counts = sop.words(stream_lines(spark, folder, max_files)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    table = KeyedTable(spark, run.output("counts"), ["word"], {"cnt": "replace"}, "word string, cnt long")
    run.process(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: table.merge(b, i)))
    return table.read()


def user_click_totals_upsert(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Total clicks per user kept by merging each batch of clicks into a keyed table."""
    run = run or StreamRun.new(spark, "user_click_totals_upsert")
    table = KeyedTable(spark, run.output("totals"), ["user_name"], {"clicks": "add"}, "user_name string, clicks long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks")), batch_id)

    run.process(stream_clicks(spark, data_dir, max_files_per_trigger=max_files).writeStream.foreachBatch(each_batch))
    return table.read()


USER_CLICK_TOTALS_UPSERT_SQL = "SELECT user_name, count(*) AS clicks FROM web_clicks GROUP BY user_name"


def stream_running_user_clicks(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """Every arriving click with its user's click count so far, state kept across batches.

    Per micro-batch: the batch's own running counts come from the two-level
    prefix scan (a hot user is split over order ranges), earlier batches'
    totals per user come from a keyed table, and the two are added. A replayed
    batch sees the totals before it, so it is computed just as the first time.
    Clicks must arrive in ``seq`` order across batches.
    """
    run = run or StreamRun.new(spark, "stream_running_user_clicks")
    totals = KeyedTable(spark, run.output("totals"), ["user_name"], {"clicks": "add"}, "user_name string, clicks long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        within = running.running_count(batch, "user_name", "seq", out="n")
        before = totals.read(batch_id).select(F.col("user_name").alias("_u"), F.col("clicks").alias("_before"))
        counted = within.join(before, within.user_name.eqNullSafe(before._u), "left").select(
            "seq", "user_name", (F.col("n") + F.coalesce("_before", F.lit(0))).alias("clicks")
        )
        write_batch(counted, run.output(), batch_id)
        totals.merge(batch.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks")), batch_id)
        batch.unpersist()

    clicks = stream_clicks(spark, data_dir, max_files_per_trigger=max_files).select("seq", "user_name")
    run.process(clicks.writeStream.foreachBatch(each_batch))
    return spark.read.schema("seq long, user_name string, clicks long").parquet(run.output()).select(
        "seq", "user_name", "clicks"
    )


def stream_most_active_user(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, max_files: int | None = None
) -> DataFrame:
    """The user with the most clicks so far, published after each batch.

    Per-user counts live in the streaming aggregation's state; each batch
    emits only the users it changed. Counts never decrease, so the new leader
    is the larger of the previous leader and the best changed user (ties to
    the newer last click): one small row per batch, however many users exist.
    """
    run = run or StreamRun.new(spark, "stream_most_active_user")
    totals = stream_clicks(spark, data_dir, max_files_per_trigger=max_files).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last_seq")
    )
    leaders = KeyedTable(
        spark, run.output("leader"), ["slot"], {"best": "replace"},
        "slot int, best struct<n:bigint,o:bigint,k:string>",
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        best = F.struct(F.col("clicks").alias("n"), F.col("last_seq").alias("o"), F.col("user_name").alias("k"))
        candidates = batch.select(best.alias("best")).unionByName(leaders.read(batch_id).select("best"))
        leaders.merge(candidates.agg(F.max("best").alias("best")).select(F.lit(0).alias("slot"), "best"), batch_id)

    run.process(totals.writeStream.outputMode("update").foreachBatch(each_batch))
    return leaders.read().where(F.col("best").isNotNull()).select(
        F.col("best.k").alias("user_name"), F.col("best.n").alias("clicks")
    )


def stream_union_watermark(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """The merged watermark of the browser and app click streams as each record passes."""
    run = run or StreamRun.new(spark, "stream_union_watermark")
    return union_watermark(run, stream_clicks(spark, data_dir, "web_clicks", 1), stream_clicks(spark, data_dir, "app_clicks", 1))


# --- lateness ----------------------------------------------------------------------------

def stream_lateness_emissions(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 10_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 60_000,
    run: StreamRun | None = None,
    max_files: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Views per URL and window over arriving log lines: the first total when a window closes, then one for each late click.

    Clicks that come over ``lateness_ms`` after their window closed stay in the
    run's output ``too_late``, lines that do not parse in ``rejects``.
    """
    run = _run(spark, "stream_lateness_emissions", run, finish)
    lines = parse_fields(stream_table(spark, data_dir, "click_log_lines", max_files)).withColumn("input", F.lit("log"))
    return run_carried(run, lines, LogWindowTotals("url", size_ms, delay_ms, lateness_ms))


def stream_late_click_url_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Lateness-corrected views per URL and window over arriving log lines: the last total of each window.

    Takes the options of ``stream_lateness_emissions`` and has the same side outputs.
    """
    totals = stream_lateness_emissions(spark, data_dir, **options)
    return totals.groupBy("url", "window_start_ms", "window_end_ms").agg(F.max("view_count").alias("view_count"))


# --- JDBC ------------------------------------------------------------------------------------

def stream_click_jdbc_export(
    spark: SparkSession, data_dir: str, table: str = "clicks", run: StreamRun | None = None
) -> DataFrame:
    """Arriving clicks' user and URL appended to a database table batch by batch."""
    run = run or StreamRun.new(spark, "stream_click_jdbc_export")
    url = derby_url(run.root)
    props = {"driver": DERBY_DRIVER}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch.select("user_name", "url"), url, table, props)

    run.process(stream_clicks(spark, data_dir).writeStream.foreachBatch(each_batch))
    return read_jdbc(spark, url, table, props)
