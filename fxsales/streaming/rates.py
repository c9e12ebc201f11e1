"""Streaming rate ingestion: de-duplicated payloads, typed rate rows, hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.functions.columns import WATCHLIST, epoch_seconds_to_timestamp, integer_text_to_long
from fxsales.operators import rate_history as rh
from fxsales.operators import rate_payloads as rp
from fxsales.sources import storage
from fxsales.sources.bucketed import BucketedTable
from fxsales.streaming import sinks
from fxsales.streaming.sources import BACKLOG_BATCH, parquet_stream

PAYLOAD_SCHEMA = "payload_id bigint, received_at timestamp, http_status int, body string"


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed rate responses as a stream; see :func:`parquet_stream` for the source and the bounds of a batch."""
    return parquet_stream(spark, source, PAYLOAD_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def unique_payloads(stream: DataFrame) -> DataFrame:
    """Drop payloads whose id was delivered before; seen ids live in the checkpointed state."""
    return stream.dropDuplicates(["payload_id"])


def ingest_stream(stream: DataFrame, table_root: str, checkpoint: str):
    """Append accepted rate rows to ``<root>/rates`` and rejected payloads to ``<root>/quarantine``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        with storage.temporary_folder(df.sparkSession, "rates-stream-batch") as work:
            classified = storage.materialize(rp.classify_payloads(df), work, "classified")
            sinks.write_batch(rp.accepted_rate_rows(classified), f"{table_root}/rates", batch_id)
            sinks.write_batch(rp.rejected_payloads(classified), f"{table_root}/quarantine", batch_id)

    return sinks.run_available(unique_payloads(stream).writeStream.foreachBatch(batch), checkpoint)


def dedup_stream(stream: DataFrame, table_path: str, checkpoint: str):
    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, table_path, batch_id)

    return sinks.run_available(unique_payloads(stream).writeStream.foreachBatch(batch), checkpoint)


def hourly_stats(stream: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Per currency and UTC hour of snapshot time: count, mean, low and high USD rate.

    Without ``max_lateness`` no watermark is set, so a response that arrives
    days late still updates its hour; the state holds one small row per
    (currency, hour). With it (for example ``"7 days"``) hours older than the
    latest snapshot minus that delay leave the state, and responses later
    than that are no longer counted.
    """
    classified = rp.classify_payloads(stream)
    rows = rp.accepted_rate_rows(classified).where(F.col("base_currency") == "USD")
    seconds = integer_text_to_long(F.col("timestamp"))
    rows = rows.where(seconds.isNotNull()).withColumn("snapshot_ts", epoch_seconds_to_timestamp(seconds))
    if max_lateness:
        rows = rows.withWatermark("snapshot_ts", max_lateness)
    return rows.groupBy(F.window("snapshot_ts", "1 hour").start.alias("window_start"), "currency").agg(
        F.count("*").alias("n"), F.avg("rate").alias("mean_rate"), F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"))


def hourly_stats_stream(stream: DataFrame, changes_path: str, checkpoint: str, max_lateness: str | None = None):
    """Emit updated hourly windows of every micro-batch to a change log."""
    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, changes_path, batch_id)

    writer = hourly_stats(stream, max_lateness).writeStream.outputMode("update").foreachBatch(batch)
    return sinks.run_available(writer, checkpoint)


ALERT_THRESHOLD = 0.02


def _alert_table(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, F.col("currency"), buckets=len(WATCHLIST))


def alert_stream(stream: DataFrame, table_root: str, checkpoint: str):
    """Keep the rate steps of the monitored currencies at ``table_root`` up to date with a stream of responses.

    Each micro-batch is merged into the stored snapshots, and the steps between these
    are drawn anew for the currencies it touches. So a late response that corrects or
    comes between two snapshots takes back alerts and causes others, and neither the
    order of arrival nor a batch that is run again makes a difference. A currency has
    one row per snapshot, however many responses repeat it, which keeps the table small.
    """
    def merged(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return rh.rate_steps(rh.merge_history(stored, batch))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = rp.accepted_rate_rows(rp.classify_payloads(df), keep=["received_at"])
        watched = rh.history_candidates(rp.watchlist_rows(rows)).where(F.col("base_currency") == "USD")
        with storage.temporary_folder(df.sparkSession, "rates-alerts") as work:
            _alert_table(df.sparkSession, table_root).merge(storage.materialize(watched, work, "batch"), merged)

    return sinks.run_available(stream.writeStream.foreachBatch(batch), checkpoint)


def read_alerts(spark: SparkSession, table_root: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """The alerts as of the last micro-batch: steps that change the rate by more than ``threshold``."""
    steps = _alert_table(spark, table_root).read()
    if steps is None:
        steps = spark.createDataFrame([], "currency string, snapshot_ts timestamp, prev_snapshot_ts timestamp, prev_rate double, rate double")
    return rh.jumps(steps, threshold)


def _run_folder(spark: SparkSession, label: str) -> str:
    return storage.new_run_folder(spark, label)


def _payload_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return payload_stream(spark, f"{folder}/rate_payload[s].parquet", max_bytes_per_trigger=BACKLOG_BATCH)


def rates_stream_ingest(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    """Stream ``rate_payloads`` into the rate table; run again from the checkpoint; read the table."""
    run = _run_folder(spark, "rates-stream")
    for _ in range(restarts + 1):
        ingest_stream(_payload_backlog(spark, folder), run, f"{run}/_checkpoint")
    return sinks.read_table(spark, f"{run}/rates").select(*rp.RATE_ROW_COLUMNS)


def rates_stream_dedup(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    run = _run_folder(spark, "rates-stream-dedup")
    for _ in range(restarts + 1):
        dedup_stream(_payload_backlog(spark, folder), f"{run}/payloads", f"{run}/_checkpoint")
    return sinks.read_table(spark, f"{run}/payloads").select("payload_id", "received_at", "http_status", "body")


def rates_stream_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_folder(spark, "rates-stream-hourly")
    hourly_stats_stream(_payload_backlog(spark, folder), f"{run}/changes", f"{run}/_checkpoint")
    changes = sinks.read_table(spark, f"{run}/changes")
    return sinks.latest_versions(changes, ["currency", "window_start"], ["n", "mean_rate", "min_rate", "max_rate"])


def rates_stream_alerts(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    """Stream the responses, run again from the checkpoint, and read the alerts."""
    run = _run_folder(spark, "rates-alerts-table")
    for _ in range(restarts + 1):
        alert_stream(_payload_backlog(spark, folder), f"{run}/steps", f"{run}/_checkpoint")
    return read_alerts(spark, f"{run}/steps")
