"""Streaming order-line statistics per landing window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.functions.columns import line_revenue
from fxsales.sources import storage
from fxsales.streaming import sinks
from fxsales.streaming.sources import BACKLOG_BATCH, parquet_stream

ORDER_LINE_SCHEMA = ("orderNumber bigint, orderLineNumber int, productCode string, customerNumber bigint, "
                     "employeeNumber bigint, officeCode int, orderDateId int, requiredDateId int, shippedDateId int, "
                     "quantityOrdered int, priceEach double, status string, source_file string, landed_at timestamp")


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed order lines as a stream; see :func:`parquet_stream` for the source and the bounds of a batch."""
    return parquet_stream(spark, source, ORDER_LINE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def status_windows(stream: DataFrame, hours: int = 6, max_lateness: str | None = None) -> DataFrame:
    """Lines and revenue per landing window and exact status.

    Without ``max_lateness`` late rows always count; with it, windows older
    than the latest landing time minus that delay leave the state.
    """
    if max_lateness:
        stream = stream.withWatermark("landed_at", max_lateness)
    return stream.groupBy(F.window("landed_at", f"{hours} hours").start.alias("window_start"), "status").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"))


def status_windows_stream(stream: DataFrame, changes_path: str, checkpoint: str, max_lateness: str | None = None):
    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, changes_path, batch_id)

    writer = status_windows(stream, max_lateness=max_lateness).writeStream.outputMode("update").foreachBatch(batch)
    return sinks.run_available(writer, checkpoint)


def sales_stream_status_windows(spark: SparkSession, folder: str) -> DataFrame:
    run = storage.new_run_folder(spark, "sales-stream-windows")
    lines = order_line_stream(spark, f"{folder}/order_line[s].parquet", max_bytes_per_trigger=BACKLOG_BATCH)
    status_windows_stream(lines, f"{run}/changes", f"{run}/_checkpoint")
    changes = sinks.read_table(spark, f"{run}/changes")
    return sinks.latest_versions(changes, ["window_start", "status"], ["n_lines", "revenue"])
