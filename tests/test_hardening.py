"""Odd responses, tables stored as folders, and clean input."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxsales.functions.columns import DECIMAL_TEXT, epoch_seconds_to_timestamp, status_norm
from fxsales.plans import sales
from fxsales.sources import storage, tables
from fxsales.streaming import rates as rate_streams


def test_patterns(spark):
    row = spark.range(1).select(
        F.lit("1.5\n").rlike(DECIMAL_TEXT).alias("newline"), F.lit("1.5").rlike(DECIMAL_TEXT).alias("plain"),
        status_norm(F.lit("On\u0085Hold")).alias("status"),
        epoch_seconds_to_timestamp(F.lit(1_700_000_000_000_000)).alias("far")).first()
    assert (row.newline, row.plain, row.status, row.far) == (False, True, "on hold", None)


def test_streams_read_tables_stored_as_folders(spark, small_tables_dir):
    folder = storage.new_run_folder(spark, "folder-tables")
    tables.read_table(spark, small_tables_dir, "rate_payloads").repartition(3).write.parquet(f"{folder}/rate_payloads.parquet")
    whole = rate_streams.rates_stream_dedup(spark, small_tables_dir)
    assert whole.count() > 0
    assert rate_streams.rates_stream_dedup(spark, folder).exceptAll(whole).isEmpty()
    assert rate_streams.rates_stream_dedup(spark, folder).count() == whole.count()


def test_validation_of_clean_lines(spark, small_tables_dir):
    read = lambda name: tables.read_table(spark, small_tables_dir, name)
    checked = sales.validate_order_lines(read("order_lines").limit(0), read("products"), read("customer_accounts"),
                                         read("calendar_days"), f"{storage.new_run_folder(spark, 'clean')}/checked")
    assert checked.where("outcome = 'quarantine'").count() == 0
