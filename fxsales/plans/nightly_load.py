"""The nightly load: new sales files go through landing and merging into the published warehouse, or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.operators.order_lines import LINE_KEY, ORDER_LINE_COLUMNS
from fxsales.plans import landing, sales
from fxsales.sources import storage, tables

WAREHOUSE_TABLE = "warehouse_order_lines"
_WRITER = "nightly"


def publish_stored(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """Let the view ``name`` show the order lines stored at ``store_root`` as they are now.

    The view says which files count, so it goes on showing the same rows while the next
    load is written, and one catalog update switches it to the new ones.
    """
    stored = sales.stored_lines(spark, store_root)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(ORDER_LINE_COLUMNS)} "
              f"FROM parquet.`{stored.root}/rows` WHERE {stored.condition()}")
    return spark.table(name)


def load_files(lines: DataFrame, landing_root: str, store_root: str, name: str = WAREHOUSE_TABLE) -> None:
    """Load the files in ``lines`` that are new, merge their order lines and publish the result.

    ``lines`` has a row per physical line: ``file_name, line_no, line, file_modified_at``.
    Lines that don't parse, or name no order line, are quarantined with a reason in the
    landing table. The others are merged by order line: the latest version counts, then
    the greatest file name, then the last line. The files count as landed only when all
    of this is done. If a step fails the published table stays as it was, and the next
    run takes the same files again, which changes nothing that is merged already.
    """
    spark = lines.sparkSession
    if sales.stored_lines(spark, store_root).exists():
        publish_stored(spark, store_root, name)  # in case the last run stopped just before this

    def merge_and_publish(rows: DataFrame) -> None:
        sales.merge_order_lines(spark, store_root, rows.select(
            *(c for c in ORDER_LINE_COLUMNS if c not in ("source_file", "landed_at")), "line_no",
            F.col("file_name").alias("source_file"), F.col("file_modified_at").alias("landed_at")))
        if sales.stored_lines(spark, store_root).exists():
            publish_stored(spark, store_root, name)

    landing.land_batch(lines, landing_root, landing.next_batch(spark, landing_root, _WRITER), _WRITER, LINE_KEY, merge_and_publish)


def warehouse_nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order lines landed before, load the new files in two nights, repeat the last; read the published table."""
    run = storage.new_run_folder(spark, "nightly-load")
    sales.merge_order_lines(spark, f"{run}/store", tables.order_lines(spark, folder))
    lines = tables.landing_lines(spark, folder)
    for night in (lines.where(F.crc32("file_name") % 2 == 0), lines, lines):
        load_files(night, f"{run}/landing", f"{run}/store")
    return spark.table(WAREHOUSE_TABLE)
