"""Landing order-line CSV files into a typed landing table with a quarantine.

Landing table layout under its root (each ``v=`` folder is one complete
version; the highest committed one is current):

    <root>/v=000001/rows/batch_id=<writer>-<n>/        typed rows of loaded lines
    <root>/v=000001/quarantine/batch_id=<writer>-<n>/  rejected lines with a reason
    <root>/v=000001/files/batch_id=<writer>-<n>/       names of the files landed by batch n

Each batch of each writer has its own ``batch_id`` folders, written in overwrite
mode: a batch that is run again after a failure replaces its own output, and
never that of another writer which counts its batches from 0 too. A file whose name is already listed under ``files`` is skipped,
so every file lands once. A backfill writes a complete new version and
commits it with one marker file: readers see the old table or the new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.operators import csv_lines as cl
from fxsales.sources import storage, tables


def _read_part(spark: SparkSession, version: str, part: str) -> DataFrame | None:
    path = f"{version}/{part}"
    if not storage.path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def landed_files(spark: SparkSession, root: str) -> DataFrame | None:
    version = storage.current_version_path(spark, root)
    return _read_part(spark, version, "files") if version else None


def land_batch(lines: DataFrame, root: str, batch_id: int, writer: str = "batch", required: list[str] | None = None,
               before_commit: Callable[[DataFrame], None] | None = None) -> None:
    """Land the files of ``lines`` not landed before into the current version of the table.

    ``batch_id`` numbers the batches of one ``writer``; only a rerun repeats a number.
    Lines with an empty ``required`` column are quarantined too. The files count as
    landed only after ``before_commit`` has dealt with their parsed rows, so that a
    run which fails there takes them again.
    """
    batch = f"{writer}-{batch_id}"
    spark = lines.sparkSession
    version = storage.current_version_path(spark, root)
    if version is None:
        version = storage.next_version_path(spark, root)
        storage.mark_committed(spark, version)
    done = _read_part(spark, version, "files")
    if done is not None:
        # Only earlier batches count: a rerun of this batch must see its own files as new.
        done = done.where(F.col("batch_id") != batch).select("file_name")
        lines = lines.join(done, "file_name", "left_anti")
    _write_parts(lines, version, batch, required, before_commit)


def _write_parts(lines: DataFrame, version: str, batch: str, required: list[str] | None = None,
                 before_commit: Callable[[DataFrame], None] | None = None) -> None:
    with storage.temporary_folder(lines.sparkSession, "landing") as work:
        parsed = storage.materialize(cl.parse_landed(lines, required), work, "parsed")
        cl.loaded_rows(parsed).write.mode("overwrite").parquet(f"{version}/rows/batch_id={batch}")
        cl.rejected_lines(parsed).write.mode("overwrite").parquet(f"{version}/quarantine/batch_id={batch}")
        if before_commit:
            before_commit(parsed.where(F.col("reason").isNull()))
        lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{version}/files/batch_id={batch}")


def next_batch(spark: SparkSession, root: str, writer: str) -> int:
    """The number of a writer's first batch that has not landed any file."""
    files = landed_files(spark, root)
    if files is None:
        return 0
    last = files.where(F.col("batch_id").startswith(f"{writer}-")).agg(
        F.max(F.substring_index("batch_id", "-", -1).cast("int"))).first()[0]
    return 0 if last is None else last + 1


def read_landing(spark: SparkSession, root: str, part: str = "rows") -> DataFrame:
    """The current landing rows (or ``quarantine``) of the table at ``root``."""
    version = storage.current_version_path(spark, root)
    df = _read_part(spark, version, part) if version else None
    if df is None:
        raise FileNotFoundError(f"no landing table at {root}")
    return df.drop("batch_id")


def backfill(lines: DataFrame, root: str) -> str:
    """Reprocess every file from scratch into a new version and switch to it in one step."""
    spark = lines.sparkSession
    version = storage.next_version_path(spark, root)
    _write_parts(lines, version, "backfill")
    storage.mark_committed(spark, version)
    return version


def sales_file_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every file of ``landing_lines``, then offer them again (nothing new lands); read the table."""
    root = f"{storage.new_run_folder(spark, 'landing')}/landing"
    lines = tables.landing_lines(spark, folder)
    land_batch(lines, root, 0)
    land_batch(lines, root, 1)
    return read_landing(spark, root).select(*cl.LANDED_COLUMNS)


def sales_landing_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files once, then rebuild the whole table from scratch and read the new version."""
    root = f"{storage.new_run_folder(spark, 'landing-backfill')}/landing"
    lines = tables.landing_lines(spark, folder)
    land_batch(lines, root, 0)
    backfill(lines, root)
    return read_landing(spark, root).select(*cl.LANDED_COLUMNS)


def sales_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return cl.lenient_rows(tables.landing_lines(spark, folder))


def sales_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    return cl.inferred_schema(tables.landing_lines(spark, folder))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files at ``path`` as ``(file_name, line_no, line)`` rows, ready for landing."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    return cl.files_as_lines(files)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines read, loaded and quarantined, with the rejections per rule."""
    return cl.file_audit(tables.landing_lines(spark, folder))
