"""Stored Parquet files as streams with micro-batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A micro-batch costs a few seconds however little it holds, so a backlog of small files is
# taken in batches of this many bytes, not file by file.
BACKLOG_BATCH = 256 << 20


def parquet_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int,
                   max_bytes_per_trigger: int | None) -> DataFrame:
    """The files at ``source``, bounded by bytes per micro-batch if given, else by number of files.

    ``source`` is a folder of files or a pattern. A pattern also reads a table
    that is stored as a single file, which a plain path of a stream cannot.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)
