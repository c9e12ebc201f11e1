"""Streaming landing of order-line CSV files from a folder.

Each new file is read whole (``wholetext``), so its line numbers are exact,
and the file source's checkpoint records which files were read: every file
lands once, also across restarts. Each micro-batch goes through the same
landing step as the batch job, which also skips file names already landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.operators.csv_lines import files_as_lines
from fxsales.plans.landing import land_batch
from fxsales.streaming import sinks


def csv_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """New CSV files under ``source`` as ``(file_name, line_no, line)`` rows."""
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", "*.csv").load(source))
    return files_as_lines(files.select(F.col("_metadata.file_path").alias("file_name"),
                                       F.col("value").alias("content")))


def landing_stream(stream: DataFrame, table_root: str, checkpoint: str):
    """Land every micro-batch of file lines into the landing table at ``table_root``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        # the query's id outlives restarts from its checkpoint, and a new checkpoint has a new one
        query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_batch(df, table_root, batch_id, writer=query_id)

    return sinks.run_available(stream.writeStream.foreachBatch(batch), checkpoint)
