"""Idempotent micro-batch sinks and change-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch to ``<table>/batch_id=<n>``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path)


def latest_versions(changes: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The final value of each key in a change log written in update mode (last batch wins)."""
    pick = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*key).agg(pick.alias("v")).select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(writer, checkpoint: str):
    """Start a stream that processes everything available now, wait for it, and return the query."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
    return query
