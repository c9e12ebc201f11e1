"""Skew-safe ordered computations: global row numbers and running sums per key.

A window partitioned by a key sends all rows of that key to one task, and a
window without partitioning sends the whole table to one task. Both break when
one key holds a large share of the rows. These helpers range-partition the
rows on the full ordering instead, compute positions and sums locally in each
range partition, and add per-partition offsets, which are small tables (one
row per partition, or per key and partition).

Range bounds come from sampling, and two reads of a range shuffle may sample
differently, so the rows are written once with their range partition id to
the session's shared folder; local positions and offsets are both computed
from that one assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxsales.sources import storage

_PART = "_range_part"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    return storage.materialize(ranged, storage.new_run_folder(spark, "ranges"), "rows")


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (which must break all ties).

    With ``total_name``, also add the total number of rows.
    """
    ranged = _ranged(df, order, partitions)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    sizes = ranged.groupBy(_PART).agg(F.count("*").alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per range partition: bounded by the partition count.
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(everything).alias("_total"))
    out = local.join(F.broadcast(offsets), _PART).withColumn(name, F.col("_local") + F.col("_offset"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop(_PART, "_local", "_offset", "_total")


def running_sum_by_key(df: DataFrame, key: str, order: list[str], value: str,
                       sum_name: str, seq_name: str, partitions: int | None = None) -> DataFrame:
    """Per ``key``, the running sum of ``value`` and the 1-based position, in ``order``.

    A key with many rows spans several range partitions; each partition sums
    its part, and the totals of the key's earlier partitions are added.
    """
    cols = [F.col(key)] + [F.col(c) for c in order]
    ranged = _ranged(df, cols, partitions)
    w = (Window.partitionBy(key, _PART).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (ranged.withColumn("_local_sum", F.sum(value).over(w))
             .withColumn("_local_seq", F.row_number().over(Window.partitionBy(key, _PART).orderBy(*order))))
    blocks = ranged.groupBy(key, _PART).agg(F.sum(value).alias("_s"), F.count("*").alias("_c"))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(key, _PART, F.sum("_s").over(earlier).alias("_off_sum"),
                            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off_seq"))
    out = local.join(offsets, [key, _PART])
    running = F.when(F.col("_off_sum").isNull(), F.col("_local_sum")).otherwise(
        F.col("_off_sum") + F.coalesce(F.col("_local_sum"), F.lit(0.0)))
    return (out.withColumn(sum_name, running)
            .withColumn(seq_name, (F.col("_local_seq") + F.col("_off_seq")).cast("bigint"))
            .drop(_PART, "_local_sum", "_local_seq", "_off_sum", "_off_seq"))
