"""Large tables that take batches of changes without being rewritten.

Rows are dealt into buckets by a hash of part of their key, and a batch rewrites only
the buckets it has rows for. Every bucket has two places, ``bucket=<b>/slot=0`` and
``slot=1``. New content goes to the place not in use, by Spark's dynamic partition
overwrite, and a row of state then says which places count:

    <root>/rows/bucket=<b>/slot=<0 or 1>/   the present and the previous rows of a bucket
    <root>/state-<0 or 1>/                  one row each, the higher ``number`` counts

So a change is seen whole or not at all, a run that fails changes nothing, its repetition
uses the same places again, and a table never takes more than twice its size. One run at
a time may write; a query that is still reading when the second run after its start
writes can find its files gone, and has to be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.sources import storage

BUCKETS = 16
_UNUSED = "-"


class BucketedTable:
    """A table at ``root`` whose rows go to the bucket given by the hash of ``part``."""

    def __init__(self, spark: SparkSession, root: str, part: Column, buckets: int = BUCKETS):
        """``buckets`` counts only when the table is made: enough for a bucket to fit into a few tasks."""
        self.spark, self.root, self.part, self.buckets = spark, root.rstrip("/"), part, buckets

    def _state(self) -> tuple[int, str]:
        """The number of changes so far, and the slot in use of each bucket, one character each."""
        found = [(0, _UNUSED * self.buckets)]
        for path in (f"{self.root}/state-0", f"{self.root}/state-1"):
            if storage.path_exists(self.spark, f"{path}/_SUCCESS"):
                found.append(tuple(self.spark.read.parquet(path).first()))
        return max(found)

    def exists(self) -> bool:
        return self._state()[0] > 0

    def condition(self) -> str:
        """SQL that picks the present rows; as it only uses partition columns, other files are not read."""
        return f"slot = try_cast(substring('{self._state()[1]}', bucket + 1, 1) AS INT)"

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The present rows, or those of some buckets; None if the table has none yet."""
        slots = self._state()[1]
        if all(slots[b] == _UNUSED for b in (range(len(slots)) if buckets is None else buckets)):
            return None
        rows = self.spark.read.parquet(f"{self.root}/rows").where(self.condition())
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.drop("bucket", "slot")

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame],
              together: bool = False) -> list[int]:
        """Change the buckets that ``batch`` has rows for to ``merged(their present rows, batch)``; returns the buckets.

        What ``merged`` returns must keep at least one row of each bucket of the batch.
        ``together`` says that it leaves the rows of a bucket in few tasks, so that they are written
        without being moved once more.
        The batch is read more than once, so one that is costly to compute should be stored first.
        """
        number, slots = self._state()
        bucket = F.pmod(F.xxhash64(self.part), F.lit(len(slots))).cast("int")
        touched = sorted(r[0] for r in batch.select(bucket.alias("bucket")).distinct().collect())
        if not touched:
            return []
        new = "".join(str(int(s == "0")) if b in set(touched) else s for b, s in enumerate(slots))
        rows = merged(self.read(touched), batch).withColumn("bucket", bucket)
        rows = rows.withColumn("slot", F.substring(F.lit(new), F.col("bucket") + 1, F.lit(1)).cast("int"))
        if not together:
            rows = rows.hint("rebalance", "bucket")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "slot").parquet(f"{self.root}/rows"))
        state = self.spark.createDataFrame([(number + 1, new)], "number long, slots string")
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state-{(number + 1) % 2}")
        return touched
