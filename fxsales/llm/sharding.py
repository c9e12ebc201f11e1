"""Dealing documents into shards of nearly equal bytes, with equal texts in the same shard.

Copies of a text form a group that must not be divided. The shares follow from
Karmarkar-Karp differencing: every item starts as a partial partition of its own, and
the two partitions that are least even are combined again and again, the fullest
shard of one with the emptiest of the other, until one partition is left.

The method needs all items in one place, so their number has to stay bounded however
many documents there are. Groups with more than a small share of all bytes are items
themselves, and there can't be many of those; the others are dealt into a fixed number
of parcels by a hash. Parcels differ by more than enough to even out the shards.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace, documents

SHARDS = 16
PARCELS = 1 << 14
"""Small groups are dealt into so many parcels; a group with this fraction of all bytes is an item of its own."""


class _Load(NamedTuple):
    """What a shard holds in a partial partition: bytes, and the items as nested pairs."""

    size: int
    items: object


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard, from 0, of each item; ties are broken by the items' order."""
    nothing = _Load(0, None)
    heap = [(-size, i, [_Load(size, i)] + [nothing] * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        loads = [_Load(a.size + b.size, b.items if a.items is None else a.items if b.items is None else (a.items, b.items))
                 for a, b in zip(one, reversed(other))]
        loads.sort(key=lambda load: -load.size)
        least = loads[-1].size  # only the differences matter from here on
        heapq.heappush(heap, (least - loads[0].size, order, [_Load(size - least, items) for size, items in loads]))
    places = [0] * len(sizes)
    for shard, load in enumerate(heap[0][2] if heap else []):
        waiting = [load.items]
        while waiting:
            items = waiting.pop()
            if isinstance(items, tuple):
                waiting += items
            elif items is not None:
                places[items] = shard
    return places


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _size() -> Column:
    return (F.octet_length(_text()) + 1).cast("long")


class ShardPlan:
    """Which shard each text belongs to.

    Groups are known by a 64-bit hash of their text. Should two texts share one,
    they go to the same shard, which breaks no rule.
    """

    def __init__(self, rows: DataFrame, shards: int):
        """``rows`` has ``size`` and ``text_hash``; what is collected is at most twice :data:`PARCELS` sums."""
        total = rows.agg(F.sum("size")).first()[0] or 0
        groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
        large = F.col("size") > F.lit(total / PARCELS)
        items = (groups.groupBy(F.when(large, F.col("text_hash")).otherwise(self._parcel()).alias("item"))
                 .agg(F.sum("size").alias("size")).orderBy("item").collect())
        places = differencing([i["size"] for i in items], shards)
        self.items = rows.sparkSession.createDataFrame([(i["item"], s) for i, s in zip(items, places)], "item long, shard int")

    @staticmethod
    def _parcel() -> Column:
        return F.pmod("text_hash", F.lit(PARCELS))

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``text_hash``) with the column ``shard`` added."""
        own = self.items.where(~F.col("item").between(0, PARCELS - 1)).toDF("text_hash", "own")
        shared = self.items.toDF("parcel", "shared")
        # both sides are bounded by the number of items
        return (rows.join(F.broadcast(own), "text_hash", "left").withColumn("parcel", self._parcel())
                .join(F.broadcast(shared), "parcel", "left")
                .withColumn("shard", F.coalesce("own", "shared")).drop("own", "shared", "parcel"))


def sharded(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its shard and its place there.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8
    length plus one; the sums of the shards are as equal as the groups of equal texts
    allow. A null text counts as empty. Slots count from 0 without a gap. Repeated
    rows and null ids each have a slot of their own; other columns are not read.
    """
    work = Workspace(spark, "sharding")
    rows = work.store(docs.select("doc_id", _size().alias("size"), F.crc32(_text()).alias("text_crc32"),
                                  F.xxhash64(_text()).alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                                  F.spark_partition_id().alias("part")), "rows")
    placed = ShardPlan(rows, shards).place(rows)
    # a shard's rows are numbered part by part, so that no task holds a whole shard
    within = Window.partitionBy("part", "shard").orderBy("row")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part", "shard").count().select(
        "part", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return placed.withColumn("nth", F.row_number().over(within)).join(offsets, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the rows of ``docs``, all columns, as Parquet to one folder ``shard=<n>`` per shard.

    A column of ``docs`` that is called ``shard`` is replaced. Spark splits a shard into
    files of its usual partition size.
    """
    plan = ShardPlan(docs.select(_size().alias("size"), F.xxhash64(_text()).alias("text_hash")), shards)
    placed = plan.place(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard")).alias("document"),
                                    F.xxhash64(_text()).alias("text_hash")))
    placed.select("document.*", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of a folder of tables."""
    return sharded(spark, documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
