"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Alternates two steps until nothing changes, which takes a number of rounds
    that grows with the logarithm of the graph's size. Each node looks for the
    smallest node among itself and its neighbours; first its larger neighbours
    are linked to that node, then its smaller ones. Minima are aggregated and
    stored before they are joined back, so that a node with very many links can
    be split over tasks.
    """
    edges = work.store(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                       .where("high > low").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = work.store(both.groupBy("node").agg(F.min("other").alias("m"))
                           .select("node", F.least("node", "m").alias("m")), "least")
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        large = work.store(large.distinct(), "large")
        least = work.store(large.groupBy("high").agg(F.min("low").alias("m")), "least")
        small = large.join(least, "high")
        edges = work.store(small.select(F.col("low").alias("high"), F.col("m").alias("low")).where("high > low")
                           .union(least.select("high", F.col("m").alias("low"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
