"""Nearest neighbours by inner product with a forest of hash prefixes.

A tree gives every vector a long string of bits, each telling on which side of a
random hyperplane it lies, and keeps the strings sorted. A query descends to the
strings that share its longest prefix. If all trees together hold too few of them,
the query goes up one bit in all trees at once, until there are enough candidates,
which are then compared exactly.

Vectors are dealt into blocks of a bounded size by a hash. Each block has its own
forest and is searched by all queries, themselves in blocks, so neither the index
nor the queries need to fit into one task. The nearest of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace
from fxsales.sources.tables import read_table

NEAREST = 20
TREES = 24
BITS = 48
CANDIDATES = 1.0
"""Entries that all trees together must find, as a share of a block's vectors."""
BLOCK = 8192
SEED = 20


class PrefixForest:
    """Sorted hash strings of a block of vectors, for inner product search."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(norms.max(initial=0.0))
        # one more component makes all vectors equally long; then the largest product is the smallest angle
        extended = np.column_stack((vectors, np.sqrt(np.maximum(self.longest - norms, 0))))
        self.planes = np.random.default_rng(SEED).standard_normal((TREES, vectors.shape[1] + 1, BITS))
        codes = [self._codes(extended, tree) for tree in range(TREES)]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.strings = [c[o] for c, o in zip(codes, self.order)]

    def _codes(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        sides = vectors @ self.planes[tree] > 0
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the places of the vectors found when at least ``wanted`` entries share its prefixes."""
        extended = np.column_stack((queries, np.zeros(len(queries))))
        codes = [self._codes(extended, tree) for tree in range(TREES)]
        low = np.zeros((TREES, len(queries)), dtype=np.int64)
        high = np.zeros_like(low)
        climbing = np.ones(len(queries), dtype=bool)
        for free in range(BITS + 1):  # bits left out at the end of the prefix
            for tree in range(TREES):
                prefix = codes[tree][climbing] >> free
                low[tree, climbing] = np.searchsorted(self.strings[tree], prefix << free)
                high[tree, climbing] = np.searchsorted(self.strings[tree], (prefix + 1) << free)
            climbing &= (high - low).sum(axis=0) < wanted
            if not climbing.any():
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), dtype=bool)
            for tree in range(TREES):
                found[self.order[tree][low[tree, q]:high[tree, q]]] = True
            yield np.flatnonzero(found)


def _search_block(found: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The best classes of one block of vectors for one block of queries."""
    parts = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
    if len(found) and len(queries):
        for length, group in found.groupby(found["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == length]
            if asked.empty:
                continue
            vectors, firsts = np.stack(group["vector"].to_numpy()), group["first"].to_numpy()
            asked_vectors = np.stack(asked["vector"].to_numpy())
            forest = PrefixForest(vectors)
            wanted = max(nearest * TREES, int(len(vectors) * CANDIDATES))
            for own, vector, places in zip(asked["first"], asked_vectors, forest.candidates(asked_vectors, wanted)):
                scores = np.einsum("ij,j->i", vectors[places], vector)
                best = np.lexsort((firsts[places], -scores))[:nearest]
                parts.append((np.full(len(best), own), firsts[places][best], scores[best]))
    own, other, score = (np.concatenate(c) for c in zip(*parts))
    return pd.DataFrame({"query": own, "first": other, "score": score})


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows of largest inner product with each query's, other than itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows are
    queries. Scores are in double precision; equal ones go to the smaller
    ``vec_id``. Vectors that are null, zero, or hold a null or non-finite number
    take no part, nor do rows without ``vec_id``; of rows that repeat a ``vec_id``
    the one with the smallest vector counts. Only vectors of the same length are
    compared. Equal vectors are searched for once, as a class with its smallest ids.
    """
    work = Workspace(spark, "vector-search")
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", numbers.alias("vector"), is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("v")).select("vec_id", "v.*"))
    rows = work.store(rows, "rows")
    classes = work.store(rows.groupBy("vector").agg(F.min("vec_id").alias("first"), F.max("asks").alias("asks")), "classes")
    members = work.store(rows.join(classes.select("vector", "first"), "vector").select("first", "vec_id", "asks"), "members")
    near = members.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy("vec_id"))).where(
        F.col("place") <= nearest + 1)
    near = work.store(near.select("first", "vec_id"), "near")

    blocks = -(-classes.count() // BLOCK) or 1
    query_blocks = -(-classes.where("asks").count() // BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("first"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = classes.select("first", "vector", deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = classes.where("asks").select("first", "vector", deal(query_blocks).alias("query_block"), every(blocks).alias("block"))
    found = (held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
             .applyInPandas(lambda a, b: _search_block(a, b, nearest + 1), "query long, first long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = work.store(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1), "found")
    # the rows of the best classes, ranked once for each class of queries
    rank = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (found.join(near, "first").withColumn("place", F.row_number().over(rank))
              .where(F.col("place") <= nearest + 1).select("query", "vec_id", "score", "place"))
    lists = work.store(ranked.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list")), "lists")
    own = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("first").alias("query")).join(lists, "query")
    others = F.slice(F.filter("list", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return own.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding of a folder of tables."""
    return nearest_vectors(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
