"""Products for customers, by what customers with similar orders bought.

Two products are similar as far as the same customers have them (the cosine of their
customers' sets). A customer's score for a product is its similarity to all products
the customer has, added up. With a catalogue of a few thousand products, all
similarities fit into one matrix, and the scores of a batch of customers are one sparse
product with it; customers times products never become rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGEST_CATALOGUE = 8192
"""Products that may be compared: the matrix of 8-byte numbers then has 512 MB. A larger catalogue is an error."""
_CUSTOMERS = 256  # scored at a time


def _incidence(baskets: list, n: int) -> np.ndarray:
    """A row per customer with 1 for each product it has."""
    found = np.zeros((len(baskets), n), dtype=np.float32)
    for row, products in zip(found, baskets):
        row[products] = 1
    return found


def recommend(owned: DataFrame, catalogue: list[str], first: int = 5) -> DataFrame:
    """The ``first`` products of ``catalogue`` for each customer: ``customerNumber, rank, productCode, score``.

    ``owned`` has a row per customer and product (``customerNumber, productCode``), each
    once; it is read twice. Products that a customer has, or that resemble none of its
    products, are left out. Scores equal to nine decimals are ordered by product code.
    """
    codes = sorted(set(catalogue), key=lambda c: c.encode())
    if len(codes) > LARGEST_CATALOGUE:
        raise ValueError(f"the catalogue has {len(codes)} products, more than {LARGEST_CATALOGUE}")
    spark, n = owned.sparkSession, len(codes)
    numbers = spark.createDataFrame(list(enumerate(codes)), "number int, productCode string")
    baskets = (owned.join(F.broadcast(numbers), "productCode").groupBy("customerNumber")  # at most the catalogue in size
               .agg(F.collect_set("number").alias("products")))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many customers of this task have both products, for pairs that occur."""
        both = np.zeros((n, n), dtype=np.float64)
        for frame in frames:
            for at in range(0, len(frame), _CUSTOMERS):
                has = _incidence(frame["products"].iloc[at:at + _CUSTOMERS].tolist(), n)
                both += has.T @ has
        for a in np.flatnonzero(both.diagonal()):
            b = np.flatnonzero(both[a, a:]) + a
            yield pd.DataFrame({"a": np.full(len(b), a), "b": b, "n": both[a, b].astype(np.int64)})

    counts = baskets.mapInPandas(pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    similar = np.zeros((n, n))
    similar[counts["a"], counts["b"]] = similar[counts["b"], counts["a"]] = counts["n"]
    has = np.sqrt(np.maximum(similar.diagonal(), 1))
    similar /= has[:, None]
    similar /= has
    shared = spark.sparkContext.broadcast(similar)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for customer, products in zip(frame["customerNumber"], frame["products"]):
                score = shared.value[np.sort(products)].sum(axis=0)
                score[products] = 0
                rounded = score.round(9)
                best = np.lexsort((np.arange(n), -rounded))[:first]
                rows += [(customer, rank, codes[p], score[p]) for rank, p in enumerate(best, 1) if score[p] > 0]
            yield pd.DataFrame(rows, columns=["customerNumber", "rank", "productCode", "score"])

    return baskets.mapInPandas(scores, "customerNumber long, rank int, productCode string, score double")
