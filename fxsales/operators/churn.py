"""How likely customers are to stop ordering: measures of their past orders and a logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 90
"""Days without an order after which a customer counts as lost."""
STEPS = 60
LARGEST_CONDITION = 1e12
FEATURES = {"recency_days": F.col, "n_orders_365": lambda c: F.log1p(c), "tenure_days": F.col}


def measures(orders: DataFrame, day: int) -> DataFrame:
    """Each customer's recency, orders and tenure as of ``day``, and whether no order followed within the horizon."""
    ordered = F.col("orderDateId")
    known = orders.groupBy("customerNumber").agg(
        (day - F.max(F.when(ordered <= day, ordered))).cast("int").alias("recency_days"),
        F.count_if((ordered <= day) & (ordered > day - 365)).alias("n_orders_365"),
        (day - F.min(ordered)).cast("int").alias("tenure_days"),
        (F.count_if((ordered > day) & (ordered <= day + HORIZON)) == 0).alias("lost"))
    return known.where("recency_days IS NOT NULL")


def _probability(terms: list[float], features: list[Column]) -> Column:
    score = F.lit(float(terms[0]))
    for estimate, feature in zip(terms[1:], features):
        score = score + float(estimate) * feature
    return 1 / (1 + F.exp(-score))


def fit(known: DataFrame) -> dict[str, float] | None:
    """Intercept and coefficients of ``lost`` that maximise the likelihood; None if it has no single finite maximum.

    Newton's method, where each step is one aggregation to a few sums. If the measures
    tell lost and other customers apart without error, or depend on each other, the
    steps don't get shorter or their equations become singular.
    """
    features = [of(name) for name, of in FEATURES.items()]
    mean, spread = np.split(np.array(known.agg(*map(F.avg, features), *map(F.stddev_pop, features)).first(), dtype=float), 2)
    if not (spread > 0).all():
        return None
    scaled = [F.lit(1.0)] + [(f - float(m)) / float(s) for f, m, s in zip(features, mean, spread)]
    size, lost = len(scaled), F.col("lost").cast("double")
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    terms, step, reached = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(STEPS):
        p = _probability(terms, scaled[1:])
        rows = known.select(*(x.alias(f"x{i}") for i, x in enumerate(scaled)), p.alias("p"), lost.alias("y"))
        p, y, x = F.col("p"), F.col("y"), [F.col(f"x{i}") for i in range(size)]
        sums = rows.agg(F.sum(F.log(F.greatest(F.when(y == 1, p).otherwise(1 - p), F.lit(1e-300)))),
                        *(F.sum((y - p) * a) for a in x), *(F.sum(p * (1 - p) * x[i] * x[j]) for i, j in upper)).first()
        if sums[0] < reached - 1e-9 * abs(reached):  # too far: go back half the way
            step = step / 2
            terms = terms - step
            continue
        reached, curvature = sums[0], np.zeros((size, size))
        for (i, j), value in zip(upper, sums[1 + size:]):
            curvature[i, j] = curvature[j, i] = value
        if not np.linalg.cond(curvature) < LARGEST_CONDITION:
            return None
        step = np.linalg.solve(curvature, np.array(sums[1:1 + size]))
        terms = terms + step
        if np.abs(step).max() < 1e-8:
            slopes = terms[1:] / spread
            return {"intercept": float(terms[0] - slopes @ mean), **dict(zip(FEATURES, map(float, slopes)))}
    return None


def with_probability(known: DataFrame, terms: dict[str, float] | None) -> DataFrame:
    """Add ``lost_probability``, null without a model."""
    features = [of(name) for name, of in FEATURES.items()]
    p = _probability([terms["intercept"], *(terms[name] for name in FEATURES)], features) if terms else F.lit(None).cast("double")
    return known.withColumn("lost_probability", p)
