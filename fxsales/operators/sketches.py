"""Approximate aggregates with stated error bounds.

* Distinct customers per month: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so a 5% error is five deviations away.
* Price quantiles per product line: ``percentile_approx`` with accuracy
  10,000 (rank error at most n/10,000).
* Frequent products: a Misra-Gries summary of ``k`` counters per partition,
  built in one pass over Arrow batches and merged by summing. Every count is
  under-estimated by at most N/(k+1).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsales.operators.sales_reports import _calendar, _products

# Ship this module's code to executors with the mapInPandas function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAVY_HITTER_COUNTERS = 2000
SUMMARY_SCHEMA = "productCode string, cnt long, is_total boolean"


def distinct_customers_monthly(lines: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    dated = lines.select("customerNumber", "orderDateId").join(_calendar(calendar, "year", "month"), "orderDateId")
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("customerNumber", rsd).cast("double").alias("approx_customers"))


def price_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    priced = lines.where(F.col("priceEach").isNotNull() & ~F.isnan("priceEach")).select("productCode", "priceEach")
    priced = priced.join(_products(products, "productLine"), "productCode")
    q = F.percentile_approx("priceEach", [0.5, 0.9, 0.99], accuracy)
    out = priced.groupBy("productLine").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("productLine", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def misra_gries(batches, k: int):
    """Summarise one partition: at most k counters, plus the partition's row count."""
    counts: dict = {}
    total = 0
    for pdf in batches:
        total += len(pdf)
        for key, c in pdf["productCode"].value_counts(dropna=False).items():
            counts[key] = counts.get(key, 0) + int(c)
        if len(counts) > k:
            cut = sorted(counts.values(), reverse=True)[k]
            counts = {key: c - cut for key, c in counts.items() if c > cut}
    keys = [None if (isinstance(key, float) and key != key) else key for key in counts]
    out = pd.DataFrame({"productCode": keys + [None], "cnt": list(counts.values()) + [total],
                        "is_total": [False] * len(keys) + [True]})
    yield out


def frequent_items_summary(lines: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Merged Misra-Gries summary: (productCode, under-estimated count) plus one total row."""
    summaries = lines.select("productCode").mapInPandas(lambda it: misra_gries(it, k), SUMMARY_SCHEMA)
    return summaries.groupBy("productCode", "is_total").agg(F.sum("cnt").alias("cnt"))


def top_products(lines: DataFrame, support: float = 0.01, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Products ordered in more than ``support`` of all rows, with estimated counts.

    Estimates are at most N/(k+1) below the truth, so reporting those at or
    above (support - 2.5/k) * N keeps every product above the support and no
    product below half of it.
    """
    from fxsales.sources import storage
    summary = storage.materialize(frequent_items_summary(lines, k),
                                  storage.new_run_folder(lines.sparkSession, "heavy-hitters"), "summary")
    n = summary.where(F.col("is_total")).agg(F.sum("cnt")).first()[0] or 0
    threshold = (support - 2.5 / k) * n
    return (summary.where(~F.col("is_total") & (F.col("cnt") >= threshold))
            .select("productCode", F.col("cnt").cast("bigint").alias("est_count")))
