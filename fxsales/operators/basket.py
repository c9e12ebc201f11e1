"""Product pairs bought together (market-basket association rules).

Only products that are themselves in at least ``min_orders`` baskets can form
a pair that qualifies, so baskets are first reduced to those products. The
remaining basket items are joined with themselves on the order number and
the pair counts are aggregated map-side before their shuffle. An unusually
large basket makes a skewed join partition, which adaptive execution splits
across tasks (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsales.sources import storage


def product_pairs(current: DataFrame, work_folder: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` baskets.

    The baskets (distinct order and product) are written once to
    ``work_folder``; supports, the pair join and the basket count all read
    that table.
    """
    baskets = storage.materialize(current.select("orderNumber", "productCode").distinct(), work_folder, "baskets")
    support = baskets.groupBy("productCode").agg(F.count("*").alias("n_item"))
    frequent = support.where(F.col("n_item") >= min_orders)
    items = baskets.join(frequent.select("productCode"), "productCode", "left_semi")
    left = items.select("orderNumber", F.col("productCode").alias("product_a"))
    right = items.select("orderNumber", F.col("productCode").alias("product_b"))
    pairs = (left.join(right, "orderNumber").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
             .where(F.col("n_orders") >= min_orders))
    sa = frequent.select(F.col("productCode").alias("product_a"), F.col("n_item").alias("n_a"))
    sb = frequent.select(F.col("productCode").alias("product_b"), F.col("n_item").alias("n_b"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    n = baskets.agg(F.count_distinct("orderNumber").cast("double")).scalar()
    return out.select("product_a", "product_b", "n_orders",
                      (F.col("n_orders") / n).alias("support"),
                      (F.col("n_orders") / F.col("n_a")).alias("confidence_ab"),
                      (F.col("n_orders") / F.col("n_b")).alias("confidence_ba"),
                      ((F.col("n_orders") / n) * n * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
