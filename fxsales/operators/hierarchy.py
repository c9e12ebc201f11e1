"""Revenue roll-up along the sales reporting tree.

The ancestor pairs (employee, ancestor) are found by joining the pairs found so far,
which doubles the number of levels they span at every step, until no pair is added. Revenue is
first aggregated to one row per employee and then joined to the pairs, so the
fact table is read once and never joined to the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsales.operators.order_lines import with_revenue
from fxsales.sources import storage


class CycleError(ValueError):
    """The reporting tree has a cycle."""


def ancestor_pairs(employees: DataFrame, work_folder: str) -> DataFrame:
    """All (employeeNumber, ancestor) pairs, following reportsTo while it names an employee.

    Each step writes only its new pairs to ``work_folder``, which also cuts lineage. An employee
    that becomes its own ancestor means a cycle and raises :class:`CycleError`.
    """
    ids = employees.select(F.col("employeeNumber").alias("ancestor")).distinct()
    edges = employees.select("employeeNumber", F.col("reportsTo").alias("ancestor"), F.lit(1).alias("levels"))
    new = storage.materialize(edges.join(ids, "ancestor", "left_semi"), work_folder, "pairs-1")
    pairs, span = new.limit(0), 1
    while not new.isEmpty():
        if not new.where("employeeNumber = ancestor").isEmpty():
            raise CycleError("the reporting tree has a cycle")
        pairs = pairs.unionByName(new)
        above = pairs.select(F.col("employeeNumber").alias("ancestor"), F.col("ancestor").alias("next"), F.col("levels").alias("more"))
        further = new.where(F.col("levels") == span).join(above, "ancestor").select(
            "employeeNumber", F.col("next").alias("ancestor"), (F.col("levels") + F.col("more")).alias("levels"))
        span *= 2
        new = storage.materialize(further, work_folder, f"pairs-{span}")
    return pairs.select("employeeNumber", "ancestor")


def rollup(current: DataFrame, employees: DataFrame, work_folder: str) -> DataFrame:
    pairs = ancestor_pairs(employees, work_folder)
    ids = employees.select("employeeNumber").distinct()
    direct = storage.materialize(with_revenue(current).groupBy("employeeNumber").agg(F.sum("revenue").alias("direct"))
                                 .join(ids, "employeeNumber"), work_folder, "direct")
    depth = pairs.groupBy("employeeNumber").agg(F.count("*").alias("depth"))
    below = (pairs.join(direct, "employeeNumber", "left")
             .groupBy(F.col("ancestor").alias("employeeNumber"))
             .agg(F.count("*").alias("n_below"), F.sum("direct").alias("below_revenue")))
    out = ids.join(depth, "employeeNumber", "left").join(below, "employeeNumber", "left").join(
        direct, "employeeNumber", "left")
    direct_rev = F.coalesce(F.col("direct"), F.lit(0.0))
    return out.select(
        "employeeNumber", F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        (F.coalesce(F.col("n_below"), F.lit(0)) + 1).cast("bigint").alias("org_size"),
        direct_rev.alias("direct_revenue"),
        (direct_rev + F.coalesce(F.col("below_revenue"), F.lit(0.0))).alias("org_revenue"))
