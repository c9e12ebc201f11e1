"""Orders waiting for shipment, and how long stock lasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import status_norm
from fxsales.operators.order_lines import with_revenue

NOT_SHIPPED = 2**31 - 1
"""Stands for the shipping day of lines that have none."""

DEMAND_DAYS = 90


def _not_cancelled() -> Column:
    return F.coalesce(status_norm() != "cancelled", F.lit(True))


def daily_backlog(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and orders waiting for shipment on every calendar day, and their value.

    A line waits from its order day until the day before it ships; cancelled lines
    never do. Lines are not copied to every day they wait: each adds one change
    where its wait begins and one where it ends, and the changes are added up day
    by day. An order counts once however many of its lines wait, so a line only
    changes the number of orders for days that no earlier line of it covers.
    """
    waits = (with_revenue(current).where(_not_cancelled())
             .select("orderNumber", F.col("orderDateId").alias("start"),
                     F.coalesce("shippedDateId", F.lit(NOT_SHIPPED)).alias("end"),
                     F.coalesce("revenue", F.lit(0.0)).alias("value"))
             .where(F.col("end") > F.col("start")))
    earlier = Window.partitionBy("orderNumber").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    waits = waits.withColumn("uncovered", F.greatest("start", F.max("end").over(earlier)))
    order = F.when(F.col("end") > F.col("uncovered"), 1).otherwise(0)

    def change(day: str, lines: Column, orders: Column, value: Column) -> Column:
        return F.struct(F.col(day).alias("dateId"), lines.alias("lines"), orders.alias("orders"), value.alias("value"))

    changes = waits.select(F.inline(F.array(
        change("start", F.lit(1), F.lit(0), F.col("value")),
        change("uncovered", F.lit(0), order, F.lit(0.0)),
        change("end", F.lit(-1), -order, -F.col("value")))))
    per_day = changes.groupBy("dateId").agg(*(F.sum(c).alias(c) for c in ("lines", "orders", "value")))
    # One row per day from here on, so a single ordered pass is cheap.
    so_far = Window.orderBy("dateId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.join(calendar.select("dateId", "fullDate"), "dateId", "full").select(
        "dateId", "fullDate", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("lines", "orders", "value")))
    return running.where(F.col("fullDate").isNotNull()).select(
        "dateId", "fullDate", F.col("lines").alias("n_lines"), F.col("orders").alias("n_orders"),
        F.when(F.col("lines") > 0, F.col("value")).otherwise(0.0).alias("open_value"))


def daily_demand(current: DataFrame) -> DataFrame:
    """Units per product and order day: ``ordered`` (without cancelled lines) and ``unshipped`` (still to be sent)."""
    units = F.col("quantityOrdered")
    return current.groupBy("productCode", "orderDateId").agg(
        F.sum(F.when(_not_cancelled(), units)).alias("ordered"),
        F.sum(F.when(status_norm().isin("in process", "on hold"), units)).alias("unshipped"))


def stock_cover(demand: DataFrame, products: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """How many days each product's free stock lasts at the demand of the latest ``days`` days.

    ``demand`` is a stored :func:`daily_demand`. Free stock is what is left after
    unshipped orders; it can be negative. Products without demand have no cover.
    """
    last_day = demand.agg(F.max("orderDateId")).first()[0] or 0
    units = demand.groupBy("productCode").agg(
        F.sum(F.when(F.col("orderDateId") > last_day - days, F.col("ordered"))).alias("recent"),
        F.sum("unshipped").alias("unshipped"))
    recent, unshipped = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("recent", "unshipped"))
    free = F.col("quantityInStock") - F.col("units_open")
    return (products.select("productCode", "quantityInStock").join(units, "productCode", "left")
            .select("productCode", "quantityInStock", recent.alias("units_90d"), unshipped.alias("units_open"))
            .withColumn("units_free", free)
            .withColumn("days_cover", F.when(F.col("units_90d") > 0, F.lit(float(days)) * F.col("units_free") / F.col("units_90d"))))
