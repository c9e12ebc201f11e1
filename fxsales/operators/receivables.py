"""Reconciling payments with the orders they pay for."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import line_revenue, status_norm, utc_day


def billed_orders(current: DataFrame) -> DataFrame:
    """``orderNumber, customerNumber, orderDateId, billed``: the revenue of an order's lines that aren't cancelled."""
    charged = F.when(F.coalesce(status_norm() != "cancelled", F.lit(True)), line_revenue())
    return current.groupBy("orderNumber").agg(F.min("customerNumber").alias("customerNumber"), F.min("orderDateId").alias("orderDateId"),
                                              F.coalesce(F.sum(charged), F.lit(0.0)).alias("billed"))


def unmatched_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments that change no balance, with the ``reason``: no such order, or no amount in USD."""
    known = orders.select("orderNumber", F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "unknown order").when(F.col("amount_usd").isNull(), "not convertible")
    return payments.join(known, "orderNumber", "left").withColumn("reason", reason).drop("known").where("reason IS NOT NULL")


def with_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid``, the sum of an order's payments in USD, 0 if there are none.

    Payments are added up before they are joined, so an order with very many needs one row only.
    """
    paid = payments.groupBy("orderNumber").agg(F.sum("amount_usd").alias("paid"))
    return orders.join(paid, "orderNumber", "left").withColumn("paid", F.coalesce("paid", F.lit(0.0)))


def receivables(orders: DataFrame, payments: DataFrame, newest: int) -> DataFrame:
    """Per customer and age of order: orders, what was billed and paid, and the share paid.

    ``payments`` has ``orderNumber`` and ``amount_usd``. ``newest`` is the latest
    ``orderDateId``, from which ages count.
    """
    age = F.lit(newest) - F.col("orderDateId")
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over 90")
    sums = with_paid(orders, payments).groupBy("customerNumber", band.alias("age_band")).agg(
        F.count("*").alias("n_orders"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    return sums.withColumn("paid_share", F.when(F.col("billed") != 0, F.col("paid") / F.col("billed")))


def stray_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments of more than 0 USD whose order number no order has."""
    return payments.where("amount_usd > 0").join(orders.select("orderNumber"), "orderNumber", "left_anti")


def suggested_orders(strays: DataFrame, payments: DataFrame, orders: DataFrame, calendar: DataFrame,
                     tolerance: float = 0.01, most: int = 3) -> DataFrame:
    """For each stray payment the unpaid orders whose open value is nearest, up to ``most``.

    The open value may differ by ``tolerance`` of the payment, the order must not be later than it,
    and its customer must have paid in that currency before or since.

    Values are joined by their step on a logarithmic scale as wide as the tolerance, where
    a payment looks at its own step and both neighbours; so only orders of about
    the right value meet a payment. Of orders alike in currency, day and value only
    the first ``most`` can be suggested, and the others are left out before the join.
    """
    currencies = payments.where("currency IS NOT NULL").join(orders.select("orderNumber", "customerNumber"), "orderNumber").select(
        "customerNumber", "currency").distinct()
    days = calendar.select(F.col("dateId").alias("orderDateId"), F.col("fullDate").cast("date").alias("ordered"))
    unpaid = with_paid(orders, payments).withColumn("open_value", F.col("billed") - F.col("paid")).where("open_value > 0")
    alike = Window.partitionBy("currency", "ordered", "open_value").orderBy("orderNumber")
    unpaid = (unpaid.join(days, "orderDateId").join(currencies, "customerNumber")
              .select("currency", "ordered", "open_value", "orderNumber", F.row_number().over(alike).alias("place")).where(F.col("place") <= most))

    def step(value: str):
        return F.floor(F.log(value) / (-1.001 * math.log(1 - tolerance)))  # a little wider, as logarithms are rounded

    wanted = strays.select("payment_id", "currency", "amount_usd", utc_day("paid_at").alias("paid_day"),
                           F.explode(F.sequence(step("amount_usd") - 1, step("amount_usd") + 1)).alias("step"))
    difference = F.abs(F.col("amount_usd") - F.col("open_value"))
    near = (wanted.join(unpaid.withColumn("step", step("open_value")), ["currency", "step"]).withColumn("difference", difference)
            .where((F.col("difference") <= tolerance * F.col("amount_usd")) & (F.col("ordered") <= F.col("paid_day"))))
    nearest = Window.partitionBy("payment_id").orderBy(F.round("difference", 6), "orderNumber")
    return near.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= most).select(
        "payment_id", "rank", "orderNumber", "open_value", "difference")
