"""Why a product line's gross profit changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profit_bridge(current: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per product line and year after a year with sales: the change of profit by volume, price and mix.

    The volume effect is what the change in units would have brought at the earlier
    profit per unit, the price effect what changed average prices brought on this year's
    units, and the mix effect the rest. Lines are added up per product and year
    first; all that follows runs on those few rows.
    """
    sold = current.where("quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)")
    units, price = F.col("quantityOrdered"), F.col("priceEach")
    lines = (sold.join(products.select("productCode", "productLine", "buyPrice"), "productCode")
             .join(calendar.select(F.col("dateId").alias("orderDateId"), "year"), "orderDateId"))
    yearly = lines.groupBy("productLine", "productCode", "year").agg(
        F.sum(units).alias("units"), F.sum(units * price).alias("sales"), F.sum(units * (price - F.col("buyPrice"))).alias("profit"))

    def year_before(name: str, *key: str):
        w = Window.partitionBy(*key).orderBy("year")
        return F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(name).over(w))

    key = ("productLine", "productCode")
    before = yearly.withColumn("prev_units", year_before("units", *key)).withColumn("prev_sales", year_before("sales", *key))
    dearer = F.when((F.col("units") > 0) & (F.col("prev_units") > 0),
                    F.col("sales") - F.col("units") * F.try_divide("prev_sales", "prev_units"))
    totals = before.groupBy("productLine", "year").agg(
        F.sum("units").alias("units"), F.sum("profit").alias("profit"), F.coalesce(F.sum(dearer), F.lit(0.0)).alias("price_effect"))
    totals = (totals.withColumn("prev_units", year_before("units", "productLine"))
              .withColumn("prev_profit", year_before("profit", "productLine")).where("prev_units IS NOT NULL"))
    volume = F.when(F.col("prev_units") > 0, (F.col("units") - F.col("prev_units")) * F.try_divide("prev_profit", "prev_units"))
    mix = F.col("profit") - F.col("prev_profit") - F.col("volume_effect") - F.col("price_effect")
    return totals.withColumn("volume_effect", volume).select(
        "productLine", "year", "profit", "prev_profit", "volume_effect", "price_effect", mix.alias("mix_effect"))
