"""Price lists in foreign currencies, renewed only when the exchange rate has moved far enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsales.functions.columns import WATCHLIST
from fxsales.operators import rate_history as rh

LISTS = "array<struct<day: date, rate: double>>"


def list_rates(usd: DataFrame, threshold: float = 0.05, currencies: list[str] | None = None,
               outlier_threshold: float = 0.05) -> DataFrame:
    """``currency, valid_from, valid_to, rate`` of every list; the last one of a currency has no ``valid_to``.

    A list stays in force until a day's rate differs from the list's own by more than
    ``threshold``, so slow drift adds up. Outliers and rates of 0 or less start no list.
    Whether a day starts one depends on all days before it; so a currency's days, one
    short entry each, are walked through in order.
    """
    watched = usd.where(F.col("currency").isin(currencies or WATCHLIST))
    usable = rh.with_deviation(watched).where((F.col("rate") > 0) & ~F.coalesce(rh.is_outlier(outlier_threshold), F.lit(False)))
    days = rh.daily_close(usable).groupBy("currency").agg(
        F.array_sort(F.collect_list(F.struct("day", F.col("close").alias("rate")))).alias("days"))

    def renewed(lists, day):
        in_force = F.try_element_at(lists, F.lit(-1))["rate"]
        stays = F.abs(day["rate"] - in_force) <= threshold * in_force
        return F.when(F.coalesce(stays, F.lit(False)), lists).otherwise(F.concat(lists, F.array(day)))

    lists = days.select("currency", F.aggregate("days", F.array().cast(LISTS), renewed).alias("lists"))
    after = F.try_element_at("lists", F.col("pos") + 2)["day"]
    return lists.select("currency", "lists", F.posexplode("lists").alias("pos", "list")).select(
        "currency", F.col("list.day").alias("valid_from"), F.date_sub(after, 1).alias("valid_to"), "list.rate")


def price_lists(products: DataFrame, lists: DataFrame) -> DataFrame:
    """Every product's price on every list: by its nature the product of both tables."""
    priced = products.select("productCode", "MSRP").crossJoin(lists)
    return priced.select("currency", "valid_from", "valid_to", "productCode", "rate", (F.col("MSRP") * F.col("rate")).alias("price"))
