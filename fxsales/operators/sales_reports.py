"""Sales reports over current order lines and the dimension tables.

Aggregations run as partial (map-side) aggregates, so a customer or product
with a large share of the lines is combined before the shuffle. Spark broadcasts a
dimension when its measured size allows; growing ones are joined after the fact rows
have been aggregated down to one row per dimension key wherever the report allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import WATCHLIST, line_revenue, status_norm
from fxsales.operators.order_lines import with_revenue


def _units() -> F.Column:
    return F.coalesce(F.sum("quantityOrdered"), F.lit(0)).cast("bigint").alias("units")


def _revenue() -> F.Column:
    return F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")


def _calendar(calendar: DataFrame, *cols: str) -> DataFrame:
    return calendar.select(F.col("dateId").alias("orderDateId"), *cols)


def _products(products: DataFrame, *cols: str) -> DataFrame:
    return products.select("productCode", *cols)


def by_month(current: DataFrame, calendar: DataFrame) -> DataFrame:
    lines = with_revenue(current).join(_calendar(calendar, "year", "month"), "orderDateId")
    return lines.groupBy("year", "month").agg(
        F.count_distinct("orderNumber").alias("n_orders"), F.count("*").alias("n_lines"), _units(), _revenue())


def product_line_year(current: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units and revenue per (productLine, year); lines without a product form the null line."""
    lines = (with_revenue(current).join(_products(products, "productLine"), "productCode", "left")
             .join(_calendar(calendar, "year"), "orderDateId"))
    return lines.groupBy("productLine", "year").agg(F.count("*").alias("n_lines"), _units(), _revenue())


def by_product_line(current: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    agg = product_line_year(current, products, calendar)
    # One row per product line and year: a small table.
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("revenue") / year_total)
    return agg.select("productLine", "year", "n_lines", "units", "revenue", share.alias("share"))


def yoy_growth(line_year: DataFrame) -> DataFrame:
    """Revenue against the same product line's revenue in the year before.

    The window runs over aggregated (productLine, year) rows: a handful per line.
    """
    w = Window.partitionBy("productLine").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_revenue = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(w))
    out = line_year.select("productLine", "year", "revenue", prev_revenue.alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("productLine", "year", "revenue", "prev_revenue", growth.alias("growth"))


def by_office(current: DataFrame, employees: DataFrame, offices: DataFrame) -> DataFrame:
    reps = employees.select("employeeNumber", F.col("officeCode").alias("_rep_office"))
    lines = with_revenue(current.drop("officeCode")).join(reps, "employeeNumber", "left")
    agg = lines.groupBy(F.col("_rep_office").alias("officeCode")).agg(
        F.count_distinct("customerNumber").alias("n_customers"), F.count("*").alias("n_lines"), _revenue())
    office_cols = offices.select("officeCode", "city", "country", "territory")
    return agg.join(office_cols, "officeCode", "left").select(
        "officeCode", "city", "country", "territory", "n_customers", "n_lines", "revenue")


def by_status(current: DataFrame) -> DataFrame:
    return with_revenue(current).groupBy(status_norm().alias("status_norm")).agg(
        F.count("*").alias("n_lines"), F.count_distinct("orderNumber").alias("n_orders"), _revenue())


def top_customers(current: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    per_customer = with_revenue(current).groupBy("customerNumber").agg(
        F.count_distinct("orderNumber").alias("n_orders"), _revenue())
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customerNumber").asc()).limit(n)
    # At most n rows: ranking them needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customerNumber").asc())).cast("int"))
    # The accounts are searched for the few numbers first, so a large account table is never shuffled.
    names = customers.select("customerNumber", "customerName", "country").join(
        F.broadcast(top.select("customerNumber")), "customerNumber", "left_semi")
    return (ranked.join(names, "customerNumber", "left")
            .select("rank", "customerNumber", "customerName", "country", "n_orders", "revenue"))


def top_products_per_line(current: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    lines = with_revenue(current).join(_products(products, "productLine", "productName"), "productCode")
    per_product = lines.groupBy("productLine", "productCode", "productName").agg(_units(), _revenue())
    w = Window.partitionBy("productLine").orderBy(F.col("units").desc(), F.col("productCode").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("productLine", "rank", "productCode", "productName", "units", "revenue")


def late_shipments(current: DataFrame) -> DataFrame:
    late = current.where(F.col("shippedDateId").isNotNull() & (F.col("shippedDateId") > F.col("requiredDateId")))
    return late.select("orderNumber", "orderLineNumber", "customerNumber", "employeeNumber", "requiredDateId",
                       "shippedDateId", (F.col("shippedDateId") - F.col("requiredDateId")).alias("days_late"))


def shipping_delay_stats(current: DataFrame, calendar: DataFrame) -> DataFrame:
    orders = current.groupBy("orderNumber").agg(
        F.min("orderDateId").alias("orderDateId"), F.max("shippedDateId").alias("ship_day"),
        F.min("requiredDateId").alias("required_day"), F.min("officeCode").alias("officeCode"))
    orders = orders.where(F.col("ship_day").isNotNull()).join(_calendar(calendar, "year"), "orderDateId")
    delay = F.col("ship_day") - F.col("orderDateId")
    on_time = F.when(F.col("ship_day") <= F.col("required_day"), 1.0).otherwise(0.0)
    return orders.groupBy("officeCode", "year").agg(
        F.count("*").alias("n_orders"), F.avg(delay).alias("avg_delay"), F.max(delay).alias("max_delay"),
        F.avg(on_time).alias("on_time_share"))


def cube(current: DataFrame, products: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue over every grouping set of (year, productLine, country).

    Lines are first reduced to one row per (year, productCode, customerNumber),
    so the customer join and the cube's expansion work on aggregates.
    """
    lines = with_revenue(current).join(_calendar(calendar, "year"), "orderDateId", "left")
    base = lines.groupBy("year", "productCode", "customerNumber").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("r"))
    base = (base.join(_products(products, "productLine"), "productCode", "left")
            .join(customers.select("customerNumber", "country"), "customerNumber", "left"))
    return base.cube("year", "productLine", "country").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("n_lines"),
        F.coalesce(F.sum("r"), F.lit(0.0)).alias("revenue")).select(
        "year", "productLine", "country", "level", "n_lines", "revenue")


def price_vs_msrp(current: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    lines = current.where(F.col("priceEach").isNotNull() & ~F.isnan("priceEach"))
    lines = (lines.join(_products(products, "productLine", "MSRP").where(F.col("MSRP") != 0), "productCode")
             .join(_calendar(calendar, "year"), "orderDateId"))
    discount = 1 - F.col("priceEach") / F.col("MSRP")
    q = F.col("quantityOrdered").cast("double")
    paid = F.sum(F.when(q.isNotNull(), q * F.col("priceEach")))
    listed = F.sum(F.when(q.isNotNull(), q * F.col("MSRP")))
    return lines.groupBy("productLine", "year").agg(
        F.count("*").alias("n_lines"), F.avg(discount).alias("avg_discount"), F.min(discount).alias("min_discount"),
        F.max(discount).alias("max_discount"),
        F.when(listed != 0, 1 - paid / listed).alias("weighted_discount"))


def star_flatten(current: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame,
                 offices: DataFrame, calendar: DataFrame) -> DataFrame:
    """One wide row per current line with its product, customer, rep, office and date attributes."""
    reps = employees.select("employeeNumber", F.col("lastName").alias("repLastName"),
                            F.col("officeCode").alias("repOfficeCode"))
    offs = offices.select(F.col("officeCode").alias("repOfficeCode"), F.col("city").alias("officeCity"), "territory")
    custs = customers.select("customerNumber", "customerName", F.col("country").alias("customerCountry"))
    lines = (current.withColumn("revenue", line_revenue())
             .join(_products(products, "productName", "productLine"), "productCode", "left")
             .join(custs, "customerNumber", "left")
             .join(reps, "employeeNumber", "left")
             .join(offs, "repOfficeCode", "left")
             .join(_calendar(calendar, F.col("fullDate").alias("orderDate"), "year", "month"), "orderDateId", "left"))
    return lines.select("orderNumber", "orderLineNumber", "productName", "productLine", "customerName",
                        "customerCountry", "repLastName", "repOfficeCode", "officeCity", "territory", "orderDate",
                        "year", "month", "revenue")


def rates_in_force(days: DataFrame, closes: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """For each day of ``days`` and each currency, the latest close on or before that day (an as-of join).

    Days and close days are merged per currency and the last close is carried
    forward; both inputs have one row per day, so each currency's window is
    bounded by the number of calendar days. ``observed`` tells whether the
    currency has a close on that very day.
    """
    watch = currencies or WATCHLIST
    day_rows = days.select("day").distinct().select(
        F.explode(F.array(*[F.lit(c) for c in watch])).alias("currency"), "day",
        F.lit(None).cast("double").alias("close"), F.lit(None).cast("date").alias("close_day"),
        F.lit(1).alias("_is_day"))
    close_rows = closes.where(F.col("currency").isin(watch)).select(
        "currency", "day", "close", F.col("day").alias("close_day"), F.lit(0).alias("_is_day"))
    w = (Window.partitionBy("currency").orderBy("day", "_is_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (day_rows.unionByName(close_rows)
              .withColumn("rate", F.last("close", ignorenulls=True).over(w))
              .withColumn("rate_day", F.last("close_day", ignorenulls=True).over(w)))
    return merged.where((F.col("_is_day") == 1) & F.col("rate").isNotNull()).select(
        "day", "currency", "rate", (F.col("rate_day") == F.col("day")).alias("observed"))


def sales_in_currency(totals: DataFrame, calendar: DataFrame, closes: DataFrame,
                      currencies: list[str] | None = None) -> DataFrame:
    """Monthly order revenue restated in each monitored currency at the rate in force on the order date."""
    # Orders of one day share its rates, so they are added up before each currency gets a copy.
    days = totals.groupBy("orderDateId").agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    orders = days.join(_calendar(calendar, F.col("fullDate").alias("orderDate"), "year", "month"), "orderDateId")
    rates = rates_in_force(calendar.select(F.col("fullDate").alias("day")), closes, currencies)
    # One row per (calendar day, currency): adaptive execution broadcasts it from its measured size.
    converted = orders.join(rates.withColumnRenamed("day", "orderDate"), "orderDate")
    return converted.groupBy("year", "month", "currency").agg(
        F.sum("n").alias("n_orders"), F.sum("revenue").alias("revenue_usd"),
        F.sum(F.col("revenue") * F.col("rate")).alias("revenue"))


def daily_rates_in_force(calendar: DataFrame, closes: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """For every calendar day and monitored currency, the latest close on or before that day.

    Days before a currency's first close have no rate and are left out.
    """
    return rates_in_force(calendar.select(F.col("fullDate").alias("day")), closes, currencies)
