"""Order-line jobs and sales reports over ``order_lines`` and the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.operators import basket, churn, customers, forecast, fulfilment, hierarchy, order_lines as ol, price_lists, profit
from fxsales.operators import receivables as rc, recommendations, restatements, sales_reports as sr, sketches
from fxsales.operators import rate_history as rh
from fxsales.operators.order_lines import ORDER_LINE_COLUMNS
from fxsales.plans import rates as rate_plans
from fxsales.sources import storage, tables
from fxsales.sources.bucketed import BucketedTable


def current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current version of every order line, with the key and the named columns (default: all)."""
    return ol.current_lines(tables.order_lines(spark, folder), list(columns) or None)


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return ol.order_totals(current(spark, folder, "customerNumber", "orderDateId", "quantityOrdered", "priceEach"))


# ---------------------------------------------------------------- jobs that store tables

# Only buckets with rows take up space, and the more there are, the fewer blocks of orders share one.
ORDER_BUCKETS = 256
ORDERS_PER_BLOCK = 1_000_000


def stored_lines(spark: SparkSession, root: str, buckets: int = ORDER_BUCKETS) -> BucketedTable:
    """The table of current order lines at ``root``; ``buckets`` counts when it is made.

    A million successive orders, about a hundred megabytes, share a bucket: a night's deliveries
    are mostly new orders and corrections of recent ones, so they change few buckets.
    """
    return BucketedTable(spark, root, F.floor(F.col("orderNumber") / ORDERS_PER_BLOCK), buckets)


def merge_order_lines(spark: SparkSession, root: str, batch: DataFrame, buckets: int = ORDER_BUCKETS) -> DataFrame:
    """Merge a batch of landed lines into the stored current lines at ``root``; returns these."""
    table = stored_lines(spark, root, buckets)
    table.merge(batch, ol.merge_current, together=True)
    stored = table.read()
    return (batch.limit(0) if stored is None else stored).select(*ORDER_LINE_COLUMNS)


def order_lines_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed lines into a fresh table of current lines and read it back."""
    root = f"{storage.new_run_folder(spark, 'order-lines-current')}/current"
    return merge_order_lines(spark, root, tables.order_lines(spark, folder))


def validate_order_lines(lines: DataFrame, products: DataFrame, customers_df: DataFrame, calendar: DataFrame,
                         table_path: str) -> DataFrame:
    """Check every landed line once and write it to the clean or the quarantine part of one table.

    Passing lines go to ``<table>/outcome=clean``, failing ones, with every
    reason, to ``<table>/outcome=quarantine``; both are plain Parquet
    folders. Returns the whole table, with the column ``outcome``; it can be read
    even when all lines had one outcome, or there were none.
    """
    checked = ol.with_reasons(lines, products, customers_df, calendar)
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked = checked.withColumn("outcome", outcome)
    checked.write.mode("overwrite").partitionBy("outcome").parquet(table_path)
    return checked.sparkSession.read.schema(checked.schema).parquet(table_path)


def order_lines_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all landed lines and return the quarantined ones with their reasons."""
    run = storage.new_run_folder(spark, "order-lines-validate")
    checked = validate_order_lines(tables.order_lines(spark, folder), tables.products(spark, folder),
                                   tables.customer_accounts(spark, folder), tables.calendar_days(spark, folder),
                                   f"{run}/checked")
    return checked.where("outcome = 'quarantine'").select("orderNumber", "orderLineNumber", "source_file", "landed_at",
                                                          "reasons")


def sales_star_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide reporting table and read it back."""
    lines = current(spark, folder, "productCode", "customerNumber", "employeeNumber", "orderDateId", "quantityOrdered", "priceEach")
    wide = sr.star_flatten(lines, tables.products(spark, folder),
                           tables.customer_accounts(spark, folder), tables.employees(spark, folder),
                           tables.offices(spark, folder), tables.calendar_days(spark, folder))
    path = f"{storage.new_run_folder(spark, 'sales-star')}/order_lines_wide"
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def employee_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    work = storage.new_run_folder(spark, "hierarchy")
    lines = current(spark, folder, "employeeNumber", "quantityOrdered", "priceEach")
    return hierarchy.rollup(lines, tables.employees(spark, folder), work)


# ---------------------------------------------------------------- reports

def order_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ol.exact_repeats(tables.order_lines(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "orderDateId", "quantityOrdered", "priceEach")
    return sr.by_month(lines, tables.calendar_days(spark, folder))


def sales_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach")
    return sr.by_product_line(lines, tables.products(spark, folder),
                              tables.calendar_days(spark, folder))


def sales_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach")
    return sr.yoy_growth(sr.product_line_year(lines, tables.products(spark, folder),
                                              tables.calendar_days(spark, folder)))


def sales_by_office(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "customerNumber", "employeeNumber", "quantityOrdered", "priceEach")
    return sr.by_office(lines, tables.employees(spark, folder), tables.offices(spark, folder))


def sales_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sr.by_status(current(spark, folder, "quantityOrdered", "priceEach", "status"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "customerNumber", "quantityOrdered", "priceEach")
    return sr.top_customers(lines, tables.customer_accounts(spark, folder))


def top_products_per_line(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "quantityOrdered", "priceEach")
    return sr.top_products_per_line(lines, tables.products(spark, folder))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "customerNumber", "employeeNumber", "requiredDateId", "shippedDateId")
    return sr.late_shipments(lines)


def shipping_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "officeCode", "orderDateId", "requiredDateId", "shippedDateId")
    return sr.shipping_delay_stats(lines, tables.calendar_days(spark, folder))


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "orderDateId", "shippedDateId", "quantityOrdered", "priceEach", "status")
    return fulfilment.daily_backlog(lines, tables.calendar_days(spark, folder))


def product_stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "status")
    demand = storage.materialize(fulfilment.daily_demand(lines),
                                 storage.new_run_folder(spark, "stock-cover"), "demand")
    return fulfilment.stock_cover(demand, tables.products(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "customerNumber", "orderDateId", "quantityOrdered", "priceEach")
    return sr.cube(lines, tables.products(spark, folder), tables.customer_accounts(spark, folder),
                   tables.calendar_days(spark, folder))


def price_vs_msrp(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach")
    return sr.price_vs_msrp(lines, tables.products(spark, folder),
                            tables.calendar_days(spark, folder))


def sales_in_currency(spark: SparkSession, folder: str) -> DataFrame:
    closes = rh.daily_close(rate_plans._usd(spark, folder))
    return sr.sales_in_currency(_totals(spark, folder), tables.calendar_days(spark, folder), closes)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm(_totals(spark, folder))


def customer_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.running_revenue(_totals(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "customerNumber", "orderDateId")
    return customers.cohorts(lines, tables.calendar_days(spark, folder))


def customer_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return customers.name_duplicates(tables.customer_accounts(spark, folder))


def customer_credit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    lines = current(spark, folder, "customerNumber", "quantityOrdered", "priceEach", "status")
    return customers.credit_exposure(lines, tables.customer_accounts(spark, folder))


def product_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    lines = current(spark, folder, "productCode")
    return basket.product_pairs(lines, storage.new_run_folder(spark, "product-pairs"), min_orders)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_customers_monthly(tables.order_lines(spark, folder), tables.calendar_days(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.price_quantiles(tables.order_lines(spark, folder), tables.products(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.top_products(tables.order_lines(spark, folder))


def rates_in_force_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The USD close in force for every calendar day and watchlist currency (carried forward)."""
    closes = rh.daily_close(rate_plans._usd(spark, folder))
    return sr.daily_rates_in_force(tables.calendar_days(spark, folder), closes)


def order_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version of each order line with valid_from, valid_to and the columns that changed."""
    return ol.line_versions(tables.order_lines(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product line's revenue in the twelve months after the calendar's end."""
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach")
    history = forecast.monthly_revenue(lines, tables.products(spark, folder), tables.calendar_days(spark, folder))
    return forecast.forecast(storage.materialize(history, storage.new_run_folder(spark, "sales-forecast"), "history"))


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five catalogue products for each customer that it hasn't ordered yet."""
    catalogue = [r[0] for r in tables.products(spark, folder).select("productCode").limit(recommendations.LARGEST_CATALOGUE + 1).collect()]
    owned = current(spark, folder, "customerNumber", "productCode").select("customerNumber", "productCode").distinct()
    return recommendations.recommend(storage.materialize(owned, storage.new_run_folder(spark, "recommendations"), "owned"), catalogue)


def reconcile_payments(orders: DataFrame, payments: DataFrame, unmatched_path: str) -> DataFrame:
    """Report what is billed and paid, and store apart the payments that match no order or can't be converted."""
    rc.unmatched_payments(payments, orders).write.mode("overwrite").parquet(unmatched_path)
    newest = orders.agg(F.max("orderDateId")).first()[0]
    return rc.receivables(orders, payments, newest)


def _orders_and_payments(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame]:
    """What every order is billed, and all payments in USD, both stored."""
    orders = rc.billed_orders(current(spark, folder, "customerNumber", "orderDateId", "quantityOrdered", "priceEach", "status"))
    payments = rh.convert_payments(tables.read_table(spark, folder, tables.PAYMENTS), rate_plans._usd(spark, folder), "orderNumber")
    return storage.materialize(orders, run, "orders"), storage.materialize(payments, run, "payments")


def order_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all payments with the current orders."""
    run = storage.new_run_folder(spark, "receivables")
    return reconcile_payments(*_orders_and_payments(spark, folder, run), f"{run}/unmatched")


def suggest_orders(orders: DataFrame, payments: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Store under ``path`` suggestions for stray payments, and apart from them the payments without one; returns the former."""
    strays = rc.stray_payments(payments, orders)
    found = storage.materialize(rc.suggested_orders(strays, payments, orders, calendar), path, "suggestions")
    strays.join(found.select("payment_id").distinct(), "payment_id", "left_anti").write.mode("overwrite").parquet(f"{path}/unexplained")
    return found


def payment_order_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid orders that payments with an unknown order number were probably meant for."""
    run = storage.new_run_folder(spark, "payment-suggestions")
    return suggest_orders(*_orders_and_payments(spark, folder, run), tables.calendar_days(spark, folder), run)


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each product line's yearly change of gross profit by volume, price and product mix."""
    lines = current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach")
    return profit.profit_bridge(lines, tables.products(spark, folder), tables.calendar_days(spark, folder))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales as they were known at the end of each month."""
    return restatements.restatements(tables.order_lines(spark, folder), tables.calendar_days(spark, folder))


def product_price_lists(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Catalogue prices in the watchlist currencies, list by list."""
    lists = price_lists.list_rates(rate_plans._usd(spark, folder), threshold)
    return price_lists.price_lists(tables.products(spark, folder), lists)


def churn_risk(orders: DataFrame, path: str) -> DataFrame:
    """Each customer's probability to order nothing in the next 90 days, from stored ``orders``.

    Replaces what ``path`` holds: ``model`` has the fitted terms, and ``backtest`` how a model
    fitted 90 days earlier foretold the latest 90 days, as the customers it knew, those
    lost, the number it expected, and its mean squared error.
    """
    spark, last_day = orders.sparkSession, orders.agg(F.max("orderDateId")).first()[0] or 0
    before = churn.measures(orders, last_day - churn.HORIZON)
    terms = churn.fit(before)
    rows = [(name, terms and terms[name]) for name in ("intercept", *churn.FEATURES)]
    spark.createDataFrame(rows, "term string, estimate double").coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    earlier = churn.fit(churn.measures(orders, last_day - 2 * churn.HORIZON))
    lost, foretold = F.col("lost").cast("double"), F.col("lost_probability")
    churn.with_probability(before, earlier).agg(
        F.count("*").alias("n_customers"), F.count_if("lost").alias("n_lost"), F.sum(foretold).alias("n_expected"),
        F.avg((lost - foretold) ** 2).alias("mean_squared_error")).write.mode("overwrite").parquet(f"{path}/backtest")
    return churn.with_probability(churn.measures(orders, last_day), terms).drop("lost")


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    run = storage.new_run_folder(spark, "churn-risk")
    orders = ol.order_totals(current(spark, folder, "customerNumber", "orderDateId", "quantityOrdered", "priceEach"))
    return churn_risk(storage.materialize(orders.select("customerNumber", "orderDateId"), run, "orders"), run)
