"""Customer analytics: RFM scores, cohorts, running revenue, duplicates, credit exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import status_norm
from fxsales.functions.text import name_key
from fxsales.operators.order_lines import with_revenue
from fxsales.operators.ranking import global_row_number, running_sum_by_key
from fxsales.operators.sales_reports import _calendar

# Day after the last day of the calendar (date id 1826 is 2025-12-31).
RFM_REFERENCE_DAY = 1827


def _quintile(rank: str, n: str) -> F.Column:
    return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.col(n)) + 1).cast("int")


def rfm(totals: DataFrame, reference_day: int = RFM_REFERENCE_DAY) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1..5 (5 best).

    Each score needs the customer's position in a global order; positions are
    computed with range partitioning rather than a single-task window.
    """
    per = totals.groupBy("customerNumber").agg(
        (F.lit(reference_day) - F.max("orderDateId")).cast("int").alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("revenue").alias("monetary"))
    c = F.col("customerNumber").asc()
    per = global_row_number(per, [F.col("recency_days").desc(), c], "_r_rank", total_name="_n")
    per = global_row_number(per, [F.col("frequency").asc(), c], "_f_rank")
    per = global_row_number(per, [F.col("monetary").asc(), c], "_m_rank")
    return per.select("customerNumber", "recency_days", "frequency", "monetary",
                      _quintile("_r_rank", "_n").alias("r_score"), _quintile("_f_rank", "_n").alias("f_score"),
                      _quintile("_m_rank", "_n").alias("m_score"))


def running_revenue(totals: DataFrame) -> DataFrame:
    """Cumulative revenue of each customer, order by order (orderDateId, orderNumber)."""
    out = running_sum_by_key(totals.select("customerNumber", "orderNumber", "orderDateId", "revenue"),
                             "customerNumber", ["orderDateId", "orderNumber"], "revenue",
                             "running_revenue", "order_seq")
    return out.select("customerNumber", "orderNumber", "orderDateId", "revenue", "order_seq", "running_revenue")


def cohorts(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since it.

    The per-customer window runs over distinct (customer, month) rows, so a
    customer contributes at most one row per calendar month however many
    lines it has. Every customer is active in its own cohort month, so the
    cohort size is the count at offset 0.
    """
    months = (current.select("customerNumber", "orderDateId")
              .join(_calendar(calendar, "year", "month"), "orderDateId")
              .select("customerNumber", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct())
    months = months.withColumn("cohort", F.min("m").over(Window.partitionBy("customerNumber")))
    active = months.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count("*").alias("active_customers"))
    # One row per (cohort, offset): a small table.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    out = active.withColumn("cohort_size", size)
    return out.select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                      (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                      F.col("month_offset").cast("int").alias("month_offset"), "active_customers", "cohort_size",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def name_duplicates(customers: DataFrame) -> DataFrame:
    """Names shared by two or more accounts once case and spacing are normalised."""
    keyed = customers.select(name_key(F.col("customerName")).alias("name_key"), "customerNumber")
    groups = keyed.groupBy("name_key").agg(F.count_distinct("customerNumber").alias("n_accounts"),
                                           F.array_sort(F.collect_set("customerNumber")).alias("customer_numbers"))
    return groups.where(F.col("n_accounts") >= 2)


def credit_exposure(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Value of open (in process, on hold) lines per customer against its credit limit."""
    open_lines = with_revenue(current).where(status_norm().isin("in process", "on hold"))
    per = open_lines.groupBy("customerNumber").agg(F.sum("revenue").alias("open_value"))
    per = per.where(F.col("open_value") > 0)
    out = customers.select("customerNumber", "creditLimit").join(per, "customerNumber")
    limit = F.col("creditLimit")
    utilization = F.when(limit.isNotNull() & (limit != 0), F.col("open_value") / limit)
    return out.select("customerNumber", "creditLimit", "open_value", utilization.alias("utilization"),
                      (F.col("open_value") > limit).alias("over_limit"))
