"""Reading the project's Parquet tables from a folder.

Every table lives at ``<folder>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan; callers select only what they need. The fact tables (payloads,
order lines, landed lines) pass through :func:`spread`, so that a small table
stored as one file is not processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATE_PAYLOADS = "rate_payloads"
ORDER_LINES = "order_lines"
LANDING_LINES = "landing_lines"
CUSTOMER_ACCOUNTS = "customer_accounts"
PRODUCTS = "products"
EMPLOYEES = "employees"
OFFICES = "offices"
CALENDAR_DAYS = "calendar_days"
PAYMENTS = "payments"

FEW_SPLITS = 32


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def rate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, RATE_PAYLOADS))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, ORDER_LINES))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, LANDING_LINES))


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_ACCOUNTS)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EMPLOYEES)


def offices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFICES)


def calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CALENDAR_DAYS)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A small input stored as one file (or one Parquet row group) is read by a
    single task, which would then do all of the following per-row work alone.
    Such an input is dealt out over the cores, but only if it has fewer than
    :data:`FEW_SPLITS` partitions; so what is shuffled is at most a few gigabytes,
    and a large table is read as it is, however many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df
