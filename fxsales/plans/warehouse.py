"""Publishing datasets as catalog tables and running users' SQL over them.

Tables go to the session catalog (a Hive metastore when the session has one,
otherwise Spark's in-memory catalog) as external Parquet tables over folders in
shared storage, so any SQL user of the same catalog can query them by name.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from fxsales.operators.order_lines import ORDER_LINE_COLUMNS, current_lines
from fxsales.operators.profile import column_profiles
from fxsales.sources import storage, tables

# Rows a reporting front end receives at most from one query.
REPORT_ROW_LIMIT = 5000
CURRENT_LINES_TABLE = "order_lines_current"


def publish(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish ``df`` as the catalog table ``name``; publishing again replaces its content.

    The rows are written to one of two folders under ``root`` (by default
    ``<shared folder>/published/<name>``), the one not in use, and the table is
    pointed at it. So readers switch from the old content to the new in one catalog
    update and never see a half-written table, and one older version is kept. A
    managed table of that name, created elsewhere, is overwritten in place instead.
    """
    spark = df.sparkSession
    known = {}
    if spark.catalog.tableExists(name):
        known = dict(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").select("col_name", "data_type").collect())
    if known.get("Type", "").strip().upper() == "MANAGED":
        df.write.insertInto(name, overwrite=True)
        return spark.table(name)
    root = root or f"{storage.shared_root(spark)}/published/{name}"
    path = f"{root}/{'second' if known.get('Location', '').endswith('/first') else 'first'}"
    df.write.mode("overwrite").parquet(path)
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


_LEADING_COMMENTS = re.compile(r"(?:\s|--[^\n]*(?:\n|\Z)|/\*.*?\*/)*", re.DOTALL)
_LOOKS_UP = re.compile(r"(?:SHOW|DESCRIBE|DESC|EXPLAIN)\b", re.IGNORECASE)
_CALLS_JAVA = re.compile(r'"class":"[\w.$]*Reflect\w*"')


class RefusedStatement(ValueError):
    """A statement that could do more than read."""


def run_sql(spark: SparkSession, sql: str, row_limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Run a user's statement over published tables and return at most ``row_limit`` rows.

    Queries, ``SHOW``, ``DESCRIBE`` and ``EXPLAIN`` are accepted. Any other text is placed
    where Spark's grammar takes a query only, so a statement that would create, change or
    remove anything doesn't parse and has no effect. Functions that call Java methods by
    name could change anything, so they are refused too, however they are spelled.
    """
    text = sql[_LEADING_COMMENTS.match(sql).end():].rstrip().rstrip(";")
    try:
        found = spark.sql(text if _LOOKS_UP.match(text) else f"SELECT * FROM (\n{text}\n)")
    except ParseException as failure:
        raise RefusedStatement(f"only statements that read are allowed: {failure}") from failure
    if _CALLS_JAVA.search(found._jdf.queryExecution().analyzed().toJSON()):
        raise RefusedStatement("calls of Java methods are not allowed")
    return found.limit(row_limit)


def answer_statements(spark: SparkSession, statements: list[str], row_limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Run users' statements in turn: per statement whether it was accepted and how many rows it returned.

    A statement that only reads but fails, for example for an unknown table, is accepted
    and returns no number; the next one still runs.
    """
    answers = []
    for number, sql in enumerate(statements, 1):
        try:
            answers.append((number, True, run_sql(spark, sql, row_limit).count()))
        except RefusedStatement:
            answers.append((number, False, None))
        except PySparkException:
            answers.append((number, True, None))
    return spark.createDataFrame(answers, "statement_no int, accepted boolean, n_rows bigint")


def warehouse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current order lines as ``order_lines_current`` and read the table back by name."""
    current = current_lines(tables.order_lines(spark, folder)).select(*ORDER_LINE_COLUMNS)
    return publish(current, CURRENT_LINES_TABLE)


# A typical front-end report: order revenue, largest first.
ORDER_REVENUE_REPORT = f"""
SELECT orderNumber, min(customerNumber) AS customerNumber, count(*) AS n_lines,
       coalesce(sum(CASE WHEN NOT isnan(priceEach) THEN quantityOrdered * priceEach END), 0D) AS revenue
FROM {CURRENT_LINES_TABLE}
GROUP BY orderNumber
ORDER BY revenue DESC, orderNumber
"""


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current lines, then run the order-revenue report through the capped SQL path."""
    warehouse_table(spark, folder)
    return run_sql(spark, ORDER_REVENUE_REPORT)


PROFILED_TABLES = [tables.ORDER_LINES, tables.RATE_PAYLOADS, tables.LANDING_LINES, tables.CUSTOMER_ACCOUNTS, tables.PRODUCTS,
                   tables.EMPLOYEES, tables.OFFICES, tables.CALENDAR_DAYS, tables.PAYMENTS]


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every table, with one scan per table."""
    return reduce(DataFrame.union, (column_profiles(tables.read_table(spark, folder, t), t) for t in PROFILED_TABLES))
