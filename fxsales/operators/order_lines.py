"""Order lines as landed: current state, exact repeats, validation and order totals.

Landed files may repeat a line exactly, or deliver a newer version of it in a
later file. The *current* version of a line (orderNumber, orderLineNumber) is
the one with the latest ``landed_at``, ties to the greatest ``source_file``, then to
the greatest ``line_no`` where lines have one. Choosing a maximum makes merging order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import KNOWN_STATUSES, line_revenue

ORDER_LINE_COLUMNS = ["orderNumber", "orderLineNumber", "productCode", "customerNumber", "employeeNumber",
                      "officeCode", "orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered",
                      "priceEach", "status", "source_file", "landed_at"]
LINE_KEY = ["orderNumber", "orderLineNumber"]
# Versions tied on landed_at and source_file are ordered by the other columns, so that
# the choice is the same in every run and for every split into batches.
TIE_BREAK_COLUMNS = ["productCode", "customerNumber", "employeeNumber", "officeCode", "orderDateId",
                     "requiredDateId", "shippedDateId", "quantityOrdered", "priceEach", "status"]


def current_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per line key: the version with the latest landed_at, then source_file.

    ``columns`` names what is needed besides the key; nothing else is read then.
    Versions still tied are ordered by these columns (by default all, descending,
    nulls last), so the choice never depends on row order or partitioning.

    Planned as a top-1 per key: Spark keeps only the best row per key in each
    input partition before the shuffle (a partial window group limit), so
    repeated and hot keys are reduced on the map side.
    """
    if columns is not None:
        lines = lines.select(*LINE_KEY, "landed_at", "source_file", *columns)
    newest = ["landed_at", "source_file", *(c for c in ["line_no"] if c in lines.columns)]
    ties = [c for c in TIE_BREAK_COLUMNS if columns is None or c in columns]
    order = [F.col(c).desc_nulls_last() for c in newest + ties]
    w = Window.partitionBy(*LINE_KEY).orderBy(*order)
    return lines.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def merge_current(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of landed lines into the stored current lines; a missing ``line_no`` is null.

    Rows are dealt out by ranges of orders, which also serves to pick the current versions.
    So they move once, and successive orders stay together for the table that stores them.
    """
    rows = batch if "line_no" in batch.columns else batch.withColumn("line_no", F.lit(None).cast("int"))
    rows = rows.select(*ORDER_LINE_COLUMNS, "line_no")
    if stored is not None:
        rows = stored.unionByName(rows)
    return current_lines(rows.repartitionByRange("orderNumber"))


def exact_repeats(lines: DataFrame) -> DataFrame:
    """One row per distinct row (nulls and NaNs compare equal) with its number of copies."""
    return lines.groupBy(*ORDER_LINE_COLUMNS).agg(F.count("*").alias("n_copies"))


def with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue())


def order_totals(current: DataFrame) -> DataFrame:
    """One row per order: first customer and order day, line count, units and revenue."""
    return with_revenue(current).groupBy("orderNumber").agg(
        F.min("customerNumber").alias("customerNumber"),
        F.min("orderDateId").alias("orderDateId"),
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("quantityOrdered"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


VALIDATION_RULES = ["status_null", "status_unknown", "quantity_null", "quantity_nonpositive", "price_null",
                    "product_unknown", "customer_unknown", "date_outside", "shipped_before_order"]


def _flag_known(lines: DataFrame, keys: DataFrame, left: str, right: str, flag: str) -> DataFrame:
    """Add ``flag``: whether the line's ``left`` value appears among the ``right`` values of ``keys``."""
    known = keys.select(F.col(right).alias(left)).distinct().withColumn(flag, F.lit(True))
    return lines.join(known, left, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_reasons(lines: DataFrame, products: DataFrame, customers: DataFrame,
                 calendar: DataFrame) -> DataFrame:
    """Add ``reasons``: every validation rule the line breaks, in rule order."""
    flagged = _flag_known(lines, products, "productCode", "productCode", "_product_ok")
    flagged = _flag_known(flagged, customers, "customerNumber", "customerNumber", "_customer_ok")
    flagged = _flag_known(flagged, calendar, "orderDateId", "dateId", "_date_ok")
    status, qty, price = F.col("status"), F.col("quantityOrdered"), F.col("priceEach")
    checks = [
        status.isNull(),
        status.isNotNull() & ~status.isin(KNOWN_STATUSES),
        qty.isNull(),
        qty.isNotNull() & (qty <= 0),
        price.isNull() | F.isnan(price),
        ~F.col("_product_ok"),
        ~F.col("_customer_ok"),
        ~F.col("_date_ok"),
        F.coalesce(F.col("shippedDateId") < F.col("orderDateId"), F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, VALIDATION_RULES)]))
    return flagged.withColumn("reasons", reasons).drop("_product_ok", "_customer_ok", "_date_ok")


VERSIONED_COLUMNS = ["productCode", "customerNumber", "employeeNumber", "officeCode", "orderDateId", "requiredDateId",
                     "shippedDateId", "quantityOrdered", "priceEach", "status"]


def line_versions(lines: DataFrame) -> DataFrame:
    """Every distinct version of each order line, in landing order, with its validity interval.

    Exact repeats are collapsed first (a partial aggregate), so the per-key
    window holds one row per distinct delivery of the line. ``changed`` names
    the columns whose values differ from the previous version (null equals
    null, NaN equals NaN).
    """
    distinct = exact_repeats(lines).drop("n_copies")
    # exactly the reverse of the order in current_lines, so that the last version is the current one
    w = Window.partitionBy(*LINE_KEY).orderBy(
        *(F.col(c).asc_nulls_first() for c in ["landed_at", "source_file"] + TIE_BREAK_COLUMNS))
    prev = {c: F.lag(c).over(w) for c in VERSIONED_COLUMNS}
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]) & ~(F.isnan(F.col(c)) & F.isnan(prev[c])) if c == "priceEach"
               else ~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in VERSIONED_COLUMNS]))
    valid_to = F.lead("landed_at").over(w)
    out = distinct.select(*LINE_KEY, F.row_number().over(w).cast("int").alias("version_no"),
                          F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"), "source_file",
                          *VERSIONED_COLUMNS,
                          F.when(F.lag("landed_at").over(w).isNull(), F.array().cast("array<string>"))
                          .otherwise(changed).alias("changed"))
    # landed_at is never null, so only the last version has no valid_to.
    return out.withColumn("is_current", F.col("valid_to").isNull())
