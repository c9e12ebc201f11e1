"""How monthly sales figures change as late and corrected order lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import utc_day
from fxsales.operators.order_lines import LINE_KEY, TIE_BREAK_COLUMNS, with_revenue


def _landed_month():
    """The UTC month of landing, counted from year 0."""
    day = utc_day("landed_at")
    return F.year(day) * 12 + F.month(day) - 1


def restatements(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per order month as known at the end of every month of landing, and how complete they were.

    ``lines`` are all landed versions. A version counts from the end of the month it
    landed in until that of the month which brings a newer one. So one sort of
    each line's versions gives the span of closings at which it is current. Lines are
    added up by span before these are unfolded, which takes few rows: the lines are
    neither repeated nor looked through again for each closing.
    """
    columns = ["orderDateId", "quantityOrdered", "priceEach"]
    known = lines.select(*LINE_KEY, "landed_at", "source_file", *columns, _landed_month().alias("since"))
    last = lines.agg(F.max("landed_at").alias("landed_at")).select(_landed_month().alias("last")).first()[0]
    order = ["landed_at", "source_file", *(c for c in TIE_BREAK_COLUMNS if c in columns)]
    w = Window.partitionBy(*LINE_KEY).orderBy(*(F.col(c).asc_nulls_first() for c in order))
    newer = F.lead("since").over(w)
    spans = known.withColumn("until", F.coalesce(newer - 1, F.lit(last))).where("until >= since")
    dated = with_revenue(spans).join(calendar.select(F.col("dateId").alias("orderDateId"), "year", "month"), "orderDateId")
    sums = dated.groupBy("year", "month", "since", "until").agg(
        F.count("*").alias("n_lines"), F.sum("quantityOrdered").alias("units"), F.sum("revenue").alias("revenue"))
    closings = sums.withColumn("closing", F.explode(F.sequence("since", "until"))).groupBy("closing", "year", "month").agg(
        F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    final = F.max(F.when(F.col("closing") == last, F.col("revenue"))).over(Window.partitionBy("year", "month"))
    return closings.select(
        F.floor(F.col("closing") / 12).cast("int").alias("closing_year"), (F.col("closing") % 12 + 1).cast("int").alias("closing_month"),
        "year", "month", "n_lines", "units", "revenue", F.when(final != 0, F.col("revenue") / final).alias("completeness"))
