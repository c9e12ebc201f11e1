"""Monthly revenue forecasts from a trend and the season, one model per product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import line_revenue

HORIZON = 12


def monthly_revenue(lines: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """``productLine, t, month, revenue`` for each product line with sales and each month of the calendar.

    ``t`` counts months, the calendar's last one being 0; a month without sales has revenue 0.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    months = sorted(r[0] for r in calendar.select(number).distinct().collect())  # as many as the calendar has months
    days = calendar.select(F.col("dateId").alias("orderDateId"), number.alias("number"))
    sold = (lines.withColumn("revenue", line_revenue()).join(products.select("productCode", "productLine"), "productCode")
            .join(days, "orderDateId").groupBy("productLine", "number").agg(F.sum("revenue").alias("revenue")))
    every = sold.select("productLine").distinct().select("productLine", F.explode(F.lit(months).cast("array<int>")).alias("number"))
    return every.join(sold, ["productLine", "number"], "left").select(
        "productLine", "number", (F.col("number") - F.lit(months[-1] if months else 0)).alias("t"), (F.col("number") % 12).alias("season"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _fitted(history: DataFrame) -> DataFrame:
    """Least squares of revenue on ``t`` and a constant per season: ``productLine, season, t0, level, slope``.

    With a constant for each season the slope follows from the deviations from the
    seasons' means, so no system of equations is left to solve. It is null where no
    season has two months.
    """
    seasons = history.groupBy("productLine", "season").agg(
        F.avg("t").alias("t0"), F.avg("revenue").alias("level"),
        (F.covar_pop("t", "revenue") * F.count("*")).alias("both"), (F.var_pop("t") * F.count("*")).alias("own"))
    line = Window.partitionBy("productLine")  # at most twelve rows each
    own = F.sum("own").over(line)
    return seasons.select("productLine", "season", "t0", "level", F.when(own > 0, F.sum("both").over(line) / own).alias("slope"))


def _with_prediction(months: DataFrame, history: DataFrame) -> DataFrame:
    """``months`` (``productLine, season, t``) with what a model of ``history`` predicts, null where it can't."""
    return months.join(_fitted(history), ["productLine", "season"], "left").withColumn(
        "predicted", F.col("level") + F.col("slope") * (F.col("t") - F.col("t0")))


def forecast(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The next ``horizon`` months of each product line in ``history`` (:func:`monthly_revenue`), with the error of a backtest.

    ``rmse`` compares the last ``horizon`` months with a model fitted without them. Both
    numbers are null where the data don't determine the predictions. The history is
    read several times, so it should be stored.
    """
    tested = _with_prediction(history.where(F.col("t") > -horizon), history.where(F.col("t") <= -horizon))
    errors = tested.groupBy("productLine").agg(F.when(
        F.count("predicted") == F.count("*"), F.sqrt(F.avg(F.pow(F.col("revenue") - F.col("predicted"), 2)))).alias("rmse"))
    ahead = history.where("t = 0").select("productLine", F.col("number").alias("last"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("t"))
    ahead = ahead.withColumn("number", F.col("last") + F.col("t")).withColumn("season", F.col("number") % 12)
    return _with_prediction(ahead, history).join(errors, "productLine").select(
        "productLine", F.floor(F.col("number") / 12).cast("int").alias("year"), (F.col("season") + 1).cast("int").alias("month"),
        F.col("predicted").alias("forecast"), "rmse")
