"""Retraining the order-line model, and putting the new one into use only if it is better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.functions.columns import utc_day
from fxsales.operators import regression as reg
from fxsales.sources import storage, tables
from fxsales.sources.models import ModelInUse

NEW_DAYS = 90
OUTCOME = "model string, train_rows bigint, test_rows bigint, rmse double, chosen boolean"


def training_table(lines: DataFrame, folder: str, new_days: int = NEW_DAYS) -> DataFrame:
    """What models are fitted and tested on, stored: the kept rows, and whether each is ``new``.

    New rows landed on one of the ``new_days`` UTC days that end with the latest landing.
    """
    newest = lines.agg(F.max("landed_at").alias("landed_at")).select(utc_day("landed_at")).first()[0]
    kept = reg.with_bucket(reg.with_total(reg.kept_rows(lines)))
    new = F.datediff(F.lit(newest), utc_day("landed_at")) < new_days
    return storage.materialize(kept.select("status", "quantityOrdered", "priceEach", reg.LABEL, "bucket", new.alias("new")), folder, "kept")


def errors(models: list[reg.FittedModel], rows: DataFrame) -> tuple[int, list[float | None]]:
    """The number of ``rows`` that all models can score, and each model's root mean squared error on them, in one pass."""
    known = set.intersection(*(set(m.vocabulary()) for m in models))
    scored = rows.where(F.col("status").isin(list(known)))
    for k, model in enumerate(models):
        scored = model.transform(scored).drop("status_index", "features").withColumnRenamed("prediction", f"prediction_{k}")
    squares = [F.sqrt(F.avg(F.pow(F.col(reg.LABEL) - F.col(f"prediction_{k}"), 2))) for k in range(len(models))]
    n, *found = scored.agg(F.count("*"), *squares).first()
    return n, found


def retrain(kept: DataFrame, in_use: ModelInUse) -> list[tuple[str, int | None, float | None, bool]]:
    """Fit a model on all of ``kept`` and use it from now on if it predicts the new test rows better than the present one.

    Returns ``(model, test_rows, rmse, chosen)`` of the present model, if there is one, and of
    the retrained one. A present model that is as good stays, untouched. Raises
    when no training rows remain.
    """
    current, retrained = in_use.load(), reg.fit_sales_model(kept)
    models = [m for m in (current, retrained) if m]
    tested, found = errors(models, reg.test_rows(kept.where("new")))
    better = current is None or (tested > 0 and found[1] < found[0])
    if better:
        in_use.replace(retrained)
    names = ["current", "retrained"][-len(models):]
    return [(name, tested, rmse, (name == "retrained") == better) for name, rmse in zip(names, found)]


def sales_model_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Put the model of the older lines into use, then retrain on all lines and keep the better one."""
    run = storage.new_run_folder(spark, "retraining")
    kept = training_table(tables.order_lines(spark, folder), run)
    old, every = reg.training_rows(kept).agg(F.count_if(~F.col("new")), F.count("*")).first()
    in_use = ModelInUse(spark, f"{run}/model")
    if old:
        in_use.replace(reg.fit_sales_model(kept.where("NOT new")))
    rows = {"current": old, "retrained": every}
    return spark.createDataFrame([(name, rows[name], *outcome) for name, *outcome in retrain(kept, in_use)], OUTCOME)
