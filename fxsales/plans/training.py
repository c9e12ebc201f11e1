"""The order-line regression job and its steps as reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.functions.columns import utc_day
from fxsales.operators import regression as reg
from fxsales.sources import storage, tables

log = logging.getLogger(__name__)

ID_COLUMNS = ["orderDateId", "requiredDateId", "shippedDateId", "productCode", "orderNumber", "orderLineNumber",
              "customerNumber", "employeeNumber", "officeCode"]


@dataclass
class TrainingResult:
    model: reg.FittedModel
    model_path: str
    metrics: dict
    input_schema: list[tuple[str, str]]


def train_sales_model(lines: DataFrame, model_path: str) -> TrainingResult:
    """Fit, evaluate and save the order-line regression.

    The kept rows are persisted once because the vocabulary, the fit and the
    evaluation each read them. Raises when no training rows remain.
    """
    schema = [(f.name, f.dataType.simpleString()) for f in lines.schema.fields]
    log.info("input schema: %s", schema)
    kept = (reg.with_bucket(reg.with_total(reg.kept_rows(lines)))
            .select("status", "quantityOrdered", "priceEach", "total_sales", "bucket")
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        model = reg.fit_sales_model(kept)
        reg.save_model(model, model_path)
        scored = model.transform(reg.test_rows(kept))
        row = reg.rmse_row(scored).first()
        coefs = dict(model.terms())
        metrics = {"train_rows": int(model.regression.summary.numInstances), "test_rows": int(row["test_rows"]),
                   "coef_quantity": coefs["quantityOrdered"], "coef_price": coefs["priceEach"],
                   "coef_status": coefs["status_index"], "intercept": coefs["intercept"], "rmse": row["rmse"]}
    finally:
        kept.unpersist()
    return TrainingResult(model, model_path, metrics, schema)


METRICS_SCHEMA = ("train_rows bigint, test_rows bigint, coef_quantity double, coef_price double, "
                  "coef_status double, intercept double, rmse double")


def sales_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job; one row of counts, coefficients, intercept and held-out RMSE."""
    path = f"{storage.new_run_folder(spark, 'sales-model')}/model"
    result = train_sales_model(tables.order_lines(spark, folder), path)
    m = result.metrics
    return spark.createDataFrame([tuple(m[k] for k in ("train_rows", "test_rows", "coef_quantity", "coef_price",
                                                      "coef_status", "intercept", "rmse"))], METRICS_SCHEMA)


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return reg.with_total(reg.kept_rows(tables.order_lines(spark, folder)))


def _indexed(spark: SparkSession, folder: str) -> DataFrame:
    kept = _kept(spark, folder)
    return reg.fit_indexer(kept).transform(kept)


def _terms_frame(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(t, float(v) if v is not None else None) for t, v in terms],
                                 "term string, estimate double")


def sales_total(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_lines(spark, folder)
    return reg.with_total(lines).select("orderNumber", "orderLineNumber", "landed_at", "quantityOrdered",
                                        "priceEach", "total_sales")


def sales_drop_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_lines(spark, folder).drop(*ID_COLUMNS)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return reg.with_bucket(tables.order_lines(spark, folder)).select(
        "orderNumber", "orderLineNumber", "landed_at", "bucket", "side")


def status_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return reg.status_vocabulary(reg.kept_rows(tables.order_lines(spark, folder)))


def status_index(spark: SparkSession, folder: str) -> DataFrame:
    return _indexed(spark, folder).select("orderNumber", "orderLineNumber", "landed_at", "status", "status_index")


def features_assemble(spark: SparkSession, folder: str) -> DataFrame:
    assembled = reg.assembler().transform(_indexed(spark, folder))
    return reg.features_as_array(assembled).select("orderNumber", "orderLineNumber", "landed_at", "features",
                                                   "total_sales")


def features_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    kept = _kept(spark, folder)
    rows = kept.orderBy("orderNumber", "orderLineNumber", "landed_at").limit(n)
    return reg.fit_indexer(kept).transform(rows).select(
        "orderNumber", "orderLineNumber", "quantityOrdered", "priceEach", "status_index", "total_sales")


def _fitted(spark: SparkSession, folder: str) -> tuple[reg.FittedModel, DataFrame]:
    kept = reg.with_bucket(_kept(spark, folder)).select("orderNumber", "orderLineNumber", "landed_at", "status",
                                                        "quantityOrdered", "priceEach", reg.LABEL, "bucket")
    # Read by the vocabulary, the fit and the scoring: stored once.
    kept = storage.materialize(kept, storage.new_run_folder(spark, "linreg"), "kept")
    return reg.fit_sales_model(kept), kept


def linreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _fitted(spark, folder)
    return _terms_frame(spark, model.terms())


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    model, kept = _fitted(spark, folder)
    return model.transform(reg.test_rows(kept))


def linreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder).select("orderNumber", "orderLineNumber", "landed_at", "total_sales",
                                              "prediction")


def linreg_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return reg.rmse_row(_predictions(spark, folder))


def linreg_residual_top(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    scored = _predictions(spark, folder).withColumn("residual", F.col("total_sales") - F.col("prediction"))
    top = scored.orderBy(F.abs("residual").desc(), "orderNumber", "orderLineNumber", "landed_at").limit(n)
    return top.select("orderNumber", "orderLineNumber", "landed_at", "quantityOrdered", "priceEach", "status",
                      "total_sales", "prediction", "residual")


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save twice to one path (the second replacing the first), load, and list terms and vocabulary."""
    model, _ = _fitted(spark, folder)
    path = f"{storage.new_run_folder(spark, 'model-save')}/model"
    reg.save_model(model, path)
    reg.save_model(model, path)
    loaded = reg.load_model(path)
    rows = loaded.terms() + [(f"status:{s}", float(i)) for i, s in enumerate(loaded.vocabulary())]
    return _terms_frame(spark, rows)


def sales_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save as the job does, then load the saved model and score every eligible line."""
    run = storage.new_run_folder(spark, "sales-scoring")
    lines = tables.order_lines(spark, folder)
    train_sales_model(lines, f"{run}/model")
    model = reg.load_model(f"{run}/model")
    scored = reg.score(model, lines).select("orderNumber", "orderLineNumber", "landed_at", "total_sales",
                                            "prediction")
    scored.write.mode("overwrite").parquet(f"{run}/scored")
    return spark.read.parquet(f"{run}/scored")


def linreg_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Separate two-feature regressions per product line, from per-line covariances."""
    kept = reg.with_bucket(_kept(spark, folder)).join(
        tables.products(spark, folder).select("productCode", "productLine"), "productCode")
    q, p, y = F.col("quantityOrdered").cast("double"), F.col("priceEach"), F.col("total_sales")
    train = kept.where(F.col("bucket") < reg.TRAIN_SHARE)
    sums = train.groupBy("productLine").agg(
        F.count("*").alias("train_rows"), F.var_pop(q).alias("v1"), F.var_pop(p).alias("v2"),
        F.covar_pop(q, p).alias("c12"), F.covar_pop(q, y).alias("c1y"), F.covar_pop(p, y).alias("c2y"),
        F.avg(q).alias("m1"), F.avg(p).alias("m2"), F.avg(y).alias("my"))
    fits = reg.ols_two_features(sums, "quantity", "price", "total_sales").select(
        "productLine", "train_rows", "coef_quantity", "coef_price", "intercept")
    # One row per product line, used twice below: stored once.
    fits = storage.materialize(fits, storage.new_run_folder(spark, "linreg-by-line"), "fits")
    test = kept.where(F.col("bucket") >= reg.TRAIN_SHARE).join(fits, "productLine")
    pred = F.col("intercept") + F.col("coef_quantity") * q + F.col("coef_price") * p
    errors = test.groupBy("productLine").agg(F.count("*").alias("test_rows"),
                                             F.sqrt(F.avg(F.pow(y - pred, 2))).alias("rmse"))
    out = fits.join(errors, "productLine", "left")
    return out.select("productLine", "train_rows", F.coalesce(F.col("test_rows"), F.lit(0)).alias("test_rows"),
                      "coef_quantity", "coef_price", "intercept", "rmse")


def linreg_configured(spark: SparkSession, folder: str, features: list[str] | None = None,
                      label: str = reg.CONFIGURED_LABEL) -> DataFrame:
    """Least squares of ``label`` on caller-chosen features (the label itself is never a feature)."""
    features = [f for f in (features or reg.CONFIGURED_FEATURES) if f != label]
    lines = tables.order_lines(spark, folder)
    usable = lines
    for c in features + [label]:
        usable = usable.where(F.col(c).isNotNull())
    usable = reg.with_bucket(usable.where(~F.isnan(label)))
    asm = reg.assembler(features)
    train = asm.transform(reg.training_rows(usable))
    fitted = reg.fit_regression(train, label)
    scored = fitted.transform(asm.transform(reg.test_rows(usable)))
    row = reg.rmse_row(scored, label).first()
    terms = list(zip(features, fitted.coefficients.toArray().tolist())) + [
        ("intercept", float(fitted.intercept)), ("train_rows", float(fitted.summary.numInstances)),
        ("test_rows", float(row["test_rows"])), ("rmse", row["rmse"])]
    return _terms_frame(spark, terms)


def sales_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the saved model per month of landing, to see when retraining is due.

    Trains and saves the model as the job does, loads it, scores the held-out
    lines and reports, per landing month (UTC), the number of lines, the mean
    residual (bias) and the root mean squared error.
    """
    run = storage.new_run_folder(spark, "sales-drift")
    lines = tables.order_lines(spark, folder)
    train_sales_model(lines, f"{run}/model")
    model = reg.load_model(f"{run}/model")
    scored = reg.score(model, reg.with_bucket(lines).where(F.col("bucket") >= reg.TRAIN_SHARE))
    residual = F.col("total_sales") - F.col("prediction")
    return scored.groupBy(F.trunc(utc_day("landed_at"), "month").alias("landed_month")).agg(
        F.count("*").alias("n_lines"), F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"))
