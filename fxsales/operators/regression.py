"""Order-line regression: kept rows, status vocabulary, repeatable split, fit and scoring.

The model predicts ``total_sales = quantityOrdered * priceEach`` from
``quantityOrdered``, ``priceEach`` and the status index with ordinary least
squares. Because the label is a product of two features, the fit measures how
well a plane approximates that product; it is not a forecast.

The model is an MLlib pipeline: a ``StringIndexerModel`` (most frequent
status first, ties in code-point order; its labels come from one hash
aggregation), a ``VectorAssembler`` and a ``LinearRegression`` fitted with the
normal-equation solver, which needs one pass over the training rows and
solves a small system on the driver. The status vocabulary is fitted on all
kept rows before the split, so every test row has a known status.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsales.functions.columns import split_bucket, total_sales

FEATURES = ["quantityOrdered", "priceEach", "status_index"]
LABEL = "total_sales"
TRAIN_SHARE = 80
CONFIGURED_FEATURES = ["orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered"]
CONFIGURED_LABEL = "priceEach"


def kept_rows(lines: DataFrame) -> DataFrame:
    """Rows usable for training: status, quantity and a non-NaN price all present."""
    return lines.where(F.col("status").isNotNull() & F.col("quantityOrdered").isNotNull()
                       & F.col("priceEach").isNotNull() & ~F.isnan("priceEach"))


def with_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn(LABEL, total_sales())


def with_bucket(lines: DataFrame) -> DataFrame:
    bucket = split_bucket()
    return lines.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test")))


def random_split(lines: DataFrame, train_share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Spark's ``randomSplit``: disjoint and complete, but its result depends on the partitioning.

    Use :func:`with_bucket` when a split must be repeatable.
    """
    train, test = lines.randomSplit([train_share, 1 - train_share], seed)
    return train, test


def training_rows(bucketed: DataFrame) -> DataFrame:
    return bucketed.where(F.col("bucket") < TRAIN_SHARE)


def test_rows(bucketed: DataFrame) -> DataFrame:
    return bucketed.where(F.col("bucket") >= TRAIN_SHARE)


def status_vocabulary(kept: DataFrame) -> DataFrame:
    """Distinct statuses with their row counts and index (rank by count, then code point, from 0)."""
    counts = kept.groupBy("status").agg(F.count("*").alias("n"))
    # One row per distinct status: a vocabulary, not a data-sized table.
    w = Window.orderBy(F.col("n").desc(), F.col("status").asc())
    return counts.select("status", "n", (F.row_number().over(w) - 1).cast("double").alias("status_index"))


def fit_indexer(kept: DataFrame, handle_invalid: str = "error") -> StringIndexerModel:
    """The status ``StringIndexerModel``: labels by row count descending, ties in code-point order.

    The counts come from one hash aggregation; only the vocabulary (one label
    per distinct status) reaches the driver. The model is the one
    ``StringIndexer(stringOrderType="frequencyDesc")`` fits.
    """
    counts = kept.groupBy("status").agg(F.count("*").alias("n"))
    labels = [r.status for r in counts.orderBy(F.col("n").desc(), F.col("status").asc()).collect()]
    if None in labels and handle_invalid == "error":
        raise ValueError("status is null in a training row")
    return StringIndexerModel.from_labels([s for s in labels if s is not None], inputCol="status", outputCol="status_index",
                                          handleInvalid=handle_invalid)


def assembler(features: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=features or FEATURES, outputCol="features", handleInvalid="error")


def fit_regression(train: DataFrame, label: str = LABEL) -> LinearRegressionModel:
    if train.limit(1).count() == 0:
        raise ValueError("no training rows remain")
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                            fitIntercept=True, regParam=0.0, solver="normal").fit(train)


@dataclass
class FittedModel:
    pipeline: PipelineModel

    @property
    def indexer(self) -> StringIndexerModel:
        return self.pipeline.stages[0]

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def feature_names(self) -> list[str]:
        return list(self.pipeline.stages[1].getInputCols())

    def terms(self) -> list[tuple[str, float]]:
        coefs = self.regression.coefficients.toArray().tolist()
        return list(zip(self.feature_names, coefs)) + [("intercept", float(self.regression.intercept))]

    def vocabulary(self) -> list[str]:
        return list(self.indexer.labels)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


def fit_sales_model(kept: DataFrame) -> FittedModel:
    """Fit indexer (all kept rows), assembler and regression (training rows) as one pipeline."""
    indexer = fit_indexer(kept)
    asm = assembler()
    if LABEL not in kept.columns:
        kept = with_total(kept)
    if "bucket" not in kept.columns:
        kept = with_bucket(kept)
    train = training_rows(kept)
    reg = fit_regression(asm.transform(indexer.transform(train)))
    return FittedModel(PipelineModel(stages=[indexer, asm, reg]))


def rmse_row(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: number of scored rows and root mean squared error (null without rows)."""
    return scored.agg(F.count("*").alias("test_rows"),
                      F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"))


def features_as_array(assembled: DataFrame) -> DataFrame:
    return assembled.withColumn("features", vector_to_array("features"))


def save_model(model: FittedModel, path: str) -> None:
    """Save indexer, feature order and regression together, replacing an earlier model."""
    model.pipeline.write().overwrite().save(path)


def load_model(path: str) -> FittedModel:
    return FittedModel(PipelineModel.load(path))


def score(model: FittedModel, lines: DataFrame) -> DataFrame:
    """Predict total sales for every line the saved model can score, without refitting.

    Lines with a missing input or a status outside the saved vocabulary are
    left out.
    """
    indexer = model.indexer.copy().setHandleInvalid("skip")
    stages = [indexer] + model.pipeline.stages[1:]
    return PipelineModel(stages=stages).transform(with_total(kept_rows(lines)))


def ols_two_features(sums: DataFrame, x1: str, x2: str, y: str) -> DataFrame:
    """Closed-form least squares with intercept from per-group covariances.

    Expects columns ``v1, v2, c12, c1y, c2y, m1, m2, my`` (population
    variances, covariances and means). A feature constant within the group
    gets coefficient 0.
    """
    v1, v2, c12, c1y, c2y = (F.col(c) for c in ("v1", "v2", "c12", "c1y", "c2y"))
    det = v1 * v2 - c12 * c12
    eps = F.lit(1e-12)
    both = det > eps * (v1 * v2 + eps)
    b1 = (F.when(both, (c1y * v2 - c2y * c12) / det)
          .when(v1 > 0, c1y / v1).otherwise(F.lit(0.0)))
    b2 = (F.when(both, (c2y * v1 - c1y * c12) / det)
          .when((v1 <= 0) & (v2 > 0), c2y / v2).otherwise(F.lit(0.0)))
    out = sums.withColumn(f"coef_{x1}", b1).withColumn(f"coef_{x2}", b2)
    return out.withColumn("intercept", F.col("my") - F.col(f"coef_{x1}") * F.col("m1")
                          - F.col(f"coef_{x2}") * F.col("m2"))
