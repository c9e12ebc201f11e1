"""The model in use: a saved model that is replaced as a whole or not at all.

    <root>/model-0, model-1     the model in use and the one before it
    <root>/state-0, state-1     one row each with a number; the higher one's model is in use

A new model goes to the place not in use and counts once its number is written. So a
run that fails leaves the model in use as it was.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fxsales.operators import regression as reg
from fxsales.sources import storage


class ModelInUse:
    """The saved order-line model at ``root``. One run at a time may replace it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def number(self) -> int:
        """How many models have been in use so far."""
        states = [f"{self.root}/state-{place}" for place in (0, 1)]
        return max([0] + [self.spark.read.parquet(s).first()[0] for s in states if storage.path_exists(self.spark, f"{s}/_SUCCESS")])

    def load(self) -> reg.FittedModel | None:
        number = self.number()
        return reg.load_model(f"{self.root}/model-{number % 2}") if number else None

    def replace(self, model: reg.FittedModel) -> None:
        number = self.number() + 1
        reg.save_model(model, f"{self.root}/model-{number % 2}")
        self.spark.range(number, number + 1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state-{number % 2}")
