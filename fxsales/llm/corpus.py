"""Reading corpus tables, and text rules that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.sources.storage import materialize, new_run_folder
from fxsales.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A to Z lower-cased.

    ``lower`` does just that to pure ASCII text and is much faster than
    ``translate``, which is left for texts with other characters.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def columns_but(df: DataFrame, *left_out: str) -> list[Column]:
    """The columns of ``df``, but for those named; names are compared as Spark does, whatever their case."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns if c.lower() not in left_out]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


class Workspace:
    """Tables that one run of a job writes to the cluster's shared storage and reads back."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self.count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        return materialize(df, self.folder, f"{self.count:03d}-{name}")

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps now.

        It does so when the driver collects its garbage, which can be long after
        the next step has filled the executors' disks.
        """
        self.spark.sparkContext._jvm.System.gc()
