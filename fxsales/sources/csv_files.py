"""Reading landed order-line CSV files directly with Spark's CSV reader.

``read_sales_csv`` reads files with a header row and, by default, the
declared column types (inference needs an extra full scan and reads a code
such as ``007`` back as the number 7). ``schema_rows`` reports a DataFrame's
schema as rows, which is how the training job reports its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fxsales.operators.csv_lines import CSV_COLUMNS, CSV_TYPES

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}
SALES_CSV_SCHEMA = T.StructType([T.StructField(c, _TYPES[CSV_TYPES[c]], True) for c in CSV_COLUMNS])


def read_sales_csv(spark: SparkSession, path: str, infer_schema: bool = False,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read header-based CSV files; declared types unless ``infer_schema`` is set."""
    reader = spark.read.option("header", True).option("mode", mode).option("nanValue", "NaN")
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(SALES_CSV_SCHEMA)
    return reader.csv(path)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: position (from 1), name, type and nullable."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")
