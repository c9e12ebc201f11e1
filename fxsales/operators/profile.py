"""Profiles of all columns of a table from one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MEASURES = [("n_null", "bigint"), ("n_nan", "bigint"), ("n_distinct", "bigint"), ("max_length", "int"),
             ("min_number", "double"), ("max_number", "double"), ("min_time", "timestamp"), ("max_time", "timestamp")]


def _measures(column: Column, kind: T.DataType) -> dict[str, Column]:
    """The aggregates that make sense for a column of this type."""
    found = {"n_null": F.count_if(column.isNull()), "n_distinct": F.count_distinct(column)}
    if isinstance(kind, T.StringType):
        # equal texts have equal digests, which are shorter to shuffle
        found |= {"n_distinct": F.count_distinct(F.sha2(column, 256)), "max_length": F.max(F.length(column))}
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        number = F.when(~F.isnan(column), column + F.lit(0.0))  # -0 becomes 0
        found |= {"n_nan": F.count_if(F.isnan(column)), "min_number": F.min(number), "max_number": F.max(number),
                  "n_distinct": F.count_distinct(number) + F.max(F.when(F.isnan(column), 1).otherwise(0))}
    elif isinstance(kind, T.NumericType):
        found |= {"min_number": F.min(column), "max_number": F.max(column)}
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        time = F.timestamp_micros(F.unix_date(column).cast("long") * 86_400_000_000) if isinstance(kind, T.DateType) else column
        found |= {"min_time": F.min(time), "max_time": F.max(time)}
    return found


def column_profiles(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: nulls, NaNs, distinct values, and the range of texts' lengths, numbers or times.

    All columns are aggregated together, so the table is scanned once. Counts of
    distinct values are exact: Spark spreads each column's values over all tasks.
    """
    plain, rows = [F.count("*").alias("n_rows")], []
    for i, field in enumerate(table.schema):
        measures = _measures(F.col("`" + field.name.replace("`", "``") + "`"), field.dataType)
        plain += [value.alias(f"{measure}_{i}") for measure, value in measures.items()]
        values = {m: F.col(f"{m}_{i}") if m in measures else F.lit(None) for m, _ in _MEASURES}
        values |= {m: F.coalesce(v, F.lit(0)) for m, v in values.items() if m.startswith("n_")}
        rows.append(F.struct(F.lit(field.name).alias("column_name"), *(values[m].cast(kind).alias(m) for m, kind in _MEASURES)))
    return table.agg(*plain).select("n_rows", F.inline(F.array(*rows))).select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", *(m for m, _ in _MEASURES))
