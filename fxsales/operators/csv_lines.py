"""Parsing landed order-line CSV text, one physical line per row.

Input rows are ``(file_name, line_no, line)``. Each line is cleaned (a leading
byte-order mark and a trailing carriage return removed), empty lines and
header lines are skipped, and the rest is split on commas outside double
quotes, with the quotes stripped. Fields are typed by position with built-in
casts guarded by patterns, so a value such as ``N/A`` or ``93,50`` never
becomes a number by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxsales.functions.columns import DOUBLE_TEXT, INTEGER_TEXT

# The landed files' header, in column order.
CSV_COLUMNS = ["orderNumber", "orderLineNumber", "productCode", "customerNumber", "employeeNumber", "officeCode",
               "orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered", "priceEach", "status"]
HEADER_LINE = ",".join(CSV_COLUMNS)
CSV_TYPES = {"orderNumber": "bigint", "orderLineNumber": "int", "productCode": "string",
             "customerNumber": "bigint", "employeeNumber": "bigint", "officeCode": "int", "orderDateId": "int",
             "requiredDateId": "int", "shippedDateId": "int", "quantityOrdered": "int", "priceEach": "double",
             "status": "string"}
LANDED_COLUMNS = ["file_name", "line_no"] + CSV_COLUMNS
# A field after its comma: plain text and quoted parts; a quote that is never closed reaches to the line's end.
# Nothing matched is given back, so the time is proportional to the line's length and the stack stays flat.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def cleaned_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r$", "")


def _strip_quotes(field: Column) -> Column:
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The line's fields: split on commas outside double quotes, quotes stripped."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _strip_quotes)


def data_lines(lines: DataFrame) -> DataFrame:
    """Cleaned data lines with their fields (empty lines and header lines removed)."""
    known = [c for c in ["file_modified_at"] if c in lines.columns]
    clean = lines.select("file_name", "line_no", *known, cleaned_line().alias("text"))
    clean = clean.where((F.col("text") != "") & (F.col("text") != HEADER_LINE))
    return clean.withColumn("fields", split_fields(F.col("text")))


def typed_field(raw: Column, sql_type: str) -> Column:
    """The field as ``sql_type``, null when empty or not parseable."""
    if sql_type == "string":
        return F.when(raw != "", raw)
    if sql_type == "double":
        ok = raw.rlike(DOUBLE_TEXT) | (raw == "NaN")
        return F.when(ok, raw.try_cast("double"))
    return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(sql_type))


def with_typed_fields(rows: DataFrame) -> DataFrame:
    """Add one typed column per CSV column, and ``bad_fields`` naming non-empty fields that don't parse."""
    typed = []
    bad = []
    for i, name in enumerate(CSV_COLUMNS):
        raw = F.get(F.col("fields"), i)
        value = typed_field(raw, CSV_TYPES[name])
        typed.append(value.alias(name))
        bad.append(F.when(raw.isNotNull() & (raw != "") & value.isNull(), F.lit(name)))
    return rows.select("*", *typed, F.array_compact(F.array(*bad)).alias("bad_fields"))


REJECTION_RULES = ["extra_fields", "missing_fields", "unparseable"]


def parse_landed(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Typed rows of all data lines with ``reason`` (null when the line loads).

    A line loads when it has exactly 12 fields, every non-empty field parses as
    its column's type, and no ``required`` column is empty.
    """
    rows = with_typed_fields(data_lines(lines))
    n = F.size("fields")
    reason = (F.when(n < len(CSV_COLUMNS), F.lit("missing_fields"))
              .when(n > len(CSV_COLUMNS), F.lit("extra_fields"))
              .when(F.size("bad_fields") > 0, F.concat(F.lit("unparseable:"), F.array_join("bad_fields", ","))))
    for name in required or []:
        reason = F.coalesce(reason, F.when(F.col(name).isNull(), F.lit(f"empty:{name}")))
    return rows.withColumn("reason", reason)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", F.col("text").alias("line"),
                                                            "reason")


def lenient_rows(lines: DataFrame) -> DataFrame:
    """Every data line as a row: unparseable fields null, missing fields null, extra fields dropped."""
    return with_typed_fields(data_lines(lines)).select(*LANDED_COLUMNS)


def _fits(raw: Column, sql_type: str) -> Column:
    return raw.rlike(INTEGER_TEXT) & raw.try_cast(sql_type).isNotNull()


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Per header column: the narrowest of int, bigint, double, string holding all non-empty values.

    The header is the first non-empty line of the first file.
    """
    clean = lines.select("file_name", "line_no", cleaned_line().alias("text")).where(F.col("text") != "")
    header_text = clean.agg(F.min_by("text", F.struct("file_name", "line_no"))).first()[0]
    names = header_text.split(",") if header_text is not None else []
    body = clean.where(F.col("text") != header_text).select(
        F.posexplode(split_fields(F.col("text"))).alias("pos", "v"))
    body = body.where((F.col("pos") < len(names)) & (F.col("v") != ""))
    v = F.col("v")
    stats = body.groupBy("pos").agg(
        F.bool_and(_fits(v, "int")).alias("all_int"), F.bool_and(_fits(v, "bigint")).alias("all_long"),
        F.bool_and((v.rlike(DOUBLE_TEXT) | (v == "NaN")) & v.try_cast("double").isNotNull()).alias("all_double"))
    spark = lines.sparkSession
    header = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "pos int, name string")
    # One row per header column at most.
    out = header.join(F.broadcast(stats), "pos", "left")
    kind = (F.when(F.col("all_int"), F.lit("int")).when(F.col("all_long"), F.lit("bigint"))
            .when(F.col("all_double"), F.lit("double")).otherwise(F.lit("string")))
    return out.select((F.col("pos") + 1).cast("int").alias("position"), "name", kind.alias("type"),
                      F.lit(True).alias("nullable"))


def files_as_lines(files: DataFrame) -> DataFrame:
    """Turn whole-file rows ``(file_name, content)`` into ``(file_name, line_no, line)`` rows.

    For reading real CSV files: ``spark.read.text(path, wholetext=True)`` gives
    one row per file, and a file is never split across tasks, so its line
    numbers are exact.
    """
    parts = F.split(F.col("content"), "\n", -1)
    # The text after the final newline is not a line of its own.
    body = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select("file_name", F.posexplode(body).alias("i", "line"))
    return exploded.select("file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: physical lines, data lines, loaded and rejected lines, and rejections per reason."""
    parsed = parse_landed(lines)
    per_rule = F.array(*(F.struct(F.lit(rule).alias("rule"), F.count_if(F.startswith("reason", F.lit(rule))).alias("n"))
                         for rule in REJECTION_RULES))
    data = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_data_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_rejected_line"),
        F.map_from_entries(F.filter(per_rule, lambda e: e["n"] > 0)).alias("rejected_by_reason"))
    physical = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"),
                                              F.max("file_modified_at").alias("file_modified_at"))
    out = physical.join(data, "file_name", "left")
    return out.select("file_name", "file_modified_at", "n_lines",
                      F.coalesce("n_data_lines", F.lit(0)).alias("n_data_lines"),
                      F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
                      F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"), "first_rejected_line",
                      F.coalesce("rejected_by_reason", F.create_map().cast("map<string,bigint>")).alias(
                          "rejected_by_reason"))
