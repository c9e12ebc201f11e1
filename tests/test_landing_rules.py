"""CSV landing on small made-up files with the usual delivery problems."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fxsales.operators import csv_lines as cl
from fxsales.plans import landing
from fxsales.sources import storage

HEADER = cl.HEADER_LINE
LINES_SCHEMA = "file_name string, line_no int, line string, file_modified_at timestamp"
T = dt.datetime(2024, 1, 1)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line, T) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


FILES = {
    "a.csv": ["﻿" + HEADER + "\r", "10,1,007,5,6,1,100,110,105,3,9.5,Shipped\r", "\r",
              '11,2,K1,5,,,100,110,,N/A,9.5,"On Hold"\r', HEADER + "\r", '12,1,K1,5,6,1,100,110,,2,"93,50",Shipped\r'],
    "b.csv": [HEADER, "13,1,K2,5,6,1,100,110,,4,NaN,Disputed", "14,1,K2,5,6,1,100,110,,4,1.0",
              "15,1,K2,5,6,1,100,110,,4,1.0,Shipped,extra", '16,1,K2,5,6,1,100,110,,4,2.5," In Process "',
              "17,1,K2,99999999999,6,1,100,110,,4,2.5,Shipped"],
}


def test_landing_loads_good_lines_and_quarantines_the_rest(spark):
    parsed = cl.parse_landed(_lines(spark, FILES))
    loaded = {(r.file_name, r.line_no): r for r in cl.loaded_rows(parsed).collect()}
    rejected = {(r.file_name, r.line_no): r.reason for r in cl.rejected_lines(parsed).collect()}
    assert set(loaded) == {("a.csv", 2), ("b.csv", 2), ("b.csv", 5), ("b.csv", 6)}
    first = loaded[("a.csv", 2)]
    assert (first.orderNumber, first.productCode, first.quantityOrdered, first.priceEach, first.status) == \
        (10, "007", 3, 9.5, "Shipped")
    assert loaded[("b.csv", 2)].priceEach != loaded[("b.csv", 2)].priceEach
    assert loaded[("b.csv", 5)].status == " In Process "
    assert loaded[("b.csv", 6)].customerNumber == 99999999999
    assert rejected == {("a.csv", 4): "unparseable:quantityOrdered", ("a.csv", 6): "unparseable:priceEach",
                        ("b.csv", 3): "missing_fields", ("b.csv", 4): "extra_fields"}


def test_a_long_line_of_quotes_is_quarantined_and_the_others_load(spark):
    good = '20,1,K1,5,6,1,100,110,105,3,9.5,"a ""b"", c"'
    lines = [HEADER, '"' * 1_000_001, '"a",' * 250_000, "," * 1_000_000, good, '21,1,"K1,5,6,1,100,110,105,3,9.5,Shipped']
    parsed = cl.parse_landed(_lines(spark, {"long.csv": lines}))
    assert [(r.line_no, r.status) for r in cl.loaded_rows(parsed).collect()] == [(5, 'a "b", c')]
    assert {(r.line_no, r.reason) for r in cl.rejected_lines(parsed).collect()} == {
        (2, "missing_fields"), (3, "extra_fields"), (4, "extra_fields"), (6, "missing_fields")}


def test_lenient_scan_keeps_every_data_line(spark):
    rows = {(r.file_name, r.line_no): r for r in cl.lenient_rows(_lines(spark, FILES)).collect()}
    assert len(rows) == 8
    assert rows[("a.csv", 4)].quantityOrdered is None and rows[("a.csv", 4)].status == "On Hold"
    assert rows[("b.csv", 3)].status is None and rows[("b.csv", 3)].priceEach == 1.0
    assert rows[("a.csv", 6)].priceEach is None


def test_each_file_lands_once_and_backfill_switches_versions(spark):
    root = f"{storage.new_run_folder(spark, 'landing-test')}/landing"
    lines = _lines(spark, FILES)
    landing.land_batch(lines.where("file_name = 'a.csv'"), root, 0)
    landing.land_batch(lines, root, 1)
    landing.land_batch(lines, root, 2)
    landing.land_batch(lines, root, 1)
    rows = landing.read_landing(spark, root)
    assert rows.count() == 4
    assert rows.select("file_name", "line_no").distinct().count() == 4
    assert landing.read_landing(spark, root, "quarantine").count() == 4
    retry = _lines(spark, {"a_retry.csv": FILES["a.csv"]})
    landing.land_batch(retry, root, 3)
    assert landing.read_landing(spark, root).count() == 5
    version = landing.backfill(lines.unionByName(retry), root)
    assert version.endswith("v=000002")
    assert landing.read_landing(spark, root).count() == 5
    late = _lines(spark, {"late.csv": FILES["a.csv"]})
    landing.land_batch(late, root, 0)
    landing.land_batch(late, root, 0)
    assert landing.read_landing(spark, root).count() == 6
    landing.land_batch(_lines(spark, {"later.csv": FILES["a.csv"]}), root, 0, writer="other")
    assert landing.read_landing(spark, root).count() == 7


def test_schema_inference(spark):
    files = {"a.csv": ["﻿x,y,z,w", "1,2147483648,1.5,a", "2,3,NaN,", "3,,2,b"], "b.csv": ["x,y,z,w", "4,5,6,"]}
    got = [(r.position, r.name, r.type) for r in cl.inferred_schema(_lines(spark, files)).orderBy("position").collect()]
    assert got == [(1, "x", "int"), (2, "y", "bigint"), (3, "z", "double"), (4, "w", "string")]


def test_reading_real_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "x.csv"), "w", newline="") as f:
        f.write(HEADER + "\r\n10,1,K1,5,6,1,100,110,105,3,9.5,Shipped\r\n")
    lines = landing.read_csv_files(spark, folder)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, HEADER + "\r"), (2, "10,1,K1,5,6,1,100,110,105,3,9.5,Shipped\r")]
    assert cl.loaded_rows(cl.parse_landed(lines)).count() == 1


def test_streaming_landing_lands_each_file_once(spark):
    from fxsales.streaming.landing import csv_file_stream, landing_stream
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = f"{storage.new_run_folder(spark, 'landing-stream')}/landing"

    def put(name, lines):
        with open(os.path.join(source, name), "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))

    put("a.csv", FILES["a.csv"])
    landing_stream(csv_file_stream(spark, source), root, f"{root}-checkpoint")
    put("b.csv", FILES["b.csv"])
    landing_stream(csv_file_stream(spark, source), root, f"{root}-checkpoint")
    landing_stream(csv_file_stream(spark, source), root, f"{root}-checkpoint")
    rows = landing.read_landing(spark, root)
    assert rows.count() == 4
    assert {r.line_no for r in rows.collect()} == {2, 5, 6}


def test_reading_csv_with_declared_types(spark):
    from fxsales.sources.csv_files import read_sales_csv, schema_rows
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write(HEADER + "\n10,1,007,5,6,1,100,110,105,3,NaN,Shipped\n")
    df = read_sales_csv(spark, folder)
    row = df.first()
    assert row.productCode == "007" and row.priceEach != row.priceEach
    report = [(r.position, r.name, r.type) for r in schema_rows(spark, df).collect()]
    assert report[0] == (1, "orderNumber", "bigint") and report[-1] == (12, "status", "string")
    inferred = read_sales_csv(spark, folder, infer_schema=True)
    assert dict(inferred.dtypes)["productCode"] == "int"
