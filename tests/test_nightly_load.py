"""The nightly load on made-up files: all or nothing, in any order, as often as wanted."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxsales.operators.csv_lines import HEADER_LINE
from fxsales.plans import landing, nightly_load, sales
from fxsales.sources import bucketed, storage
from tests.frames import assert_same_rows, duckdb_frame, spark_frame

SCHEMA = "file_name string, line_no int, line string, file_modified_at timestamp"
FILES = {  # made-up deliveries: (day, lines)
    "a.csv": (1, ["10,1,K1,5,6,1,100,110,105,3,9.5,Shipped", "11,1,K1,5,6,1,100,110,,1,9.5,On Hold", ",1,K1,5,6,1,100,110,,1,9.5,On Hold"]),
    "b.csv": (2, ["10,1,K1,5,6,1,100,110,105,4,9.5,Shipped", "10,1,K1,5,6,1,100,110,105,5,9.5,Shipped", "9000,1,K1,5,6,1,100,110,105,7,9.5,x,y"]),
    "b_retry.csv": (2, ["10,1,K1,5,6,1,100,110,105,4,9.5,Shipped", "10,1,K1,5,6,1,100,110,105,6,9.5,Shipped"]),
    "c.csv": (1, ["9000,1,K1,5,6,1,100,110,105,8,9.5,Shipped", "11,1,K1,5,6,1,100,110,,2,9.5,Shipped"]),
}
EXPECTED = [(10, 1, 6, "b_retry.csv"), (11, 1, 2, "c.csv"), (9000, 1, 8, "c.csv")]


def lines_of(spark, *names):
    return spark.createDataFrame([(n, i + 1, line, dt.datetime(2024, 1, FILES[n][0])) for n in names
                                  for i, line in enumerate([HEADER_LINE, *FILES[n][1]])], SCHEMA)


def published(spark, name):
    return sorted((r.orderNumber, r.orderLineNumber, r.quantityOrdered, r.source_file) for r in spark.table(name).collect())


@pytest.mark.parametrize("nights", [[["a.csv", "b.csv", "b_retry.csv", "c.csv"]], [["c.csv"], ["b_retry.csv"], ["a.csv", "b.csv"]],
                                    [["b.csv", "c.csv"], ["a.csv", "b.csv"], ["b_retry.csv", "a.csv"]]])
def test_any_split_and_order_gives_the_same_table(spark, nights):
    run = storage.new_run_folder(spark, "nightly")
    name = f"split_{len(nights)}_{len(nights[0])}"
    for files in [*nights, nights[0], nights[-1]]:
        nightly_load.load_files(lines_of(spark, *files), f"{run}/landing", f"{run}/store", name)
    assert published(spark, name) == EXPECTED
    assert not list(Path(storage.shared_root(spark), "fxsales-runs").glob("landing-????????????"))  # intermediate tables are gone
    rejected = landing.read_landing(spark, f"{run}/landing", "quarantine").collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in rejected) == [("a.csv", 4, "empty:orderNumber"), ("b.csv", 4, "extra_fields")]


@pytest.mark.parametrize("step", ["write rejected lines", "merge", "commit the merge", "publish", "record files"])
def test_a_failure_at_any_step_leaves_the_published_table(spark, monkeypatch, step):
    run = storage.new_run_folder(spark, "nightly")
    name = "failing_" + step.replace(" ", "_")
    load = lambda *files: nightly_load.load_files(lines_of(spark, *files), f"{run}/landing", f"{run}/store", name)
    load("a.csv")
    before = published(spark, name)

    def fail(*args, **kwargs):
        raise OSError("made to fail")

    with monkeypatch.context() as broken:
        if step == "write rejected lines":
            broken.setattr(landing.cl, "rejected_lines", fail)
        elif step == "merge":
            broken.setattr(sales.ol, "merge_current", fail)
        elif step == "commit the merge":
            original = type(spark).createDataFrame
            broken.setattr(type(spark), "createDataFrame",
                           lambda self, data, schema=None, **k: fail() if "slots" in str(schema) else original(self, data, schema, **k))
        elif step == "publish":
            calls = []
            original = nightly_load.publish_stored
            broken.setattr(nightly_load, "publish_stored", lambda *a: fail() if calls else (calls.append(1), original(*a)))
        else:
            broken.setattr(landing.storage, "temporary_folder", fail)
        with pytest.raises(OSError):
            load("b.csv", "b_retry.csv", "c.csv")
        assert published(spark, name) == before
    load("b.csv", "b_retry.csv", "c.csv")
    assert published(spark, name) == EXPECTED
    assert landing.read_landing(spark, f"{run}/landing").count() == 2 + 2 + 2 + 2


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    table = bucketed.BucketedTable(spark, str(tmp_path), F.col("key"), buckets=8)
    newest = lambda stored, batch: (batch if stored is None else stored.unionByName(batch)).groupBy("key").agg(F.max("value").alias("value"))
    frame = lambda rows: spark.createDataFrame(rows, "key long, value long")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in map(str, Path(tmp_path, "rows").rglob("*.parquet"))}
    assert table.merge(frame([]), newest) == [] and table.read() is None
    assert table.merge(frame([(k, 0) for k in range(100)]), newest) == list(range(8))
    before = files()
    for change in range(1, 6):
        touched = table.merge(frame([(5, change), (6, -1)]), newest)
        assert 1 <= len(touched) <= 2
        now = files()
        assert all(now[f] == t for f, t in before.items() if int(f.split("bucket=")[1].split("/")[0]) not in touched)
        assert len({f.rsplit("/", 1)[0] for f in now}) <= 8 + len(touched)
        assert {tuple(r) for r in table.read().collect()} == {(k, change if k == 5 else 0) for k in range(100)}


def test_new_orders_leave_the_files_of_older_ones(spark, tmp_path):
    lines = lambda first, day: spark.range(first, first + 5_000).selectExpr(
        "id AS orderNumber", "1 AS orderLineNumber", "'K1' AS productCode", "5L AS customerNumber", "6L AS employeeNumber", "1 AS officeCode",
        "100 AS orderDateId", "110 AS requiredDateId", "105 AS shippedDateId", "3 AS quantityOrdered", "9.5D AS priceEach",
        "'Shipped' AS status", "'made_up.csv' AS source_file", f"timestamp'2024-01-0{day}' AS landed_at")
    files = lambda: set(map(str, Path(tmp_path, "rows").rglob("*.parquet")))
    sales.merge_order_lines(spark, str(tmp_path), lines(10_000, 1))
    before = files()
    assert sales.merge_order_lines(spark, str(tmp_path), lines(7_000_000, 2)).count() == 10_000
    new = files() - before
    assert before <= files() and len({f.split("bucket=")[1].split("/")[0] for f in new}) == 1
    assert sum(spark.read.parquet(f).count() for f in new) == 5_000


def test_merged_order_lines_move_once(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/order_lines.parquet")
    stored = lines.withColumn("line_no", F.lit(None).cast("int"))
    plan = sales.ol.merge_current(stored, lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning(orderNumber" in plan


def test_all_files_of_the_tables(spark, tables_dir):
    found = spark_frame(nightly_load.warehouse_nightly_load(spark, tables_dir))
    loaded = landing.sales_file_landing(spark, tables_dir)
    stamps = spark.read.parquet(f"{tables_dir}/landing_lines.parquet").select("file_name", "file_modified_at").distinct()
    new = loaded.join(stamps, "file_name").where("orderNumber IS NOT NULL AND orderLineNumber IS NOT NULL").toPandas()
    new = new.rename(columns={"file_name": "source_file", "file_modified_at": "landed_at"})
    old = duckdb_frame("SELECT *, 0 AS line_no FROM order_lines", tables_dir)
    old["landed_at"] = old["landed_at"].dt.tz_localize(None)
    both = pd.concat([old, new[old.columns]]).sort_values(["landed_at", "source_file", "line_no"], kind="stable")
    expected = both.drop_duplicates(["orderNumber", "orderLineNumber"], keep="last").drop(columns="line_no")
    assert_same_rows(found, expected[found.columns], sort_columns=["orderNumber", "orderLineNumber"])
