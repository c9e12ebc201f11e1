"""Streams resumed from their checkpoint give the batch result, without duplicates."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
import pyarrow.parquet as pq

from fxsales.plans import rates
from fxsales.sources import storage
from fxsales.streaming import rates as rate_streams
from fxsales.streaming import sales as sales_streams
from fxsales.streaming import sinks
from tests.frames import assert_same_rows, spark_frame


def _land(folder: str, name: str, part) -> None:
    pq.write_table(part, os.path.join(folder, name))


def _slices(path: str, n: int):
    table = pq.read_table(path)
    return [table.take(list(range(i, table.num_rows, n))) for i in range(n)]


def _split_payloads(tables_dir: str):
    parts = _slices(f"{tables_dir}/rate_payloads.parquet", 4)
    # The first response of part 0 is delivered again in the last file.
    parts.append(parts[0].slice(0, 1))
    return parts


def test_rate_stream_resumes_without_loss_or_duplicates(spark, tables_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = storage.new_run_folder(spark, "stream-test")
    parts = _split_payloads(tables_dir)
    for i, part in enumerate(parts[:2]):
        _land(source, f"payloads-{i}.parquet", part)
    rate_streams.ingest_stream(rate_streams.payload_stream(spark, source), run, f"{run}/_checkpoint")
    for i, part in enumerate(parts[2:], start=2):
        _land(source, f"payloads-{i}.parquet", part)
    rate_streams.ingest_stream(rate_streams.payload_stream(spark, source), run, f"{run}/_checkpoint")
    rate_streams.ingest_stream(rate_streams.payload_stream(spark, source), run, f"{run}/_checkpoint")
    streamed = sinks.read_table(spark, f"{run}/rates").drop("batch_id")
    assert sinks.read_table(spark, f"{run}/rates").select("batch_id").distinct().count() >= 4
    assert_same_rows(spark_frame(streamed), spark_frame(rates.rates_ingest_job(spark, tables_dir)),
                     sort_columns=["payload_id", "currency"])
    quarantined = sinks.read_table(spark, f"{run}/quarantine").drop("batch_id")
    assert_same_rows(spark_frame(quarantined), spark_frame(rates.rates_payload_quarantine(spark, tables_dir)),
                     sort_columns=["payload_id"])


def test_dedup_stream_emits_each_payload_once(spark, tables_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = storage.new_run_folder(spark, "dedup-test")
    for i, part in enumerate(_split_payloads(tables_dir)):
        _land(source, f"payloads-{i}.parquet", part)
        rate_streams.dedup_stream(rate_streams.payload_stream(spark, source), f"{run}/out", f"{run}/_checkpoint")
    out = sinks.read_table(spark, f"{run}/out")
    distinct = pd.read_parquet(f"{tables_dir}/rate_payloads.parquet")["payload_id"].nunique()
    assert out.count() == distinct == out.select("payload_id").distinct().count()


def test_hourly_stream_counts_late_rows(spark, tables_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = storage.new_run_folder(spark, "hourly-test")
    parts = _split_payloads(tables_dir)
    # Land in reverse so that many responses arrive after later snapshots.
    for i, part in enumerate(reversed(parts)):
        _land(source, f"payloads-{i}.parquet", part)
        rate_streams.hourly_stats_stream(rate_streams.payload_stream(spark, source), f"{run}/changes",
                                         f"{run}/_checkpoint")
    got = sinks.latest_versions(sinks.read_table(spark, f"{run}/changes"), ["currency", "window_start"],
                                ["n", "mean_rate", "min_rate", "max_rate"])
    expected = rates.rates_stream_hourly_mean_batch(spark, tables_dir)
    assert_same_rows(spark_frame(got.select(*expected.columns)), spark_frame(expected),
                     sort_columns=["currency", "window_start"])


def test_sales_window_stream_matches_batch(spark, tables_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = storage.new_run_folder(spark, "windows-test")
    for i, part in enumerate(_slices(f"{tables_dir}/order_lines.parquet", 3)):
        _land(source, f"lines-{i}.parquet", part)
        sales_streams.status_windows_stream(sales_streams.order_line_stream(spark, source), f"{run}/changes",
                                            f"{run}/_checkpoint")
    got = sinks.latest_versions(sinks.read_table(spark, f"{run}/changes"), ["window_start", "status"],
                                ["n_lines", "revenue"])
    expected = sales_streams.status_windows(spark.read.parquet(f"{tables_dir}/order_lines.parquet"))
    assert_same_rows(spark_frame(got), spark_frame(expected.select(*got.columns)),
                     sort_columns=["window_start", "status"])


def test_hourly_stream_with_a_lateness_bound_still_counts_bounded_late_rows(spark, tables_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = storage.new_run_folder(spark, "hourly-bound-test")
    for i, part in enumerate(_slices(f"{tables_dir}/rate_payloads.parquet", 3)):
        _land(source, f"payloads-{i}.parquet", part)
    # Each file holds every third response, so lateness within a file spans the whole history.
    rate_streams.hourly_stats_stream(rate_streams.payload_stream(spark, source, max_files_per_trigger=3),
                                     f"{run}/changes", f"{run}/_checkpoint", max_lateness="3650 days")
    got = sinks.latest_versions(sinks.read_table(spark, f"{run}/changes"), ["currency", "window_start"],
                                ["n", "mean_rate", "min_rate", "max_rate"])
    expected = rates.rates_stream_hourly_mean_batch(spark, tables_dir)
    assert got.count() == expected.count()


@pytest.mark.parametrize("query, table", [
    (rate_streams.rates_stream_hourly_mean, "rate_payloads"),
    (sales_streams.sales_stream_status_windows, "order_lines"),
    (rate_streams.rates_stream_ingest, "rate_payloads"),
    (rate_streams.rates_stream_dedup, "rate_payloads"),
    (rate_streams.rates_stream_alerts, "rate_payloads"),
])
def test_a_backlog_of_small_files_is_one_micro_batch(spark, small_tables_dir, tmp_path, monkeypatch, query, table):
    folder = tmp_path / "tables" / f"{table}.parquet"
    folder.mkdir(parents=True)
    for i, part in enumerate(_slices(f"{small_tables_dir}/{table}.parquet", 4)):
        _land(str(folder), f"part-{i}.parquet", part)
    monkeypatch.setattr(storage, "new_run_folder", lambda spark, label: f"{tmp_path}/{label}")
    assert query(spark, str(folder.parent)).count() > 0
    assert len(list(tmp_path.glob("*/_checkpoint/commits/[0-9]*"))) == 1
