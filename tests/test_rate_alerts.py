"""Batches of responses and alerts on rate jumps, against pandas."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from fxsales.functions.columns import WATCHLIST
from fxsales.plans import rates
from fxsales.sources import storage
from fxsales.streaming import rates as rate_streams
from tests import rates_reference as ref
from tests.frames import assert_same_rows, spark_frame


def expected_alerts(payloads: pd.DataFrame) -> pd.DataFrame:
    usd = ref.usd_history(payloads).sort_values(["currency", "snapshot_ts"])
    usd = usd[usd["currency"].isin(WATCHLIST)]
    before = usd.groupby("currency")
    usd = usd.assign(prev_snapshot_ts=before["snapshot_ts"].shift(), prev_rate=before["rate"].shift())
    usd = usd[usd["prev_rate"].notna() & (usd["prev_rate"] != 0)]
    usd["change"] = usd["rate"] / usd["prev_rate"] - 1
    return usd[usd["change"].abs() > 0.02][["currency", "snapshot_ts", "prev_snapshot_ts", "prev_rate", "rate", "change"]]


def test_alerts_follow_the_responses_received_so_far(spark, tables_dir, tmp_path):
    table = pq.read_table(f"{tables_dir}/rate_payloads.parquet")
    parts = [table.take(list(range(i, table.num_rows, 3))) for i in range(3)]
    for arrival, trigger in (((0, 1, 2), 1), ((2, 0, 1), 2)):
        source = tmp_path / f"source-{arrival[0]}"
        source.mkdir()
        run = storage.new_run_folder(spark, "alerts-test")
        assert rate_streams.read_alerts(spark, f"{run}/steps").count() == 0
        for seen, i in enumerate(arrival, 1):
            pq.write_table(parts[i], source / f"part-{i}.parquet")
            rate_streams.alert_stream(rate_streams.payload_stream(spark, str(source), trigger), f"{run}/steps", f"{run}/_checkpoint")
            received = pd.concat([parts[j].to_pandas() for j in arrival[:seen]])
            assert_same_rows(spark_frame(rate_streams.read_alerts(spark, f"{run}/steps")), expected_alerts(received), sort_columns=["currency", "snapshot_ts"])


def test_alerts_of_whole_tables(spark, odd_tables_dir):
    assert_same_rows(spark_frame(rate_streams.rates_stream_alerts(spark, odd_tables_dir)),
                     expected_alerts(pd.read_parquet(f"{odd_tables_dir}/rate_payloads.parquet")), sort_columns=["currency", "snapshot_ts"])


def test_batches_hold_every_response_once_in_order(spark, tables_dir, tmp_path):
    payloads = pd.read_parquet(f"{tables_dir}/rate_payloads.parquet").drop_duplicates("payload_id").sort_values(["received_at", "payload_id"])
    rates.land_in_batches(spark.read.parquet(f"{tables_dir}/rate_payloads.parquet"), f"{tmp_path}/out", 30)
    files = list(Path(tmp_path, "out").rglob("*.parquet"))
    assert len(files) == -(-len(payloads) // 30)
    for file in files:
        number = int(file.parent.name.split("=")[1])
        rows = pq.ParquetFile(file).read().to_pandas().sort_values(["received_at", "payload_id"])
        batch = payloads.iloc[30 * (number - 1):30 * number]
        assert list(rows.columns) == list(payloads.columns)
        assert rows["payload_id"].tolist() == batch["payload_id"].tolist() and rows["body"].tolist() == batch["body"].tolist()
    report = rates.rates_batch_landing(spark, tables_dir).orderBy("batch_no").collect()
    ends = [(payloads.iloc[i:i + 100]["payload_id"].iloc[0], payloads.iloc[i:i + 100]["payload_id"].iloc[-1]) for i in range(0, len(payloads), 100)]
    assert [(r.first_payload_id, r.last_payload_id) for r in report] == ends and sum(r.n_payloads for r in report) == len(payloads)
    assert [r.batch_no for r in report] == list(range(1, len(ends) + 1))
