"""More queries against direct computations with pandas, numpy and the csv module."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from fxsales.functions.text import normalize_name
from fxsales.plans import landing, rates, sales, training
from tests import rates_reference as ref
from tests.frames import assert_same_rows, duckdb_frame, spark_frame
from fxsales.plans.reference_sql import reference_sql


def test_sales_in_currency(spark, tables_dir):
    usd = ref.usd_history(pd.read_parquet(f"{tables_dir}/rate_payloads.parquet"))
    closes = ref.daily_close(usd)
    totals = duckdb_frame(reference_sql("order_totals"), tables_dir)
    cal = pd.read_parquet(f"{tables_dir}/calendar_days.parquet")
    orders = totals.merge(cal, left_on="orderDateId", right_on="dateId")
    rows = []
    for c in ref.WATCH:
        cc = closes[closes["currency"] == c].sort_values("day")
        days = cc["day"].to_numpy()
        vals = cc["close"].to_numpy()
        for o in orders.itertuples():
            d = np.datetime64(pd.Timestamp(o.fullDate))
            i = np.searchsorted(days, d, side="right") - 1
            if i >= 0:
                rows.append((o.year, o.month, c, o.revenue, o.revenue * vals[i]))
    df = pd.DataFrame(rows, columns=["year", "month", "currency", "usd", "conv"])
    expected = df.groupby(["year", "month", "currency"], as_index=False).agg(
        n_orders=("usd", "size"), revenue_usd=("usd", "sum"), revenue=("conv", "sum"))
    assert_same_rows(spark_frame(sales.sales_in_currency(spark, tables_dir)), expected,
                     sort_columns=["year", "month", "currency"])


def test_linreg_configured_matches_least_squares(spark, tables_dir):
    feats = ["orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered"]
    lines = pd.read_parquet(f"{tables_dir}/order_lines.parquet")
    ok = lines.dropna(subset=feats + ["priceEach"])
    split = duckdb_frame(reference_sql("train_test_split"), tables_dir)
    bucket = split["bucket"].to_numpy()[ok.index.to_numpy()]
    x = np.column_stack([ok[f].astype(float) for f in feats] + [np.ones(len(ok))])
    y = ok["priceEach"].to_numpy()
    train = bucket < 80
    coef, *_ = np.linalg.lstsq(x[train], y[train], rcond=None)
    rmse = math.sqrt(np.mean((y[~train] - x[~train] @ coef) ** 2))
    got = {r.term: r.estimate for r in training.linreg_configured(spark, tables_dir).collect()}
    for f, c in zip(feats + ["intercept"], coef):
        assert got[f] == pytest.approx(c, rel=1e-5, abs=1e-7)
    assert got["train_rows"] == train.sum() and got["test_rows"] == (~train).sum()
    assert got["rmse"] == pytest.approx(rmse, rel=1e-6)


def test_customer_name_duplicates(spark, tables_dir):
    acc = pd.read_parquet(f"{tables_dir}/customer_accounts.parquet")
    acc["k"] = acc["customerName"].map(normalize_name)
    groups = acc.groupby("k")["customerNumber"].apply(lambda s: sorted(set(s)))
    expected = pd.DataFrame([(k, len(v), v) for k, v in groups.items() if len(v) >= 2],
                            columns=["name_key", "n_accounts", "customer_numbers"])
    assert len(expected) > 0
    assert_same_rows(spark_frame(sales.customer_name_duplicates(spark, tables_dir)), expected, sort_columns=["name_key"])
    # The same key as plain Python string functions give.
    assert normalize_name("  A  b ") == " ".join("a b".split())


def test_snapshot_versions_and_coverage(spark, tables_dir):
    infos = [p for p in ref.payload_rows(pd.read_parquet(f"{tables_dir}/rate_payloads.parquet")) if p["reason"] is None]
    groups = {}
    for p in infos:
        if p["timestamp"] == "None":
            continue
        groups.setdefault((p["base_currency"], p["timestamp"]), []).append(p)
    rows = []
    for (base, ts), ps in groups.items():
        first = min(ps, key=lambda p: (ref._utc_naive(p["received_at"]), p["payload_id"]))
        sets = {tuple(sorted((k, ref.rate_value(v)) for k, v in p["rates"].items())) for p in ps}
        rows.append((base, ts, first["payload_id"], len(ps), len(sets),
                     min(ref._utc_naive(p["received_at"]) for p in ps), max(ref._utc_naive(p["received_at"]) for p in ps)))
    expected = pd.DataFrame(rows, columns=["base_currency", "timestamp", "kept_payload_id", "n_payloads", "n_versions",
                                           "first_received_at", "last_received_at"])
    assert_same_rows(spark_frame(rates.rates_snapshot_dedup(spark, tables_dir)), expected,
                     sort_columns=["base_currency", "timestamp"])
    acc = ref.accepted_rows(pd.read_parquet(f"{tables_dir}/rate_payloads.parquet"))
    cov = []
    for cur, g in acc.groupby("currency"):
        ts = [datetime(1970, 1, 1) + timedelta(seconds=int(t)) for t in g["timestamp"] if re.fullmatch(r"[+-]?[0-9]+", t)]
        cov.append((cur, g["payload_id"].nunique(), g["base_currency"].dropna().nunique(), min(ts, default=None),
                    max(ts, default=None)))
    expected = pd.DataFrame(cov, columns=["currency", "n_payloads", "n_bases", "first_ts", "last_ts"])
    assert_same_rows(spark_frame(rates.rates_currency_coverage(spark, tables_dir)), expected, sort_columns=["currency"])


HEADER = ["orderNumber", "orderLineNumber", "productCode", "customerNumber", "employeeNumber", "officeCode",
          "orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered", "priceEach", "status"]
INTS = {"orderLineNumber", "officeCode", "orderDateId", "requiredDateId", "shippedDateId", "quantityOrdered"}
LONGS = {"orderNumber", "customerNumber", "employeeNumber"}


def _typed(name, v):
    if v == "":
        return None, True
    if name in INTS or name in LONGS:
        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            limit = 2 ** 31 if name in INTS else 2 ** 63
            if -limit <= n < limit:
                return n, True
        return None, False
    if name == "priceEach":
        if v == "NaN" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return float(v), True
        return None, False
    return v, True


def _expected_landing(tables_dir, lenient):
    lines = pd.read_parquet(f"{tables_dir}/landing_lines.parquet")
    out = []
    for rec in lines.itertuples():
        text = rec.line
        if text.startswith("﻿"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if text == "" or text == ",".join(HEADER):
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if not lenient and len(fields) != 12:
            continue
        row, ok = [rec.file_name, rec.line_no], True
        for i, name in enumerate(HEADER):
            value, good = _typed(name, fields[i]) if i < len(fields) else (None, True)
            ok = ok and good
            row.append(value)
        if ok or lenient:
            out.append(row)
    return pd.DataFrame(out, columns=["file_name", "line_no"] + HEADER)


def test_landing_and_scan_match_a_csv_reader(spark, tables_dir):
    assert_same_rows(spark_frame(landing.sales_file_landing(spark, tables_dir)), _expected_landing(tables_dir, False),
                     sort_columns=["file_name", "line_no"])
    assert_same_rows(spark_frame(landing.sales_landing_backfill(spark, tables_dir)),
                     _expected_landing(tables_dir, False), sort_columns=["file_name", "line_no"])
    assert_same_rows(spark_frame(landing.sales_csv_scan(spark, tables_dir)), _expected_landing(tables_dir, True),
                     sort_columns=["file_name", "line_no"])


def test_landing_file_audit(spark, tables_dir):
    audit = spark_frame(landing.landing_file_audit(spark, tables_dir))
    lines = pd.read_parquet(f"{tables_dir}/landing_lines.parquet")
    loaded = _expected_landing(tables_dir, False)
    assert dict(zip(audit["file_name"], audit["n_lines"])) == lines.groupby("file_name").size().to_dict()
    assert dict(zip(audit["file_name"], audit["n_loaded"])) == {
        f: int(loaded[loaded["file_name"] == f].shape[0]) for f in audit["file_name"]}
    scanned = _expected_landing(tables_dir, True)
    assert audit["n_data_lines"].sum() == len(scanned)
    assert all(sum(m.values()) == n for m, n in zip(audit["rejected_by_reason"].map(dict), audit["n_rejected"]))


def test_rates_in_force_daily(spark, tables_dir):
    usd = ref.usd_history(pd.read_parquet(f"{tables_dir}/rate_payloads.parquet"))
    closes = ref.daily_close(usd)
    cal = pd.read_parquet(f"{tables_dir}/calendar_days.parquet")
    rows = []
    for c in ref.WATCH:
        cc = closes[closes["currency"] == c].sort_values("day")
        days, vals = cc["day"].to_numpy(), cc["close"].to_numpy()
        for d in pd.to_datetime(cal["fullDate"]):
            i = np.searchsorted(days, np.datetime64(d), side="right") - 1
            if i >= 0:
                rows.append((d, c, float(vals[i]), bool(days[i] == np.datetime64(d))))
    expected = pd.DataFrame(rows, columns=["day", "currency", "rate", "observed"])
    assert_same_rows(spark_frame(sales.rates_in_force_daily(spark, tables_dir)), expected, sort_columns=["day", "currency"])


def test_model_drift_adds_up_to_the_held_out_error(spark, tables_dir):
    drift = spark_frame(training.sales_model_drift(spark, tables_dir))
    total = spark_frame(training.linreg_rmse(spark, tables_dir)).iloc[0]
    assert drift["n_lines"].sum() == total["test_rows"]
    pooled = math.sqrt((drift["n_lines"] * drift["rmse"] ** 2).sum() / drift["n_lines"].sum())
    assert pooled == pytest.approx(total["rmse"], rel=1e-9)


def test_csv_schema_matches_a_direct_inference(spark, tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/landing_lines.parquet").sort_values(["file_name", "line_no"])
    texts = [t[1:] if t.startswith("﻿") else t for t in lines["line"]]
    texts = [t[:-1] if t.endswith("\r") else t for t in texts]
    header = next(t for t in texts if t != "")
    names = header.split(",")
    values = {i: [] for i in range(len(names))}
    for t in texts:
        if t == "" or t == header:
            continue
        for i, v in enumerate(next(csv.reader(io.StringIO(t)))[:len(names)]):
            if v != "":
                values[i].append(v)

    def kind(vs):
        if not vs:
            return "string"
        ints = [int(v) for v in vs if re.fullmatch(r"[+-]?[0-9]+", v)]
        if len(ints) == len(vs) and all(-2 ** 31 <= n < 2 ** 31 for n in ints):
            return "int"
        if len(ints) == len(vs) and all(-2 ** 63 <= n < 2 ** 63 for n in ints):
            return "bigint"
        if all(v == "NaN" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vs):
            return "double"
        return "string"

    expected = pd.DataFrame([(i + 1, n, kind(values[i]), True) for i, n in enumerate(names)],
                            columns=["position", "name", "type", "nullable"])
    assert_same_rows(spark_frame(landing.sales_csv_schema(spark, tables_dir)), expected, sort_columns=["position"])


def test_history_merge_in_batches_and_reruns(spark, tables_dir):
    from fxsales.operators import rate_payloads as rp
    from fxsales.sources import storage
    payloads = spark.read.parquet(f"{tables_dir}/rate_payloads.parquet")
    rows = rp.accepted_rate_rows(rp.classify_payloads(payloads), keep=["received_at"])
    batches = [rows.where(f"payload_id % 3 = {i}") for i in range(3)]
    root = f"{storage.new_run_folder(spark, 'history-test')}/history"
    for b in [batches[2], batches[0], batches[1], batches[0]]:
        history = rates.merge_into_history(spark, root, b)
    merged = spark_frame(history)
    assert_same_rows(merged, ref.history(pd.read_parquet(f"{tables_dir}/rate_payloads.parquet")),
                     sort_columns=["base_currency", "currency", "snapshot_ts"])


def test_order_line_versions(spark, tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/order_lines.parquet")
    cols = ["productCode", "customerNumber", "employeeNumber", "officeCode", "orderDateId", "requiredDateId",
            "shippedDateId", "quantityOrdered", "priceEach", "status"]
    distinct = lines.drop_duplicates().sort_values(["orderNumber", "orderLineNumber", "landed_at", "source_file"])
    got = spark_frame(sales.order_line_versions(spark, tables_dir))
    assert len(got) == len(distinct)
    current = duckdb_frame(reference_sql("order_lines_upsert"), tables_dir)
    flagged = got[got["is_current"]]
    assert len(flagged) == len(current)
    merged = flagged.merge(current, on=["orderNumber", "orderLineNumber"], suffixes=("", "_cur"))
    assert (merged["source_file"] == merged["source_file_cur"]).all()
    multi = got[got["version_no"] > 1].iloc[0]
    history = distinct[(distinct["orderNumber"] == multi["orderNumber"])
                       & (distinct["orderLineNumber"] == multi["orderLineNumber"])].reset_index(drop=True)
    before, now = history.iloc[multi["version_no"] - 2], history.iloc[multi["version_no"] - 1]

    def same(a, b):
        return (pd.isna(a) and pd.isna(b)) or a == b

    assert list(multi["changed"]) == [c for c in cols if not same(before[c], now[c])]
