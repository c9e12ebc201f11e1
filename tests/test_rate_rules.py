"""Rate decoding, defaults, validation and overwrite safety on small made-up responses."""

from __future__ import annotations

import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F
from fxsales.operators import rate_payloads as rp
from fxsales.plans.rates import overwrite_rate_dataset
from fxsales.sources import storage

SCHEMA = "payload_id bigint, received_at timestamp, http_status int, body string"


def _payloads(spark, bodies, status=200):
    rows = [(i + 1, None, status if not isinstance(b, tuple) else b[0], b if not isinstance(b, tuple) else b[1])
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def _accepted(spark, bodies):
    rows = rp.accepted_rate_rows(rp.classify_payloads(_payloads(spark, bodies))).collect()
    return sorted((r.currency, r.rate, r.base_currency, r.timestamp) for r in rows)


def _reasons(spark, bodies):
    rows = rp.classify_payloads(_payloads(spark, bodies)).select("payload_id", "reason").collect()
    return [r.reason for r in sorted(rows)]


def test_full_payload(spark):
    body = '{"base":"USD","timestamp":1704067200,"rates":{"EUR":0.9,"JPY":141}}'
    assert _accepted(spark, [body]) == [("EUR", 0.9, "USD", "1704067200"), ("JPY", 141.0, "USD", "1704067200")]


def test_defaults_and_ignored_members(spark):
    assert _accepted(spark, ['{"rates":{"EUR":0.9},"note":"x"}']) == [("EUR", 0.9, "USD", "None")]
    assert _accepted(spark, ['{"base":null,"timestamp":null,"rates":{"EUR":0.9}}']) == [("EUR", 0.9, None, "None")]


def test_numeric_text_and_repeated_keys(spark):
    assert _accepted(spark, ['{"base":"EUR","timestamp":1,"rates":{"GBP":"0.85"}}']) == [("GBP", 0.85, "EUR", "1")]
    assert _accepted(spark, ['{"timestamp":1,"rates":{"EUR":1,"EUR":2}}']) == [("EUR", 2.0, "USD", "1")]
    assert _accepted(spark, ['{"timestamp":"1","rates":{"EUR":1,"EUR":"x","EUR":3}}']) == [("EUR", 3.0, "USD", "1")]


def test_empty_rates_are_accepted_without_rows(spark):
    bodies = ["{}", '{"rates":{}}']
    assert _accepted(spark, bodies) == []
    assert _reasons(spark, bodies) == [None, None]


def test_rejections_in_rule_order(spark):
    bodies = [(500, '{"rates":{"EUR":1}}'), (200, None), (200, "{bad"), (200, "[1]"), (200, '{"rates":{}} extra'),
              (200, '{"rates":null}'), (200, '{"rates":[1]}'), (200, '{"rates":{"EUR":null}}'),
              (200, '{"rates":{"EUR":"x"}}'), (200, '{"rates":{"EUR":true}}'), (200, '{"rates":{"EUR":"n/a"}}'),
              (200, '{"rates":{"EUR":NaN}}'), (200, '{"rates":{"EUR":"1,5"}}'), (200, '{"rates":{"EUR":" 1"}}')]
    assert _reasons(spark, bodies) == ["status", "malformed", "malformed", "malformed", "malformed", "rates_type",
                                       "rates_type", "rate_value", "rate_value", "rate_value", "rate_value",
                                       "malformed", "rate_value", "rate_value"]


def test_parse_members(spark):
    bodies = ['{"base":"EUR","timestamp":"1610","rates":{"X":1},"license":"y"}', '{"base":5,"rates":null}', "[1]"]
    rows = {r.payload_id: r for r in rp.parsed_members(_payloads(spark, bodies)).collect()}
    assert (rows[1].parsed, rows[1].base, rows[1].timestamp_text, rows[1].rates_json) == (True, "EUR", "1610", '{"X":1}')
    assert (rows[2].has_base, rows[2].base, rows[2].has_timestamp, rows[2].has_rates) == (True, None, False, True)
    assert (rows[3].parsed, rows[3].has_base, rows[3].rates_json) == (False, False, None)


def test_repeated_deliveries_count_once(spark):
    body = '{"timestamp":1,"rates":{"EUR":1}}'
    df = spark.createDataFrame([(7, None, 200, body), (7, None, 200, body)], SCHEMA)
    assert rp.accepted_rate_rows(rp.classify_payloads(df)).count() == 1


def test_failed_validation_leaves_stored_dataset(spark):
    run = storage.new_run_folder(spark, "overwrite-test")
    target = os.path.join(run, "rates")
    good = spark.createDataFrame([("EUR", 0.9, "USD", "1")], "currency string, rate double, base_currency string, "
                                                             "timestamp string")
    overwrite_rate_dataset(good, target)
    bad = spark.createDataFrame([("EUR", None, "USD", "2")], good.schema)
    with pytest.raises(ValueError):
        overwrite_rate_dataset(bad, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("EUR", 0.9, "USD", "1")]
    newer = spark.createDataFrame([("GBP", 0.8, "USD", "3")], good.schema)
    overwrite_rate_dataset(newer, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("GBP", 0.8, "USD", "3")]


def test_watchlist_filter_reaches_the_scan(spark):
    path = os.path.join(storage.new_run_folder(spark, "watchlist-plan"), f"rates-{uuid.uuid4().hex}")
    spark.createDataFrame([("EUR", 0.9, "USD", "1"), ("eur", 0.9, "USD", "1"), ("CHF", 0.8, "USD", "1")],
                          "currency string, rate double, base_currency string, timestamp string").write.parquet(path)
    df = rp.watchlist_rows(spark.read.parquet(path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(currency" in plan or "PushedFilters: [IsNotNull(currency), In(currency" in plan
    assert [r.currency for r in df.collect()] == ["EUR"]
    assert df.where(F.col("currency") == "CHF").count() == 0


def test_ingest_options(spark):
    from fxsales.plans.rates import ingest_rates
    run = storage.new_run_folder(spark, "ingest-options")
    df = _payloads(spark, ['{"rates":{"EUR":0.9,"CHF":0.8}}', '{"timestamp":5,"rates":{"eur":1.1}}'])
    ingest_rates(df, f"{run}/rates", f"{run}/rejected", currencies=["EUR"], missing_timestamp=None)
    assert [tuple(r) for r in spark.read.parquet(f"{run}/rates").collect()] == [(1, "EUR", 0.9, "USD", None)]
    with pytest.raises(ValueError):
        ingest_rates(_payloads(spark, ['{"rates":{}}']), f"{run}/rates", f"{run}/rejected",
                     allow_empty=False)
    assert spark.read.parquet(f"{run}/rates").count() == 1
    ingest_rates(_payloads(spark, ['{"rates":{}}']), f"{run}/rates", f"{run}/rejected")
    assert spark.read.parquet(f"{run}/rates").count() == 0
