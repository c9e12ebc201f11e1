"""Converted payments and correlated returns, against pandas."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd

from fxsales.operators import rate_history as rh
from fxsales.plans import rates


def test_payments_get_the_rate_in_force(spark, tables_dir):
    payments = pd.read_parquet(f"{tables_dir}/payments.parquet")
    found = rates.rates_history_asof(spark, tables_dir).toPandas().set_index("payment_id")
    assert len(found) == len(payments)
    history = rates.rates_history_merge(spark, tables_dir).where("base_currency = 'USD'").toPandas()
    for currency, paid in payments.groupby("currency"):
        own = history[history["currency"] == currency].sort_values("snapshot_ts")
        at = np.searchsorted(own["snapshot_ts"].to_numpy("datetime64[us]"), paid["paid_at"].to_numpy("datetime64[us]"), "right") - 1
        rate = np.where(at >= 0, own["rate"].to_numpy()[at], np.nan) if len(own) else np.full(len(paid), np.nan)
        got = found.loc[paid["payment_id"]]
        np.testing.assert_allclose(got["rate"].to_numpy(float), rate)
        np.testing.assert_allclose(got["amount_usd"].to_numpy(float), paid["amount"].to_numpy(float) / rate)


def test_payments_without_a_rate(spark):
    day = lambda n, hour=0: datetime(2024, 1, n, hour)
    usd = spark.createDataFrame([("EUR", day(2, 5), 0.5), ("EUR", day(2, 9), 0.0), ("EUR", day(4), 2.0)],
                                "currency string, snapshot_ts timestamp, rate double")
    payments = spark.createDataFrame(
        [(1, "EUR", day(1), 1.0), (2, "EUR", day(2, 5), 1.0), (3, "EUR", day(3), 1.0), (4, "EUR", day(9), -3.0),
         (5, None, day(9), 1.0), (6, "XXX", day(9), 1.0), (7, "EUR", day(9), None), (8, "EUR", day(9), float("nan"))],
        "payment_id int, currency string, paid_at timestamp, amount double")
    found = {r.payment_id: (r.rate, r.amount_usd) for r in rh.convert_payments(payments, usd).collect()}
    assert found == {1: (None, None), 2: (0.5, 2.0), 3: (0.0, None), 4: (2.0, -1.5), 5: (None, None), 6: (None, None),
                     7: (2.0, None), 8: (2.0, None)}


def test_correlations(spark, tables_dir):
    changes = rates.rates_day_change(spark, tables_dir).toPandas()
    changes = changes[(changes["close"] > 0) & (changes["prev_close"] > 0)]
    changes["r"] = np.log(changes["close"] / changes["prev_close"])
    found = rates.rates_correlation(spark, tables_dir).collect()
    assert len(found) == 28
    for row in found:
        a, b = (changes[changes["currency"] == c] for c in (row.currency_a, row.currency_b))
        both = a.merge(b, on=["day", "prev_day"])
        assert row.currency_a < row.currency_b and row.n_days == len(both)
        assert abs(row.correlation - both["r_x"].corr(both["r_y"])) < 1e-9
