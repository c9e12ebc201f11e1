"""Price lists and order suggestions against plain Python versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from fxsales.functions.columns import WATCHLIST
from fxsales.operators import price_lists, receivables as rc
from fxsales.plans import rates, sales
from fxsales.sources import storage
from tests.frames import assert_same_rows, spark_frame


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_tables_dir):
    return tables_dir if request.param == "sf0.01" else odd_tables_dir


def test_price_lists_equal_a_walk_through_the_days(spark, folder):
    usd = spark_frame(rates._usd(spark, folder).select("currency", "snapshot_ts", "rate"))
    odd = spark_frame(rates.rates_outliers(spark, folder))
    flagged = set(zip(odd["currency"], odd["snapshot_ts"]))
    usd = usd[[c in WATCHLIST and r > 0 and (c, t) not in flagged for c, t, r in usd.itertuples(index=False)]]
    products, expected = pd.read_parquet(f"{folder}/products.parquet"), []
    for currency, rows in usd.sort_values("snapshot_ts").groupby("currency"):
        lists = []
        for day, rate in rows.groupby(rows["snapshot_ts"].dt.date)["rate"].last().items():
            if not lists or abs(rate - lists[-1][1]) > 0.05 * lists[-1][1]:
                lists.append((day, rate))
        for (day, rate), (end, _) in zip(lists, lists[1:] + [(None, None)]):
            end = end and end - dt.timedelta(days=1)
            expected += [(currency, day, end, code, rate, msrp * rate) for code, msrp in zip(products["productCode"], products["MSRP"])]
    assert len(expected) > 8 * len(products)
    assert_same_rows(spark_frame(sales.product_price_lists(spark, folder)),
                     pd.DataFrame(expected, columns=["currency", "valid_from", "valid_to", "productCode", "rate", "price"]),
                     sort_columns=["currency", "valid_from", "productCode"])


def test_slow_drift_renews_a_price_list(spark):
    by_day = [100, 102, 104, 106, 108, 110, 0, 300, 112]  # a rate of 0 and an outlier among them
    rows = [("EUR", dt.datetime(2024, 1, d, 12), float(r)) for d, r in enumerate(by_day, 1)] + [("CHF", dt.datetime(2024, 1, 1), 1.0)]
    usd = spark.createDataFrame(rows, "currency string, snapshot_ts timestamp, rate double")
    day = lambda d: dt.date(2024, 1, d)
    found = price_lists.list_rates(usd, threshold=0.05, outlier_threshold=0.5).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("EUR", day(1), day(3), 100.0), ("EUR", day(4), day(8), 106.0), ("EUR", day(9), None, 112.0)]


def plain_suggestions(payments, orders, calendar):
    known = set(orders["orderNumber"])
    customer = dict(zip(orders["orderNumber"], orders["customerNumber"]))
    paid, currencies = {}, set()
    for p in payments.itertuples():
        if p.orderNumber in known:
            paid[p.orderNumber] = paid.get(p.orderNumber, 0.0) + (0.0 if pd.isna(p.amount_usd) else p.amount_usd)
            currencies.add((customer[p.orderNumber], p.currency))
    ordered = dict(zip(calendar["dateId"], pd.to_datetime(calendar["fullDate"]).dt.date))
    unpaid = [(o.orderNumber, o.customerNumber, ordered[o.orderDateId], o.billed - paid.get(o.orderNumber, 0.0))
              for o in orders.itertuples() if o.orderDateId in ordered]
    unpaid = [o for o in unpaid if o[3] > 0]
    rows = []
    for p in payments.itertuples():
        if p.orderNumber in known or pd.isna(p.amount_usd) or p.amount_usd <= 0 or p.currency is None:
            continue
        near = sorted((round(abs(p.amount_usd - value), 6), number, value) for number, who, day, value in unpaid
                      if abs(p.amount_usd - value) <= 0.01 * p.amount_usd and day <= p.paid_at.date() and (who, p.currency) in currencies)
        rows += [(p.payment_id, k, number, value, abs(p.amount_usd - value)) for k, (_, number, value) in enumerate(near[:3], 1)]
    return pd.DataFrame(rows, columns=["payment_id", "rank", "orderNumber", "open_value", "difference"])


def test_order_suggestions_equal_brute_force(spark, folder):
    run = storage.new_run_folder(spark, "suggestions")
    orders, payments = sales._orders_and_payments(spark, folder, run)
    expected = plain_suggestions(spark_frame(payments), spark_frame(orders), pd.read_parquet(f"{folder}/calendar_days.parquet"))
    found = spark_frame(sales.payment_order_suggestions(spark, folder))
    assert len(expected)
    assert_same_rows(found, expected, sort_columns=["payment_id", "rank"])


def test_payments_without_a_suggestion_are_stored_apart(spark):
    # orders and payments made up for this test: order 1 is half paid, 2 to 6 are alike
    orders = spark.createDataFrame([(1, 7, 1, 200.0)] + [(n, 7, 2, 50.0) for n in range(2, 7)],
                                   "orderNumber long, customerNumber long, orderDateId int, billed double")
    calendar = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "dateId int, fullDate date")
    first, second = dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2)
    payments = spark.createDataFrame(
        [(1, 1, "EUR", first, 100.0), (2, 90, "EUR", first, 100.9), (3, 91, "EUR", second, 50.0), (4, 92, "EUR", first, 50.0),
         (5, 93, "GBP", second, 50.0), (6, 94, "EUR", second, -50.0), (7, 95, None, second, 50.0), (8, 96, "EUR", second, None)],
        "payment_id long, orderNumber long, currency string, paid_at timestamp, amount_usd double")
    run = storage.new_run_folder(spark, "suggestions")
    found = sales.suggest_orders(orders, payments, calendar, run).orderBy("payment_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(2, 1, 1), (3, 1, 2), (3, 2, 3), (3, 3, 4)]
    assert {r.payment_id for r in spark.read.parquet(f"{run}/unexplained").collect()} == {4, 5, 7}
    assert rc.stray_payments(payments, orders).count() == 5
