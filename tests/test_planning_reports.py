"""Forecasts, recommendations, receivables and profiles against plain numpy and pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fxsales.operators import forecast, profile, recommendations
from fxsales.plans import rates, sales, warehouse
from fxsales.plans.reference_sql import reference_sql
from fxsales.sources import storage
from tests.frames import assert_same_rows, duckdb_frame, spark_frame


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_tables_dir):
    return tables_dir if request.param == "sf0.01" else odd_tables_dir


def least_squares(t, season, y, wanted_t, wanted_season):
    """Predictions of a line with a constant per season, or None where the data leave them open."""
    design = lambda t, s: np.column_stack([t, *(np.asarray(s) == k for k in range(12))]).astype(float)
    x, new = design(t, season), design(wanted_t, wanted_season)
    rank = np.linalg.matrix_rank(x)
    if not len(x) or np.linalg.matrix_rank(np.vstack([x, new])) > rank:
        return None
    return new @ np.linalg.lstsq(x, y, rcond=None)[0]


def test_forecasts_equal_least_squares(spark, folder):
    current = spark_frame(sales.current(spark, folder, "productCode", "orderDateId", "quantityOrdered", "priceEach"))
    days, products = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("calendar_days", "products"))
    days["number"] = days["year"].astype(int) * 12 + days["month"].astype(int) - 1
    lines = current.merge(products[["productCode", "productLine"]], on="productCode").merge(
        days[["dateId", "number"]], left_on="orderDateId", right_on="dateId")
    lines["revenue"] = lines["quantityOrdered"] * lines["priceEach"]
    months, expected = np.array(sorted(set(days["number"]))), []
    for line, rows in lines.groupby("productLine"):
        y = rows.groupby("number")["revenue"].sum().reindex(months).fillna(0).to_numpy()
        t, future = months - months[-1], np.arange(1, 13)
        found = least_squares(t, months % 12, y, future, (months[-1] + future) % 12)
        old = t <= -12
        tested = least_squares(t[old], months[old] % 12, y[old], t[~old], months[~old] % 12)
        rmse = None if tested is None else float(np.sqrt(np.mean((tested - y[~old]) ** 2)))
        expected += [(line, int((months[-1] + k) // 12), int((months[-1] + k) % 12) + 1, found[k - 1], rmse) for k in future]
    assert_same_rows(spark_frame(sales.sales_forecast(spark, folder)),
                     pd.DataFrame(expected, columns=["productLine", "year", "month", "forecast", "rmse"]),
                     sort_columns=["productLine", "year", "month"])


@pytest.mark.parametrize("months, forecasts, errors", [(12, 0, 0), (13, 12, 0), (11, 0, 0), (24, 12, 0), (25, 12, 12)])
def test_forecasts_are_null_where_the_data_leave_them_open(spark, months, forecasts, errors):
    numbers = range(24288 - months + 1, 24289)
    rows = [("Trains", n, n - 24288, n % 12, float(n % 12 + 3 * n)) for n in numbers]
    history = spark.createDataFrame(rows, "productLine string, number int, t int, season int, revenue double")
    found = forecast.forecast(history).collect()
    assert len(found) == 12
    assert (sum(r.forecast is not None for r in found), sum(r.rmse is not None for r in found)) == (forecasts, errors)
    assert all(abs(r.forecast - (r.month - 1 + 3 * (r.year * 12 + r.month - 1))) < 1e-5 for r in found if r.forecast is not None)


def test_recommendations_equal_brute_force(spark, folder):
    current = duckdb_frame(reference_sql("order_lines_upsert"), folder)
    codes = sorted(pd.read_parquet(f"{folder}/products.parquet")["productCode"])
    has = pd.crosstab(current["customerNumber"], current["productCode"]).reindex(columns=codes, fill_value=0).clip(upper=1)
    x = has.to_numpy(dtype=float)
    both, size = x.T @ x, np.maximum(x.sum(axis=0), 1)
    scores = np.where(x > 0, 0, x @ (both / np.sqrt(np.outer(size, size))))
    expected = {}
    for customer, row in zip(has.index, scores):
        best = sorted((-round(s, 9), c, s) for s, c in zip(row, codes) if s > 0)[:5]
        if best:
            expected[customer] = best
    found = {}
    for r in sales.customer_recommendations(spark, folder).orderBy("customerNumber", "rank").collect():
        found.setdefault(r.customerNumber, []).append(r)
    assert set(found) == set(expected)
    for customer, rows in found.items():
        assert [r["rank"] for r in rows] == list(range(1, len(expected[customer]) + 1))
        assert np.allclose([r.score for r in rows], [s for *_, s in expected[customer]], atol=1e-8)
        # sums in another order may round a tie the other way; then the codes are compared as sets
        if len({round(r.score, 7) for r in rows}) == len(rows):
            assert [r.productCode for r in rows][:-1] == [c for _, c, _ in expected[customer]][:-1]
    with pytest.raises(ValueError):
        recommendations.recommend(spark.createDataFrame([], "customerNumber long, productCode string"), list(map(str, range(9000))))


def test_receivables(spark, folder):
    lines = spark_frame(sales.current(spark, folder, "customerNumber", "orderDateId", "quantityOrdered", "priceEach", "status"))
    status = lines["status"].fillna("").str.replace(r"\s+", " ", regex=True).str.strip().str.lower()
    lines["billed"] = (lines["quantityOrdered"] * lines["priceEach"]).where(~status.isin(["cancelled", "canceled"]))
    orders = lines.groupby("orderNumber").agg(customerNumber=("customerNumber", "min"), day=("orderDateId", "min"), billed=("billed", "sum")).reset_index()
    payments = spark_frame(rates.rates_history_asof(spark, folder)).merge(
        pd.read_parquet(f"{folder}/payments.parquet")[["payment_id", "orderNumber"]].drop_duplicates(), on="payment_id")
    orders = orders.merge(payments.groupby("orderNumber")["amount_usd"].sum().rename("paid").reset_index(), how="left", on="orderNumber").fillna({"paid": 0.0})
    orders["age_band"] = pd.cut(orders["day"].max() - orders["day"], [-1, 30, 60, 90, 10**9], labels=["0-30", "31-60", "61-90", "over 90"]).astype(str)
    expected = orders.groupby(["customerNumber", "age_band"]).agg(n_orders=("billed", "size"), billed=("billed", "sum"), paid=("paid", "sum")).reset_index()
    expected["paid_share"] = (expected["paid"] / expected["billed"]).where(expected["billed"] != 0)
    assert_same_rows(spark_frame(sales.order_receivables(spark, folder)), expected, sort_columns=["customerNumber", "age_band"])


def test_unmatched_payments_are_stored_apart(spark):
    path = f"{storage.new_run_folder(spark, 'unmatched')}/payments"
    orders = spark.createDataFrame([(1, 7, 100, 50.0), (2, 7, 20, 0.0)], "orderNumber long, customerNumber long, orderDateId int, billed double")
    payments = spark.createDataFrame([(1, 1, 60.0), (2, 1, -20.0), (3, 1, None), (4, 9, 5.0), (5, 9, None)],
                                     "payment_id long, orderNumber long, amount_usd double")
    report = sales.reconcile_payments(orders, payments, path).orderBy("age_band").collect()
    assert [tuple(r) for r in report] == [(7, "0-30", 1, 50.0, 40.0, 0.8), (7, "61-90", 1, 0.0, 0.0, None)]
    assert {(r.payment_id, r.reason) for r in spark.read.parquet(path).collect()} == {
        (3, "not convertible"), (4, "unknown order"), (5, "unknown order")}


def test_profiles(spark, folder):
    found = {(r.table_name, r.column_name): r for r in warehouse.warehouse_profile(spark, folder).collect()}
    assert len(found) == sum(len(spark.read.parquet(f"{folder}/{t}.parquet").columns) for t in warehouse.PROFILED_TABLES)
    for table in warehouse.PROFILED_TABLES:
        sql = "SELECT count(*) AS n_rows, count({0}) AS filled, count(DISTINCT {0}) AS n_distinct, {1} FROM {2}"
        for field in spark.read.parquet(f"{folder}/{table}.parquet").schema:
            name, kind, row = field.name, field.dataType.typeName(), found[table, field.name]
            number, text, time = kind in ("long", "integer", "double"), kind == "string", kind in ("timestamp", "date")
            value = f"CASE WHEN NOT isnan({name}) THEN {name} END" if kind == "double" else name
            more = (f"min({value}) AS low, max({value}) AS high" if number or time else f"max(length({name})) AS low, NULL AS high" if text else "NULL AS low, NULL AS high")
            e = duckdb_frame(sql.format(name, more, f"read_parquet('{folder}/{table}.parquet')"), folder).iloc[0]
            assert (row.n_rows, row.n_null, row.n_distinct) == (e.n_rows, e.n_rows - e.filled, e.n_distinct), (table, name)
            got = (row.min_number, row.max_number) if number else (row.max_length, None) if text else (row.min_time, row.max_time)
            stamp = lambda v: None if pd.isna(v) else pd.Timestamp(v).tz_localize(None) if time else float(v)
            assert tuple(map(stamp, got)) == tuple(map(stamp, (e.low, e.high))), (table, name)


def test_profile_of_odd_numbers(spark):
    rows = [(0.0, True), (-0.0, None), (float("nan"), True), (float("nan"), False), (None, True)]
    number, flag = profile.column_profiles(spark.createDataFrame(rows, "a double, b boolean"), "t").collect()
    assert tuple(number)[2:] == (5, 1, 2, 2, None, 0.0, 0.0, None, None)
    assert tuple(flag)[2:] == (5, 1, 0, 2, None, None, None, None, None)
    empty = profile.column_profiles(spark.createDataFrame([], "a double, b string"), "t").collect()
    assert [tuple(r)[2:6] for r in empty] == [(0, 0, 0, 0)] * 2


def test_users_can_only_read(spark):
    spark.createDataFrame([(1,), (2,)], "a int").createOrReplaceTempView("few_rows")
    statements = {  # whether it is accepted, and the number of rows
        "SELECT * FROM few_rows;": (True, 2), "-- a comment\nSHOW TABLES LIKE 'few_rows'": (True, 1), "/* x */ describe few_rows": (True, 1),
        "EXPLAIN SELECT * FROM few_rows": (True, 1), "SELECT * FROM no_such_table": (True, None), "DESCRIBE no_such_table": (True, None),
        "SELECT 'java_method(' AS a": (True, 1), "VALUES (1), (2)": (True, 2),
        "SELECT java_method('java.lang.System', 'setProperty', 'made.up', 'x')": (False, None),
        "SELECT * FROM few_rows WHERE reflect('java.lang.System', 'setProperty', 'made.up', 'x') = ''": (False, None),
        "SELECT (SELECT try_reflect('java.lang.System', 'setProperty', 'made.up', 'x'))": (False, None),
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'setProperty', 'made.up', 'x')": (False, None),
        "DROP VIEW few_rows": (False, None), "/* a /* b */ SHOW */ DROP VIEW few_rows": (False, None),
        "SELECT 1) ; DROP VIEW few_rows; SELECT * FROM (SELECT 1": (False, None), "SET spark.sql.ansi.enabled = false": (False, None),
        "SELECT count(*) AS n FROM few_rows": (True, 1)}
    found = warehouse.answer_statements(spark, list(statements)).orderBy("statement_no").collect()
    assert dict(zip(statements, ((r.accepted, r.n_rows) for r in found))) == statements
    assert spark.sparkContext._jvm.System.getProperty("made.up") is None
