"""Churn risk: measures against pandas, and the fit by what marks the greatest likelihood."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fxsales.operators import churn
from fxsales.plans import sales
from fxsales.sources import storage
from tests.frames import assert_same_rows, spark_frame


def plain_measures(orders, day):
    known = orders[orders["orderDateId"] <= day].groupby("customerNumber")["orderDateId"]
    found = pd.DataFrame({"recency_days": day - known.max(), "n_orders_365": known.apply(lambda d: int((d > day - 365).sum())),
                          "tenure_days": day - known.min()}).reset_index()
    later = set(orders.loc[(orders["orderDateId"] > day) & (orders["orderDateId"] <= day + 90), "customerNumber"])
    return found, ~found["customerNumber"].isin(later).to_numpy()


def probabilities(found, terms):
    x = np.column_stack([np.ones(len(found)), found["recency_days"], np.log1p(found["n_orders_365"]), found["tenure_days"]]).astype(float)
    return x, 1 / (1 + np.exp(-x @ np.array([terms[t] for t in ("intercept", "recency_days", "n_orders_365", "tenure_days")])))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_churn_risk(spark, tables_dir, odd_tables_dir, scale):
    folder = tables_dir if scale == "sf0.01" else odd_tables_dir
    run = storage.new_run_folder(spark, "churn")
    stored = storage.materialize(sales.order_totals(spark, folder).select("customerNumber", "orderDateId"), run, "orders")
    actual, orders = sales.churn_risk(stored, run), spark_frame(stored)
    last_day = orders["orderDateId"].max()
    terms = {r.term: r.estimate for r in spark.read.parquet(f"{run}/model").collect()}
    known, lost = plain_measures(orders, last_day - 90)
    x, p = probabilities(known, terms)
    assert 0 < lost.sum() < len(lost)
    # at the greatest likelihood, and only there, the errors are at right angles to all measures
    assert np.all(np.abs(x.T @ (lost - p)) < 1e-6 * np.abs(x).sum(axis=0))
    expected, _ = plain_measures(orders, last_day)
    expected["lost_probability"] = probabilities(expected, terms)[1]
    assert_same_rows(spark_frame(actual), expected, sort_columns=["customerNumber"])
    report = spark.read.parquet(f"{run}/backtest").first()
    assert (report.n_customers, report.n_lost) == (len(lost), lost.sum()) and 0 < report.mean_squared_error < 0.5


@pytest.mark.parametrize("lost", ["recency_days > 50", "true", "false", "recency_days >= 50 AND (recency_days > 50 OR tenure_days > 150)"])
def test_no_probability_where_the_likelihood_has_no_maximum(spark, lost):
    known = spark.range(100).selectExpr("int(id) AS recency_days", "id * 7 % 11 AS n_orders_365", "int(id * 37 % 101 + 100) AS tenure_days")
    assert churn.fit(known.selectExpr("*", f"{lost} AS lost")) is None


def test_no_probability_for_dependent_measures_or_no_customers(spark):
    same = spark.range(50).selectExpr("int(id) AS recency_days", "id * 7 % 11 AS n_orders_365", "int(id) AS tenure_days", "id % 3 = 0 AS lost")
    assert churn.fit(same) is None and churn.fit(same.limit(0)) is None
    assert sales.churn_risk(spark.createDataFrame([], "customerNumber long, orderDateId int"), storage.new_run_folder(spark, "churn")).isEmpty()
