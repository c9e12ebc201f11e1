"""Current-state merging, repeats and validation on small made-up order lines."""

from __future__ import annotations

import datetime as dt
import itertools

from fxsales.operators import order_lines as ol
from fxsales.plans.sales import merge_order_lines
from fxsales.sources import storage

SCHEMA = ("orderNumber bigint, orderLineNumber int, productCode string, customerNumber bigint, "
          "employeeNumber bigint, officeCode int, orderDateId int, requiredDateId int, shippedDateId int, "
          "quantityOrdered int, priceEach double, status string, source_file string, landed_at timestamp")


def _row(order, line, qty, file, day, status="Shipped", price=10.0):
    return (order, line, "K1", 1, 2, 3, 10, 20, None, qty, price, status, file, dt.datetime(2024, 1, day))


ROWS = [_row(1, 1, 5, "a.csv", 1), _row(1, 1, 6, "b.csv", 2), _row(1, 1, 7, "c.csv", 2),
        _row(1, 2, 1, "a.csv", 1), _row(1, 2, 1, "a.csv", 1), _row(2, 1, 9, "b.csv", 3, "In Process"),
        _row(2, 1, 8, "a.csv", 1)]


def _state(df):
    return sorted((r.orderNumber, r.orderLineNumber, r.quantityOrdered) for r in df.collect())


def test_latest_version_wins(spark):
    current = ol.current_lines(spark.createDataFrame(ROWS, SCHEMA))
    assert _state(current) == [(1, 1, 7), (1, 2, 1), (2, 1, 9)]


def test_merge_is_order_and_split_independent_and_idempotent(spark):
    expected = [(1, 1, 7), (1, 2, 1), (2, 1, 9)]
    for split in ([ROWS], [ROWS[:3], ROWS[3:]], [[r] for r in ROWS]):
        for batches in itertools.islice(itertools.permutations(split), 3):
            root = f"{storage.new_run_folder(spark, 'merge-test')}/current"
            for batch in batches:
                merge_order_lines(spark, root, spark.createDataFrame(batch, SCHEMA))
            stored = merge_order_lines(spark, root, spark.createDataFrame(batches[-1], SCHEMA))
            assert _state(stored) == expected


def test_exact_repeats_keep_nan_and_null_together(spark):
    rows = [_row(1, 1, 5, "a.csv", 1, price=float("nan")), _row(1, 1, 5, "a.csv", 1, price=float("nan")),
            _row(1, 1, None, "a.csv", 1), _row(1, 1, None, "a.csv", 1), _row(1, 1, None, "b.csv", 1)]
    counts = sorted(r.n_copies for r in ol.exact_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert counts == [1, 2, 2]


def test_validation_lists_every_broken_rule(spark):
    lines = spark.createDataFrame([
        (1, 1, "K1", 1, 2, 3, 10, 20, 5, 0, float("nan"), "shipped", "a.csv", dt.datetime(2024, 1, 1)),
        (2, 1, "ZZ", 9, 2, 3, 9999, 20, None, None, 1.0, None, "a.csv", dt.datetime(2024, 1, 1)),
        (3, 1, "K1", 1, 2, 3, 10, 20, 12, 4, 1.0, "Shipped", "a.csv", dt.datetime(2024, 1, 1))], SCHEMA)
    products = spark.createDataFrame([("K1",)], "productCode string")
    customers = spark.createDataFrame([(1,)], "customerNumber bigint")
    calendar = spark.createDataFrame([(10,)], "dateId int")
    got = {r.orderNumber: r.reasons for r in ol.with_reasons(lines, products, customers, calendar).collect()}
    assert got[1] == ["status_unknown", "quantity_nonpositive", "price_null", "shipped_before_order"]
    assert got[2] == ["status_null", "quantity_null", "product_unknown", "customer_unknown", "date_outside"]
    assert got[3] == []
