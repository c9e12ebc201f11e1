"""Regression pieces on hand-checkable inputs."""

from __future__ import annotations

import math

import pytest

from fxsales.operators import regression as reg
from fxsales.sources import storage

LINE_SCHEMA = ("orderNumber bigint, orderLineNumber int, productCode string, employeeNumber bigint, "
               "quantityOrdered int, priceEach double, status string")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _fit_all(df):
    kept = reg.with_total(reg.kept_rows(df))
    indexer = reg.fit_indexer(kept)
    asm = reg.assembler()
    model = reg.fit_regression(asm.transform(indexer.transform(kept)))
    return indexer, model


def test_eight_row_plane(spark):
    rows = [(i, 1, "P", 1, q, p, s) for i, (q, p, s) in enumerate(
        (q, p, s) for q in (10, 20) for p in (50.0, 100.0) for s in ("Cancelled", "Shipped"))]
    indexer, model = _fit_all(_lines(spark, rows))
    assert list(indexer.labels) == ["Cancelled", "Shipped"]
    coefs = model.coefficients.toArray()
    assert coefs[0] == pytest.approx(75, abs=1e-6) and coefs[1] == pytest.approx(15, abs=1e-6)
    assert coefs[2] == pytest.approx(0, abs=1e-6)
    assert model.intercept == pytest.approx(-1125, abs=1e-6)
    scored = model.transform(reg.assembler().transform(indexer.transform(reg.with_total(_lines(spark, rows)))))
    assert reg.rmse_row(scored).first()["rmse"] == pytest.approx(125, abs=1e-6)


def test_vocabulary_order_by_count_then_code_point(spark):
    statuses = ["b", "b", "a", "a", "c", "c", "c", "B"]
    df = _lines(spark, [(i, 1, "P", 1, 1, 1.0, s) for i, s in enumerate(statuses)])
    vocab = {r.status: r.status_index for r in reg.status_vocabulary(reg.kept_rows(df)).collect()}
    assert vocab == {"c": 0.0, "a": 1.0, "b": 2.0, "B": 3.0}
    assert list(reg.fit_indexer(reg.kept_rows(df)).labels) == ["c", "a", "b", "B"]


def test_constant_feature_gets_zero(spark):
    rows = [(i, 1, "P", 1, q, p, "Shipped") for i, (q, p) in enumerate([(1, 2.0), (2, 3.0), (3, 7.0), (4, 1.0)])]
    _, model = _fit_all(_lines(spark, rows))
    assert model.coefficients.toArray()[2] == 0.0


def test_kept_rows_drop_nulls_and_nan(spark):
    rows = [(1, 1, "P", 1, 1, 1.0, None), (2, 1, "P", 1, None, 1.0, "S"), (3, 1, "P", 1, 1, float("nan"), "S"),
            (4, 1, "P", 1, 1, None, "S"), (5, 1, "P", 1, 0, 2.0, "S"), (6, 1, "P", 1, -1, 2.0, "S")]
    kept = reg.kept_rows(_lines(spark, rows))
    assert sorted(r.orderNumber for r in kept.collect()) == [5, 6]


def test_empty_training_set_raises(spark):
    df = reg.assembler().transform(reg.with_total(_lines(spark, [(1, 1, "P", 1, 1, 1.0, "S")]).where("false"))
                                   .withColumn("status_index", reg.F.lit(0.0)))
    with pytest.raises(ValueError):
        reg.fit_regression(df)


def test_split_bucket_is_stable_and_disjoint(spark):
    rows = [(i, i % 18 + 1, f"K{i % 7}", None if i % 5 == 0 else 1000 + i, 1, 1.0, "S") for i in range(2000)]
    df = reg.with_bucket(_lines(spark, rows))
    once = {(r.orderNumber, r.orderLineNumber): r.bucket for r in df.collect()}
    again = {(r.orderNumber, r.orderLineNumber): r.bucket for r in reg.with_bucket(_lines(spark, rows).repartition(7)).collect()}
    assert once == again
    sides = df.groupBy("side").count().collect()
    assert sum(r["count"] for r in sides) == 2000
    share = {r.side: r["count"] for r in sides}["train"] / 2000
    assert 0.75 < share < 0.85


def test_split_bucket_value(spark):
    import hashlib
    row = (15330, 1, "007", None, 1, 1.0, "S")
    got = reg.with_bucket(_lines(spark, [row])).first().bucket
    digest = hashlib.md5("42|15330|1|007|".encode()).hexdigest()
    assert got == int(digest[:8], 16) % 100


def test_saved_model_scores_like_the_fitted_one(spark):
    rows = [(i, 1, "P", 1, (i % 9) + 1, 10.0 + (i % 13), ["A", "B", "C"][i % 3]) for i in range(300)]
    df = _lines(spark, rows)
    model = reg.fit_sales_model(reg.with_total(reg.kept_rows(df)))
    path = f"{storage.new_run_folder(spark, 'model-test')}/model"
    reg.save_model(model, path)
    reg.save_model(model, path)
    loaded = reg.load_model(path)
    assert loaded.terms() == model.terms() and loaded.vocabulary() == model.vocabulary()
    extra = _lines(spark, [(999, 1, "P", 1, 2, 11.0, "Z"), (998, 1, "P", 1, 2, 11.0, "A")])
    before = {r.orderNumber: r.prediction for r in reg.score(model, df.unionByName(extra)).collect()}
    after = {r.orderNumber: r.prediction for r in reg.score(loaded, df.unionByName(extra)).collect()}
    assert 999 not in after and 998 in after
    assert all(math.isclose(before[k], after[k], rel_tol=1e-12) for k in after)
