"""Skew-safe ranking and running sums against a direct computation, with one very hot key."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from fxsales.operators.ranking import global_row_number, running_sum_by_key


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rnd.randint(2, 60)
        rows.append((key, rnd.randint(1, 400), i, float(rnd.randint(-5, 100))))
    return spark.createDataFrame(rows, "k long, d int, o long, v double"), pd.DataFrame(rows, columns=["k", "d", "o", "v"])


def test_running_sum_matches_cumsum(spark):
    df, pdf = _data(spark)
    got = running_sum_by_key(df, "k", ["d", "o"], "v", "run", "seq", partitions=9).toPandas()
    pdf = pdf.sort_values(["k", "d", "o"])
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    pdf["seq"] = pdf.groupby("k").cumcount() + 1
    merged = got.merge(pdf, on="o", suffixes=("", "_exp"))
    assert len(merged) == 3000
    assert (merged["seq"] == merged["seq_exp"]).all()
    assert ((merged["run"] - merged["run_exp"]).abs() < 1e-6).all()


def test_global_row_number_is_a_permutation_in_order(spark):
    df, pdf = _data(spark)
    got = global_row_number(df, [F.col("d").desc(), F.col("o").asc()], "rank", partitions=7, total_name="n").toPandas()
    expected = pdf.sort_values(["d", "o"], ascending=[False, True]).reset_index(drop=True)
    expected["rank_exp"] = range(1, len(expected) + 1)
    merged = got.merge(expected[["o", "rank_exp"]], on="o")
    assert (merged["rank"] == merged["rank_exp"]).all()
    assert (got["n"] == 3000).all()
