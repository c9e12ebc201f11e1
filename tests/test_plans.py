"""Plan checks: pruned scans, no Python on report paths, no shuffle in projections."""

from __future__ import annotations

import re

import pytest

from fxsales.plans import landing, sales, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_columns(plan: str, table: str) -> list[set[str]]:
    out = []
    for line in plan.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            out.append(set(re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1).replace("#", " ").split(",")))
    return out


@pytest.mark.parametrize("query", [training.sales_total, training.sales_drop_ids, training.train_test_split])
def test_projections_have_no_python_and_no_key_shuffle(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    assert "EvalPython" not in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [sales.sales_by_month, sales.sales_by_status, sales.order_totals, sales.sales_cube,
                                   sales.top_customers, sales.late_shipments, sales.price_vs_msrp,
                                   sales.customer_running_revenue, landing.sales_csv_scan])
def test_reports_stay_in_the_jvm(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    scans = _scan_columns(_plan(sales.approx_distinct_customers_monthly(spark, tables_dir)), "order_lines")
    assert scans
    for cols in scans:
        assert {c.split()[0] for c in cols} <= {"customerNumber", "orderDateId"}


def test_reports_on_current_lines_read_only_their_columns(spark, tables_dir):
    scans = _scan_columns(_plan(sales.sales_by_month(spark, tables_dir)), "order_lines")
    assert scans and all({c.split()[0] for c in cols} == {
        "orderNumber", "orderLineNumber", "landed_at", "source_file", "orderDateId", "quantityOrdered", "priceEach"}
        for cols in scans)


def test_lines_are_not_shuffled_to_index_statuses(spark, tables_dir):
    assert "Exchange" not in _plan(training.status_index(spark, tables_dir)).replace("Exchange RoundRobin", "")


def test_user_sql_only_reads_and_is_capped(spark):
    from fxsales.plans.warehouse import answer_statements, publish
    publish(spark.range(6000), "cap_test")
    statements = ["SELECT * FROM cap_test; ", "SELECT id FROM cap_test WHERE id < 7 -- few", "DROP TABLE cap_test",
                  "SELECT 1); DROP TABLE cap_test; SELECT (1", "BEGIN DROP TABLE cap_test; END",
                  "EXECUTE IMMEDIATE 'DROP TABLE cap_test'", "SELECT count(*) FROM cap_test"]
    found = answer_statements(spark, statements).orderBy("statement_no").collect()
    assert [r.n_rows for r in found] == [5000, 7, None, None, None, None, 1]


def test_current_lines_reduce_before_the_shuffle(spark, tables_dir):
    plan = _plan(sales.order_totals(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_late_shipment_filter_reaches_the_scan(spark, tables_dir):
    from fxsales.sources import storage
    path = f"{storage.new_run_folder(spark, 'plan-test')}/current"
    sales.current(spark, tables_dir).write.parquet(path)
    from fxsales.operators.sales_reports import late_shipments
    df = late_shipments(spark.read.parquet(path))
    formatted = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", formatted).group(1)
    assert "IsNotNull(shippedDateId)" in pushed


def test_file_audit_parses_each_line_once(spark, tables_dir):
    plan = _plan(landing.landing_file_audit(spark, tables_dir))
    # one scan parses the lines, the other counts them
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bline#", plan)) == 1
