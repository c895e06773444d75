"""Physical-plan checks: column pruning, pushed filters, no Python in JVM-only jobs."""

import re

import pytest

from retailspark.operators import basket
from retailspark.operators.demand import segment_traffic
from retailspark.plans import customers, demand, reports
from retailspark.plans.cleaning import described_lines, stored_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> set[str]:
    cols = set()
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols |= {c.split(":")[0] for c in schema.split(",") if c}
    return cols


@pytest.mark.parametrize("job, allowed", [
    (customers.rfm_table, {"InvoiceNo", "InvoiceDate", "CustomerID", "Quantity", "UnitPrice"}),
    (reports.top_countries_table, {"Country", "Quantity", "UnitPrice"}),
    (reports.late_rows_table, {"landed_date", "InvoiceDate", "InvoiceNo"}),
])
def test_scans_read_only_needed_columns(spark, small, job, allowed):
    plan = _plan(job(spark, small))
    assert _read_columns(plan) <= allowed, _read_columns(plan)


@pytest.mark.parametrize("job", [customers.customer_profile_table, customers.rfm_table, demand.net_demand_table,
                                 reports.monthly_growth_table, reports.audit_table])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_late_rows_filter_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F
    df = reports.late_rows_table(spark, small).filter(F.col("landed_date") >= "2023-01-01")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", _plan(df))
    assert any("GreaterThanOrEqual(landed_date" in p for p in pushed), pushed


def test_invoice_order_is_split_by_customer_and_day(spark, small):
    # Invoices are ordered within (customer, day); only the per-day summary,
    # bounded by the number of days, is ordered per customer.
    plan = _plan(customers.purchase_gap_table(spark, small))
    keys = [{k.split("#")[0].strip() for k in ks.split(",")}
            for ks in re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)]
    assert {"CustomerID", "_day"} in keys


def test_a_small_lookup_of_descriptions_is_broadcast(spark, small):
    plan = described_lines(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_baskets_are_built_in_one_shuffle(spark, small):
    lines = stored_lines(spark, small)
    assert basket.baskets(lines)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_lines_shrink_to_invoices_before_they_meet_segments(spark):
    lines = spark.sql("SELECT TIMESTAMP_NTZ'2023-01-02 10:00:00' InvoiceDate, id % 2 CustomerID, string(id % 6) InvoiceNo FROM range(600)")
    traffic = segment_traffic(lines, spark.sql("SELECT 1L CustomerID, 0 cluster"), [0, 1])
    assert sorted((r["cluster"], r["invoices"]) for r in traffic.collect()) == [(0, 3), (1, 0)]
    joined = traffic._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    assert joined.splitlines()[1].split("- ")[1].startswith("Aggregate [")
