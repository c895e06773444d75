from pyspark.sql import functions as F

from retailspark.operators import approx
from retailspark.operators.cleaning import customer_key
from retailspark.plans import reports
from retailspark.sources.tables import read_invoice_lines


def test_distinct_customers_within_stated_error(spark, odd):
    raw = read_invoice_lines(spark, odd)
    est = {r["day"]: r["customers"] for r in approx.approx_distinct_customers_daily(raw).collect()}
    exact = {r["day"]: r["n"] for r in raw.filter(customer_key("CustomerID").isNotNull())
             .groupBy(F.to_date("InvoiceDate").alias("day"))
             .agg(F.count_distinct(customer_key("CustomerID")).alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_spend_quartiles_within_rank_error(spark, odd):
    got = {r["q"]: r["value"] for r in reports.approx_spend_quantile_table(spark, odd).collect()}
    values = sorted(r[0] for r in reports.cleaned_lines(spark, odd).select("total_spend").collect())
    n = len(values)
    for q, v in got.items():
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1
