import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailspark.operators import cleaning, customers
from retailspark.schema import RAW_SCHEMA


def _raw(spark, rows):
    full = [(inv, code, "item " + code, q, dt.datetime.fromisoformat(ts), p, cust, "United Kingdom",
             dt.date.fromisoformat(ts[:10])) for inv, code, q, ts, p, cust in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Invoice lines made up for the test: a gap across midnight, two Decembers, a lone
# invoice, a cancellation and an anonymous buyer.
HAND = [
    ("1001", "10A", 2, "2010-12-01 23:00", 5.0, "1"),
    ("1001", "20B", 1, "2010-12-01 23:00", 10.0, "1"),
    ("1002", "10A", 4, "2010-12-02 01:00", 5.0, "1.0"),
    ("1003", "20B", 3, "2011-01-10 09:00", 10.0, "2"),
    ("1004", "10A", 1, "2011-02-01 10:00", 5.0, "3"),
    ("C1005", "10A", -1, "2011-02-11 09:00", 5.0, "3"),
    ("1006", "20B", 6, "2011-12-02 01:00", 10.0, "1"),
    ("1007", "10A", 9, "2011-12-09 12:00", 5.0, None),
]

EXPECTED = {
    1: dict(recency=365, frequency=3, monetary=100.0, is_first_time_buyer=0, mean_time_interval=365.0,
            mean_ticket_size=33.33, mean_quantity=4.33, mean_unique_item=1.33, freq_per_month=3.0,
            mean_spent_per_month=25.0),
    2: dict(recency=325, frequency=1, monetary=30.0, is_first_time_buyer=1, mean_time_interval=325.0,
            mean_ticket_size=30.0, mean_quantity=3.0, mean_unique_item=1.0, freq_per_month=1.0,
            mean_spent_per_month=30.0),
    3: dict(recency=9, frequency=2, monetary=0.0, is_first_time_buyer=0, mean_time_interval=9.0,
            mean_ticket_size=0.0, mean_quantity=0.0, mean_unique_item=1.0, freq_per_month=2.0,
            mean_spent_per_month=0.0),
}


def test_hand_profile(spark):
    lines = cleaning.drop_anonymous(cleaning.clean_invoices(_raw(spark, HAND)))
    got = {r["CustomerID"]: r.asDict() for r in customers.customer_profile(lines).collect()}
    assert set(got) == {1, 2, 3}
    for cid, want in EXPECTED.items():
        for k, v in want.items():
            assert got[cid][k] == pytest.approx(v), (cid, k)


def test_gap_across_midnight_is_zero_days(spark):
    lines = cleaning.drop_anonymous(cleaning.clean_invoices(_raw(spark, HAND)))
    gaps = {r["InvoiceNo"]: (r["seq"], r["gap_days"]) for r in customers.purchase_gaps(lines).collect()}
    assert gaps["1001"] == (1, None)
    assert gaps["1002"] == (2, 0)
    assert gaps["1006"] == (3, 365)


def test_gaps_match_a_plain_window_for_a_heavy_customer(spark):
    # One customer with many invoices on few days, next to light customers.
    rows = []
    for i in range(300):
        day = 1 + (i % 7)
        rows.append((f"9{i:04d}", "10A", 1, f"2011-03-{day:02d} {i % 24:02d}:{(i * 7) % 60:02d}", 1.0, "12000.0"))
    rows += [("8001", "10A", 1, "2011-03-02 10:00", 1.0, "5"), ("8002", "10A", 1, "2011-03-09 10:00", 1.0, "5")]
    lines = cleaning.drop_anonymous(cleaning.clean_invoices(_raw(spark, rows)))
    got = {r["InvoiceNo"]: (r["seq"], r["gap_days"]) for r in customers.purchase_gaps(lines).collect()}
    ordered = sorted(((dt.datetime.fromisoformat(ts), inv, cust) for inv, _, _, ts, _, cust in rows))
    want, last, seq = {}, {}, {}
    for ts, inv, cust in ordered:
        c = int(float(cust))
        seq[c] = seq.get(c, 0) + 1
        prev = last.get(c)
        want[inv] = (seq[c], None if prev is None else int((ts - prev).total_seconds() // 86400))
        last[c] = ts
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, small):
    from retailspark.sources.tables import read_invoice_lines
    raw = read_invoice_lines(spark, small)
    a = customers.customer_profile(cleaning.drop_anonymous(cleaning.clean_invoices(raw)))
    b = customers.customer_profile(cleaning.drop_anonymous(cleaning.clean_invoices(raw.repartition(13, "Country"))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_monetary_sums_to_identified_spend(spark, small):
    from retailspark.sources.tables import read_invoice_lines
    lines = cleaning.drop_anonymous(cleaning.clean_invoices(read_invoice_lines(spark, small)))
    total = lines.agg(F.sum("total_spend")).first()[0]
    assert customers.monetary(lines).agg(F.sum("monetary")).first()[0] == pytest.approx(total)
