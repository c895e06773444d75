import datetime as dt

from retailspark.operators.reporting import dashboard_cube

LINES = [
    ("1", "A", 2, dt.datetime(2023, 1, 5), 7, "France", 4.0),
    ("1", "B", 1, dt.datetime(2023, 1, 5), 7, "Spain", 1.0),
    ("2", "A", 3, dt.datetime(2023, 2, 5), 7, "France", 6.0),
    ("3", "A", 1, dt.datetime(2023, 2, 6), 0, "France", 2.0),
]
COLUMNS = "InvoiceNo string, StockCode string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long, Country string, total_spend double"


def test_totals_count_an_invoice_and_a_customer_once(spark):
    cells = {(r.month and r.month.month, r.Country, r.StockCode): r for r in dashboard_cube(spark.createDataFrame(LINES, COLUMNS)).collect()}
    total = cells[None, None, None]
    assert (total.sales, total.units, total.invoices, total.customers, total.growth) == (13.0, 7, 3, 1, None)
    assert (cells[1, None, None].invoices, cells[1, "Spain", None].invoices) == (1, 1)
    assert cells[2, "France", "A"].growth == 1.0 and cells[2, "France", "A"].customers == 1
    assert len(cells) == 18


def test_lines_are_not_copied_for_every_subtotal_before_a_shuffle(spark, capsys):
    dashboard_cube(spark.createDataFrame(LINES, COLUMNS)).explain()
    assert "Expand" not in capsys.readouterr().out
