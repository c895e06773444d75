import datetime as dt
import os

from pyspark.sql import functions as F

from retailspark.plans.cleaning import cleaned_lines
from retailspark.plans.landing import daily_landing_load
from retailspark.sources import landing
from retailspark.sources.tables import read_invoice_lines


def test_daily_load_restart_equals_uninterrupted_run(spark, small, scratch):
    raw = read_invoice_lines(spark, small)
    days = sorted(r[0] for r in raw.select("landed_date").distinct().collect())
    mid = days[len(days) // 2]
    whole = daily_landing_load(raw, os.path.join(scratch, "a"))
    part = os.path.join(scratch, "b")
    daily_landing_load(raw, part, last_day=mid)
    resumed = daily_landing_load(raw, part)
    assert sorted(whole.collect(), key=str) == sorted(resumed.collect(), key=str)
    # Rerunning one day replaces that day only.
    again = daily_landing_load(raw, part, first_day=mid, last_day=mid)
    assert sorted(again.collect(), key=str) == sorted(whole.collect(), key=str)


def test_late_rows_stay_on_their_landing_day(spark, small, scratch):
    raw = read_invoice_lines(spark, small)
    out = daily_landing_load(raw, os.path.join(scratch, "c"))
    assert out.filter(F.col("run_date") != F.col("landed_date")).count() == 0


def test_csv_round_trip_with_quotes_and_rejects(spark, scratch):
    from retailspark.schema import RAW_SCHEMA
    # Rows made up for the test: commas, quotes, blanks, accents, nulls, empty text, line breaks, backslashes.
    rows = [("1", "10A", 'Mug, "large"  ', 2, dt.datetime(2022, 1, 3, 10, 0), 1.5, "12000.0", "Côte d'Ivoire",
             dt.date(2022, 1, 3)),
            ("2", "POST", None, 1, dt.datetime(2022, 1, 3, 10, 0), 0.0, None, "France", dt.date(2022, 1, 4)),
            ("3", "", "", None, dt.datetime(2022, 1, 3, 10, 0), None, "", "", dt.date(2022, 1, 4)),
            ("4", "\\", 'two\nlines, "\\" and\r\nmore\\', 1, None, -0.1, None, '"', dt.date(2022, 1, 4)),
            (None, None, " \n", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = landing.write_invoice_csv(df, os.path.join(scratch, "csv"))
    bad = os.path.join(path, "zz-bad.csv")
    with open(bad, "w", encoding="cp1252") as f:
        f.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,landed_date\n")
        f.write("3,10A,x,notanumber,2022-01-03 10:00:00,1.0,,UK,2022-01-03\n")
    got, rejected = landing.read_invoice_csv(spark, path)
    assert sorted(got.collect(), key=str) == sorted(df.collect(), key=str)
    assert [r["raw"] for r in rejected.collect()] == ["3,10A,x,notanumber,2022-01-03 10:00:00,1.0,,UK,2022-01-03"]


def test_csv_files_stay_small_however_large_the_table(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 1000)
    lines = read_invoice_lines(spark, small).coalesce(1)
    for i, write in enumerate((landing.write_invoice_csv, landing.unload_table)):
        path = write(lines, os.path.join(scratch, str(i)))
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == -(-lines.count() // 1000)
        rows, rejected = landing.read_invoice_csv(spark, path, encoding=("windows-1252", "UTF-8")[i])
        assert rejected.isEmpty() and rows.count() == lines.count()
