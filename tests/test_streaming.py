import os
import shutil

from pyspark.sql import functions as F

from retailspark.operators import cleaning, customers
from retailspark.sources.tables import read_invoice_lines
from retailspark.streaming import landing


def _split_files(spark, small, folder, parts=4):
    raw = read_invoice_lines(spark, small)
    days = sorted(r[0] for r in raw.select("landed_date").distinct().collect())
    cuts = [days[int(len(days) * i / parts)] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.filter(F.col("landed_date") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("landed_date") < bounds[i + 1])
        path = os.path.join(folder, f"batch-{i}")
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return raw, files


def _publish(files, upto, src):
    for path in files[:upto]:
        for f in sorted(os.listdir(path)):
            target = os.path.join(src, f"{os.path.basename(path)}-{f}")
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(path, f), target)


def test_daily_sales_survives_restart(spark, small, scratch):
    raw, files = _split_files(spark, small, os.path.join(scratch, "in"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _publish(files, 2, src)
    landing.daily_sales(landing.landing_stream(spark, src), out, ckpt)
    _publish(files, 4, src)
    got = landing.daily_sales(landing.landing_stream(spark, src), out, ckpt)
    want = raw.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("sales"))
    g = {r["day"]: (r["lines"], r["invoices"], round(r["sales"], 6)) for r in got.collect()}
    w = {r["day"]: (r["lines"], r["invoices"], round(r["sales"], 6)) for r in want.collect()}
    assert g == w


def test_clean_and_dedupe_write_each_row_once(spark, small, scratch):
    raw, files = _split_files(spark, small, os.path.join(scratch, "in"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _publish(files, 4, src)
    out = landing.clean_landing(landing.landing_stream(spark, src), os.path.join(scratch, "clean"),
                                os.path.join(scratch, "ck1"))
    again = landing.clean_landing(landing.landing_stream(spark, src), os.path.join(scratch, "clean"),
                                  os.path.join(scratch, "ck1"))
    assert again.count() == out.count() == raw.count()
    dedup = landing.dedupe_landing(landing.landing_stream(spark, src), os.path.join(scratch, "dd"),
                                   os.path.join(scratch, "ck2"))
    assert sorted(dedup.collect(), key=str) == sorted(raw.distinct().collect(), key=str)


def test_a_late_file_loses_only_repeats(spark, small, scratch):
    raw, files = _split_files(spark, small, os.path.join(scratch, "in"))
    src, out, checkpoint = (os.path.join(scratch, name) for name in ("src", "dd", "ck"))
    os.makedirs(src)
    # The newest landing days arrive first, the oldest last, and one file twice.
    for i, path in enumerate([*files[::-1], files[-1]]):
        (name,) = (f for f in os.listdir(path) if f.endswith(".parquet"))
        shutil.copy(os.path.join(path, name), os.path.join(src, f"{i}.parquet"))
        got = landing.dedupe_landing(landing.landing_stream(spark, src), out, checkpoint)
    assert sorted(got.collect(), key=str) == sorted(raw.distinct().collect(), key=str)


def test_streaming_rfm_equals_batch(spark, small, scratch):
    raw, files = _split_files(spark, small, os.path.join(scratch, "in"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _publish(files, 4, src)
    got = landing.customer_rfm(landing.landing_stream(spark, src), os.path.join(scratch, "st"),
                               os.path.join(scratch, "ck"))
    want = customers.rfm(cleaning.drop_anonymous(cleaning.clean_invoices(raw)))
    g = {r["CustomerID"]: (r["recency"], r["frequency"], round(r["monetary"], 6)) for r in got.collect()}
    w = {r["CustomerID"]: (r["recency"], r["frequency"], round(r["monetary"], 6)) for r in want.collect()}
    assert g == w
