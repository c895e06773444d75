"""Matching refunds with the purchases they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.expressions import whole_days_between
from retailspark.operators.cleaning import drop_anonymous
from retailspark.operators.filters import adjustment_flags


def match_refunds(lines: DataFrame) -> DataFrame:
    """Each refunded line with the latest earlier purchase of the same product by
    the same customer; lines of the anonymous buyer are left out.

    Of several purchases at one time, the largest invoice number counts.
    ``purchase_invoice``, ``purchase_date`` and ``days`` are null where no
    purchase came before.

    Lines are compared within a customer, product and month; a second, much
    smaller step carries each month's last purchase on to later months.  So even
    a customer with a large share of all lines is spread over many tasks.
    """
    lines = drop_anonymous(lines).withColumn("month", F.trunc(F.col("InvoiceDate").cast("date"), "month"))
    key = ["CustomerID", "StockCode"]
    bought = (lines.filter("Quantity > 0").groupBy(*key, "month", "InvoiceDate").agg(F.max("InvoiceNo").alias("InvoiceNo"))
              .withColumn("bought", F.struct("InvoiceDate", "InvoiceNo")).withColumn("order", F.lit(1)))
    refunds = lines.filter(adjustment_flags()["is_refund"]).withColumn("order", F.lit(0))  # before purchases of the same time

    so_far = Window.partitionBy(*key, "month").orderBy("InvoiceDate", "order").rowsBetween(Window.unboundedPreceding, 0)
    near = (refunds.unionByName(bought, allowMissingColumns=True)
            .withColumn("bought", F.last("bought", ignorenulls=True).over(so_far)).filter("order = 0"))

    months = (bought.select(*key, "month", "bought").unionByName(refunds.select(*key, "month"), allowMissingColumns=True)
              .groupBy(*key, "month").agg(F.max("bought").alias("bought")))
    before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(*key, "month", F.last("bought", ignorenulls=True).over(before).alias("carried"))

    purchase = F.coalesce("bought", "carried")
    return near.join(carried.filter("carried IS NOT NULL"), [*key, "month"], "left").select(
        "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID", "total_spend",
        purchase["InvoiceNo"].alias("purchase_invoice"), purchase["InvoiceDate"].alias("purchase_date"),
        whole_days_between("InvoiceDate", purchase["InvoiceDate"]).alias("days"))


def refund_rates(lines: DataFrame) -> DataFrame:
    """What each identified customer bought and had refunded, and the share.

    ``refunded`` is positive for money returned.  ``refund_rate`` is null where nothing
    was bought, and above 1 where the purchase is older than the data.
    """
    def total(condition, sign):
        return F.round(F.lit(0.0) + sign * F.sum(F.when(condition, F.col("total_spend")).otherwise(0.0)), 3)

    sums = drop_anonymous(lines).groupBy("CustomerID").agg(
        total(F.col("Quantity") > 0, 1).alias("bought"), total(adjustment_flags()["is_refund"], -1).alias("refunded"))
    return sums.withColumn("refund_rate", F.when(F.col("bought") > 0, F.col("refunded") / F.col("bought")))
