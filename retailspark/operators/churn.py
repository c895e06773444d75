"""Probability that a customer stops buying."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.expressions import seconds_between
from retailspark.operators.evaluation import holdout

HORIZON_DAYS = 90
#: Windows before the cut-off in which purchases are counted apart, in days.
RECENT_DAYS = (30, 90, 180)
INPUTS = ["recency", "tenure", "gap", "invoices", "spend", "units", "items", *(f"invoices_{d}" for d in RECENT_DAYS)]


def churn_inputs(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """What is known of each customer at ``cutoff``: one row per customer with a line
    before it.  All inputs are logarithms of counts, sums or days."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    past = lines.filter(F.col("InvoiceDate") < at).withColumn("age", seconds_between(at, "InvoiceDate") / 86400)
    bought = F.col("Quantity") > 0
    per = past.groupBy("CustomerID").agg(
        F.coalesce(F.min(F.when(bought, F.col("age"))), F.max("age")).alias("recency"), F.max("age").alias("tenure"),
        F.count_distinct(F.when(bought, F.col("InvoiceNo"))).alias("invoices"), F.sum("total_spend").alias("spend"),
        F.sum("Quantity").alias("units"), F.count_distinct("StockCode").alias("items"),
        *[F.count_distinct(F.when(bought & (F.col("age") <= d), F.col("InvoiceNo"))).alias(f"invoices_{d}") for d in RECENT_DAYS])
    per = per.withColumn("gap", (F.col("tenure") - F.col("recency")) / F.greatest(F.col("invoices") - 1, F.lit(1)))
    return per.select("CustomerID", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in INPUTS])


def churn_labels(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Customers who buy within ``HORIZON_DAYS`` from ``cutoff`` on."""
    time = F.col("InvoiceDate")
    end = cutoff + dt.timedelta(days=HORIZON_DAYS)
    return lines.filter((F.col("Quantity") > 0) & (time >= F.lit(cutoff).cast("timestamp_ntz"))
                        & (time < F.lit(end).cast("timestamp_ntz"))).select("CustomerID").distinct()


def churn_prediction(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Estimated chance that a customer buys nothing in the 90 days from ``cutoff``.

    Returns ``CustomerID, split, churned, probability`` for every customer with a
    line before ``cutoff``.  The model, a logistic regression, learns from the
    training customers; lines from ``cutoff`` on serve only as their labels.
    Without training customers every probability is 0.5.
    """
    back = churn_labels(lines, cutoff).withColumn("churned", F.lit(0))
    data = holdout(churn_inputs(lines, cutoff).join(back, "CustomerID", "left").fillna(1, ["churned"]))
    train = data.filter(F.col("split") == "train")
    if train.isEmpty():
        return data.select("CustomerID", "split", "churned", F.lit(0.5).alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=INPUTS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="churned", probabilityCol="chance", regParam=1e-3)]).fit(train)
    chance = vector_to_array("chance")
    # A training set in which nobody churned has a single class, 0.
    return model.transform(data).select("CustomerID", "split", "churned", F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)).alias("probability"))
