"""Churn probabilities: better than the overall share, and blind to the future."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailspark.operators.churn import churn_prediction
from retailspark.plans.customers import identified_lines

CUTOFF = dt.datetime(2023, 9, 1)


def test_probabilities_beat_the_share_of_churned_customers(spark, data_root):
    rows = churn_prediction(identified_lines(spark, os.path.join(data_root, "sf0.1")), CUTOFF).collect()
    test = [r for r in rows if r.split == "test"]
    train = [r.churned for r in rows if r.split == "train"]
    share = sum(train) / len(train)
    assert len(test) >= 500
    assert sum((r.probability - r.churned) ** 2 for r in test) < 0.98 * sum((share - r.churned) ** 2 for r in test)


def test_later_lines_of_test_customers_change_nothing(spark, small):
    lines = identified_lines(spark, small)
    before = {r.CustomerID: r for r in churn_prediction(lines, CUTOFF).collect()}
    hidden = [i for i, r in before.items() if r.split == "test"]
    after = churn_prediction(lines.filter(~F.col("CustomerID").isin(hidden) | (F.col("InvoiceDate") < F.lit(CUTOFF).cast("timestamp_ntz"))), CUTOFF)
    assert all(abs(before[r.CustomerID].probability - r.probability) < 1e-9 for r in after.collect())


def test_no_customers(spark, small):
    assert churn_prediction(identified_lines(spark, small).limit(0), CUTOFF).count() == 0
