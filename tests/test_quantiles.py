"""Exact quantiles against Spark's own percentile."""

import random

from pyspark.sql import functions as F

from retailspark.operators.quantiles import exact_quantiles


def test_quantiles_equal_percentile(spark):
    draw = random.Random(1)
    rows = [(draw.choice([None, 1.5, draw.gauss(0, 9)]), draw.randrange(7), None) for _ in range(997)]
    df = spark.createDataFrame(rows, "a double, b int, c double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    want = df.agg(*[F.percentile(c, F.array(*map(F.lit, qs))).alias(c) for c in "abc"]).first()
    got = exact_quantiles(df, ["a", "b", "c"], qs)
    assert got["a"] == list(want["a"]) and got["b"] == list(want["b"]) and got["c"] == [None] * len(qs)


def test_one_row_and_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([(3,)], "x int"), ["x"], [0.25, 0.75]) == {"x": [3.0, 3.0]}
    assert exact_quantiles(spark.createDataFrame([], "x int"), ["x"], [0.5]) == {"x": [None]}
