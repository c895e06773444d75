import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.operators import demand, segmentation


def _points(spark, centres, per=40, spread=0.05, seed=3):
    rng = random.Random(seed)
    rows = []
    cid = 1
    for c in centres:
        for _ in range(per):
            rows.append((cid, [v + rng.uniform(-spread, spread) for v in c]))
            cid += 1
    return spark.createDataFrame(rows, "CustomerID long, features array<double>")


def test_planted_clusters_are_recovered(spark):
    centres = [[0.0, 0.0], [5.0, 5.0], [0.0, 8.0]]
    pts = _points(spark, centres)
    assigned, k, found, _ = segmentation.auto_segment(pts, ks=range(1, 7))
    assert k == 3
    labels = {r["CustomerID"]: r["cluster"] for r in assigned.collect()}
    for g in range(3):
        members = {labels[i] for i in range(1 + 40 * g, 41 + 40 * g)}
        assert len(members) == 1
    assert len(set(labels.values())) == 3


def test_nearest_centre_ties_go_to_lowest_index(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [2.0]), (3, [1.0])], "CustomerID long, features array<double>")
    got = {r["CustomerID"]: r["cluster"] for r in segmentation.nearest_centre(df, [[2.0], [0.0]]).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_single_cluster_inertia_is_exact(spark):
    pts = _points(spark, [[1.0, 2.0]], per=10)
    arr = np.array([r["features"] for r in pts.collect()])
    want = float(((arr - arr.mean(axis=0)) ** 2).sum())
    got = segmentation.inertia_curve(pts, ks=[1]).first()["inertia"]
    assert got == pytest.approx(want)


def test_silhouette_matches_brute_force(spark):
    pts = _points(spark, [[0.0, 0.0], [3.0, 0.0]], per=15, spread=1.0)
    labelled = pts.withColumn("label_2", (F.col("CustomerID") % 2).cast("int")) \
        .withColumn("label_3", (F.col("CustomerID") % 3).cast("int"))
    got = {r["labelling"]: r["silhouette"] for r in segmentation.silhouette(labelled, block_rows=7).collect()}
    rows = labelled.collect()
    x = np.array([r["features"] for r in rows])
    for col in ("label_2", "label_3"):
        lab = np.array([r[col] for r in rows])
        s = []
        for i in range(len(rows)):
            d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            same = (lab == lab[i])
            same[i] = False
            if same.sum() == 0:
                s.append(0.0)
                continue
            a = d[same].mean()
            b = min(d[lab == c].mean() for c in set(lab) if c != lab[i])
            s.append((b - a) / max(a, b))
        assert got[col] == pytest.approx(float(np.mean(s)))


def test_acf_and_spectrum_match_numpy(spark):
    xs = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    import datetime as dt
    series = spark.createDataFrame([(dt.date(2023, 1, 1) + dt.timedelta(days=2 * i), v) for i, v in enumerate(xs)],
                                   "day date, total_sales double")
    x = np.array(xs)
    d = x - x.mean()
    acf = {r["lag"]: r["acf"] for r in demand.acf(series, max_lag=30).collect()}
    assert set(acf) == set(range(len(xs)))
    for k in range(len(xs)):
        assert acf[k] == pytest.approx(float((d[k:] * d[: len(xs) - k]).sum() / (d * d).sum()))
    spec = {r["j"]: r["amplitude"] for r in demand.spectrum(series).collect()}
    assert spec == pytest.approx({j: float(abs(v)) for j, v in enumerate(np.fft.rfft(x))})


def test_lagged_sma_uses_partial_windows(spark):
    import datetime as dt
    series = spark.createDataFrame([(dt.date(2023, 1, i + 1), i * 1.0) for i in range(20)],
                                   "day date, total_qty double")
    got = {r["day"].day - 1: r["sma_total_qty_7"] for r in demand.lagged_sma(series, "total_qty", 7).collect()}
    for t in range(20):
        window = [v for v in range(t - 13, t - 6) if v >= 0]
        assert got[t] == (pytest.approx(sum(window) / len(window)) if window else None)


def test_segment_summary_means(spark):
    df = spark.createDataFrame([(1, 0, 2.0), (2, 0, 4.0), (3, 1, 10.0)], "CustomerID long, cluster int, recency double")
    got = {(r["cluster"], r["feature"]): (r["customers"], r["share"], r["mean"])
           for r in segmentation.segment_summary(df, ["recency"]).collect()}
    assert got == {(0, "recency"): (2, 2 / 3, 3.0), (1, "recency"): (1, 1 / 3, 10.0)}


def test_inertia_has_a_row_for_every_k(spark):
    few = spark.createDataFrame([(1, [0.0, 0.0]), (2, [2.0, 0.0])], "CustomerID long, features array<double>")
    assert [tuple(r) for r in segmentation.inertia_curve(few).collect()] == [(1, 2.0)] + [(k, 0.0) for k in range(2, 11)]
    assert [r.inertia for r in segmentation.inertia_curve(few.limit(0)).collect()] == [0.0] * 10
    assert segmentation.auto_segment(few)[0].count() == 2 and segmentation.auto_segment(few.limit(0))[0].count() == 0


def test_centres_are_the_means_of_their_customers(spark):
    rng = np.random.default_rng(8)
    pts = spark.createDataFrame([(i, [float(v) for v in rng.normal(size=3)]) for i in range(300)], "CustomerID long, features array<double>")
    centres = segmentation.converged_centres(pts, 7)
    x = np.array([r["features"] for r in pts.collect()])
    own = ((x[:, None] - np.array(centres)[None]) ** 2).sum(-1).argmin(1)
    assert np.allclose(centres, [x[own == c].mean(0) for c in range(7)])


def test_fit_of_customers_matches_all_pairs(spark):
    rng = np.random.default_rng(9)
    x = np.concatenate((rng.normal(size=(60, 2)), rng.normal(size=(40, 2)) + 4, [[90.0, 90.0]]))
    pts = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(x)], "CustomerID long, features array<double>")
    rated = segmentation.rate_segments(pts, segmentation.converged_centres(pts, 4)).collect()
    own = np.array([r["cluster"] for r in sorted(rated, key=lambda r: r["CustomerID"])])
    away = ((x[:, None] - x[None]) ** 2).sum(-1)
    for r in rated:
        i = r["CustomerID"]
        mates = (own == own[i]) & (np.arange(len(x)) != i)
        a, b = away[i][mates].mean() if mates.any() else None, min(away[i][own == c].mean() for c in set(own) - {own[i]})
        assert r["silhouette"] == pytest.approx((b - a) / max(a, b) if mates.any() else 0.0)


def test_silhouette_sends_every_customer_on_once(spark):
    pts = _points(spark, [[0.0, 0.0], [3.0, 0.0]], per=30, spread=1.0).withColumn("label_2", (F.col("CustomerID") % 2).cast("int"))
    plan = segmentation.silhouette(pts, block_rows=6)._jdf.queryExecution().executedPlan().toString()
    assert "CoGroup" not in plan
    rng = np.random.default_rng(1)
    a, b, members = rng.normal(size=(300, 3)), rng.normal(size=(270, 3)), np.eye(4)[rng.integers(0, 4, 270)]
    away = np.sqrt(((a[:, None] - b) ** 2).sum(-1))
    assert np.allclose(segmentation.distance_sums(a, b, members), away @ members)


def test_silhouette_of_lone_customers_is_zero(spark):
    rows = [(1, [0.0], 0, 0), (2, [1.0], 0, 0), (3, [5.0], 1, 0)]
    labelled = spark.createDataFrame(rows, "CustomerID long, features array<double>, label_a int, label_b int")
    got = {r["labelling"]: r["silhouette"] for r in segmentation.silhouette(labelled, block_rows=1).collect()}
    assert got["label_a"] == pytest.approx((4 / 5 + 3 / 4) / 3) and got["label_b"] == 0.0
