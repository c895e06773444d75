"""Customer segmentation: robust scaling, k-means, the elbow rule and
segment quality.

Scaling statistics and k-means centres are small (features x k) and reach
the driver as model parameters; customer rows never do.  k-means is Spark
ML's distributed Lloyd iteration over a persisted feature column.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.operators.quantiles import exact_quantiles
from retailspark.schema import PROFILE_FEATURES
from retailspark.session import stored

#: Each block of customers passes by every other one, so their number is limited.
MAX_BLOCKS = 100


def fit_scaler(profile: DataFrame, cols: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Median and interquartile range of every feature; a zero range becomes 1."""
    quartiles = exact_quantiles(profile, cols or PROFILE_FEATURES, [0.25, 0.5, 0.75])
    return {c: (q[1] or 0.0, (q[2] - q[0] if q[0] is not None else 0.0) or 1.0) for c, q in quartiles.items()}


def scale(profile: DataFrame, scaler: dict[str, tuple[float, float]], key: str = "CustomerID") -> DataFrame:
    """``(x - median) / range`` per feature, as ``key, features array<double>``."""
    return profile.select(key, F.array(*[(F.col(c).cast("double") - F.lit(median)) / F.lit(reach)
                                         for c, (median, reach) in scaler.items()]).alias("features"))


def robust_scale(profile: DataFrame, cols: list[str] | None = None, key: str = "CustomerID") -> DataFrame:
    """Features centred by their median and divided by their interquartile range."""
    return scale(profile, fit_scaler(profile, cols), key)


def _with_vector(scaled: DataFrame) -> DataFrame:
    return scaled.withColumn("_vec", array_to_vector("features"))


def single_cluster_inertia(scaled: DataFrame, dims: int) -> DataFrame:
    """Inertia of one cluster: ``n * sum of population variances``."""
    parts = [F.var_pop(F.col("features")[i]) for i in range(dims)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return scaled.agg((F.count(F.lit(1)) * total).alias("inertia"))


def fit_kmeans(scaled: DataFrame, k: int, seed: int = 0, max_iter: int = 100, tol: float = 1e-9):
    """Lloyd's k-means run until no centre moves by more than ``tol``, from a seeded
    k-means|| start.  Returns the fitted Spark model."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_vec", predictionCol="_pred")
    return km.fit(_with_vector(scaled))


def converged_centres(scaled: DataFrame, k: int, seed: int = 0) -> list[list[float]]:
    """Centres of ``k`` segments, each the mean of the customers nearest to it.

    Starts from a k-means fit and moves the centres on until no customer changes
    its segment.  With fewer than ``k`` distinct rows there are fewer centres.
    """
    centres, seen = [list(map(float, c)) for c in fit_kmeans(scaled, k, seed).clusterCenters()], set()
    while True:
        means = (nearest_centre(scaled, centres).groupBy("cluster")
                 .agg(F.array(*[F.avg(F.col("features")[i]) for i in range(len(centres[0]))]).alias("mean"),
                      F.bit_xor(F.xxhash64("CustomerID")).alias("members")).orderBy("cluster").collect())
        members = tuple(r["members"] for r in means)
        centres = [list(r["mean"]) for r in means]
        if members in seen:
            return centres
        seen.add(members)


def inertia_curve(scaled: DataFrame, ks=range(1, 11), seed: int = 0) -> DataFrame:
    """Within-cluster squared error for each k after k-means has converged; 0 for a
    k that no table of so few customers can fill."""
    data = scaled.persist()
    n, rows = data.count(), []
    for k in ks:
        error = 0.0
        if k == 1 and n:
            error = single_cluster_inertia(data, len(data.first()["features"])).first()["inertia"]
        elif k < n:
            error = data.agg(F.sum(F.array_min(squared_distances(converged_centres(data, k, seed))))).first()[0]
        rows.append((int(k), float(error)))
    data.unpersist()
    return scaled.sparkSession.createDataFrame(rows, "k int, inertia double")


def elbow(curves: DataFrame, threshold: float = 5.0, key: str = "curve_id") -> DataFrame:
    """Pick k on each inertia curve ``(key, k, inertia)`` by the elbow rule.

    With d[1..n], slopes s[k] = d[k+1] - d[k] and curvature r[k] = s[k+1] - s[k]:
    all r equal gives n; otherwise, when r[1] != 0, the smallest k such that
    ``100 * r[j] / r[1] <= threshold`` for every j >= k; when r[1] = 0 the same
    test on ``s[j] / s[1]``; when no k passes, the k with the smallest r[k]
    (lowest k on ties) among those whose next slope s[k+1] is at least every
    later slope.  Curves with fewer than three points raise an error.
    """
    w = Window.partitionBy(key).orderBy("k")
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    c = curves.select(key, F.col("k").cast("int").alias("k"), F.col("inertia").cast("double").alias("d"))
    c = c.withColumn("s", F.lead("d").over(w) - F.col("d"))
    c = c.withColumn("r", F.lead("s").over(w) - F.col("s"))
    whole = Window.partitionBy(key)
    c = c.withColumns({
        "_n": F.count(F.lit(1)).over(whole),
        "_r1": F.first(F.when(F.col("k") == 1, F.col("r")), ignorenulls=True).over(whole),
        "_s1": F.first(F.when(F.col("k") == 1, F.col("s")), ignorenulls=True).over(whole),
        "_rmin": F.min("r").over(whole),
        "_rmax": F.max("r").over(whole),
    })
    t = F.lit(threshold)
    # Step 2 test on the curvature ratios (only rows that have r).
    bad_r = F.when(F.col("r").isNotNull() & ~(F.lit(100.0) * F.try_divide(F.col("r"), F.col("_r1")) <= t), 1) \
        .otherwise(0)
    # Step 3 test on slope ratios, with IEEE semantics when s[1] = 0.
    ratio_s = F.when(F.col("_s1") != 0, F.lit(100.0) * F.try_divide(F.col("s"), F.col("_s1")) <= t) \
        .otherwise(F.col("s") < 0)
    bad_s = F.when(F.col("s").isNotNull() & ~ratio_s, 1).otherwise(0)
    c = c.withColumns({
        "_ok_r": F.col("r").isNotNull() & (F.max(bad_r).over(after) == 0),
        "_ok_s": F.col("s").isNotNull() & (F.max(bad_s).over(after) == 0),
        "_next_s": F.lead("s").over(w),
        "_later_max": F.max("s").over(later),
    })
    top_slope = F.col("r").isNotNull() & (F.col("_next_s") >= F.col("_later_max"))
    per = c.groupBy(key).agg(
        F.first("_n").alias("n"),
        F.first("_r1").alias("r1"),
        (F.first("_rmin") == F.first("_rmax")).alias("linear"),
        F.min(F.when(F.col("_ok_r"), F.col("k"))).alias("k_curv"),
        F.min(F.when(F.col("_ok_s"), F.col("k"))).alias("k_slope"),
        F.min_by("k", F.when(top_slope, F.struct("r", "k"))).alias("k_fallback"),
    )
    step23 = F.when(F.col("r1") != 0, F.col("k_curv")).otherwise(F.col("k_slope"))
    choice = F.when(F.col("n") < 3, F.raise_error(F.lit("an inertia curve needs at least three points"))) \
        .when(F.col("linear"), F.col("n")).otherwise(F.coalesce(step23, F.col("k_fallback")))
    return per.select(key, choice.cast("int").alias("k"))


def squared_distances(centres: list[list[float]]) -> Column:
    """Squared distance of ``features`` to every centre.

    Centres are a small literal table (k x features) inlined into one
    expression, so all that uses it is a narrow projection."""
    return F.array(*[sum((F.pow(F.col("features")[i] - F.lit(float(v)), 2) for i, v in enumerate(centre)), F.lit(0.0))
                     for centre in centres])


def nearest_centre(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Index of the nearest centre by Euclidean distance, lowest index on ties."""
    away = squared_distances(centres)
    return scaled.withColumn("cluster", (F.array_position(away, F.array_min(away)) - 1).cast("int"))


def auto_segment(scaled: DataFrame, ks=range(1, 11), seed: int = 0, threshold: float = 5.0):
    """Choose k by the elbow rule on the inertia curve, fit k-means, and number
    segments by size (largest first), ties by centre.

    Returns ``(assignments, k, centres, curve)`` where assignments holds
    ``CustomerID, features, cluster``.
    """
    curve = inertia_curve(scaled, ks, seed)
    k = elbow(curve.withColumn("curve_id", F.lit(0))).first()["k"]
    if scaled.isEmpty():
        return scaled.withColumn("cluster", F.lit(0)), k, [], curve
    centres = converged_centres(scaled, k, seed)
    sizes = {r["cluster"]: r["n"] for r in nearest_centre(scaled, centres).groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    order = sorted(range(len(centres)), key=lambda i: (-sizes.get(i, 0), centres[i]))
    centres = [centres[i] for i in order]
    return nearest_centre(scaled, centres), k, centres, curve


def rate_segments(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Segment of every customer and how well it fits there.

    ``silhouette`` compares the mean squared distance to the customer's own segment
    with that to the closest other one.  The mean over a segment's customers is
    the squared distance to its centre plus the segment's own spread, so the cost
    grows with the customers and not with their pairs.  It is 0 for a customer
    alone in its segment.  ``centres`` must be the means of their segments.
    """
    away = squared_distances(centres)
    placed = nearest_centre(scaled, centres)
    stats = {r["cluster"]: r for r in placed.groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg(F.array_min(away)).alias("spread")).collect()}
    own, others = F.lit(None).cast("double"), []
    for i in stats:
        n, mean = stats[i]["n"], away[i] + F.lit(stats[i]["spread"])
        if n > 1:
            own = F.when(F.col("cluster") == i, mean * F.lit(n / (n - 1))).otherwise(own)
        others.append(F.when(F.col("cluster") != i, mean))
    a, b = F.col("a"), F.col("b")
    return (placed.withColumn("a", own).withColumn("b", F.array_min(F.array(*others)) if others else F.lit(None).cast("double"))
            .select("CustomerID", "cluster", F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)).alias("silhouette")))


def drop_small_segments(df: DataFrame, min_size: int = 2) -> DataFrame:
    """Rows whose segment has at least ``min_size`` members."""
    big = df.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_size)
    return df.join(big.select("cluster"), "cluster", "left_semi")


def distance_sums(rows: np.ndarray, others: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Sums of the Euclidean distances of every row to the members of every group.

    ``members`` has one row per row of ``others`` and one column per group, with 1
    for a member.  Distances are formed in pieces that stay within a core's cache.
    """
    total = np.zeros((len(rows), members.shape[1]))
    left, right = np.ascontiguousarray(rows.T), np.ascontiguousarray(others.T)
    for i in range(0, len(rows), 64):
        for j in range(0, len(others), 512):
            away = np.zeros((len(rows[i:i + 64]), len(others[j:j + 512])))
            apart = np.empty_like(away)
            for x, y in zip(left, right):
                np.subtract(x[i:i + 64, None], y[j:j + 512], out=apart)
                np.multiply(apart, apart, out=apart)
                away += apart
            total[i:i + 64] += np.sqrt(away, out=away) @ members[j:j + 512]
    return total


def silhouette(scaled: DataFrame, labels: dict[int, DataFrame] | None = None,
               label_cols: list[str] | None = None, block_rows: int = 2000) -> DataFrame:
    """Mean Euclidean silhouette of one or more labellings of the same rows.

    ``scaled`` holds ``CustomerID, features`` and one integer label column per
    labelling (``label_cols``).  The exact silhouette needs every pairwise distance.
    Rows are packed into blocks of about ``block_rows``, larger ones beyond
    ``MAX_BLOCKS`` blocks.  One task takes a block, lets all blocks pass by and keeps
    only sums per row and segment, so memory is bounded and a row leaves once per
    labelling.  The compute cost stays quadratic in the number of rows.
    """
    label_cols = label_cols or [c for c in scaled.columns if c.startswith("label_")]
    found = scaled.agg(F.count("*").alias("n"), *[F.collect_set(c).alias(c) for c in label_cols]).first()
    segments = [(i, c) for i, name in enumerate(label_cols) for c in sorted(found[name])]
    column = np.array([i for i, _ in segments])

    def pack(batches):
        if filled := [b for b in batches if b.num_rows]:
            block = pa.Table.from_batches(filled).combine_chunks()
            features = block["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            own = np.stack([block[c].to_numpy() for c in label_cols], 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([len(own)]), pa.array([features.tobytes()]), pa.array([own.tobytes()])],
                                             ["n", "features", "own"])

    def unpack(n, features, own):
        own = np.frombuffer(own, np.int64).reshape(n, -1)
        return np.frombuffer(features).reshape(n, -1), np.stack([own[:, i] == c for i, c in segments], 1).astype(float)

    def rate(own, total, sizes):
        """Silhouette of every row of a block, one column per labelling."""
        others = sizes - own
        mean = np.divide(total, others, out=np.full(total.shape, np.inf), where=others > 0)
        for i in range(len(label_cols)):
            mine, at = own[:, column == i] > 0, mean[:, column == i]
            a, b = at[mine], np.where(mine, np.inf, at).min(1)
            known = np.isfinite(a) & np.isfinite(b) & (np.maximum(a, b) > 0)
            yield np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=known)

    def meet(batches):
        block = None

        def result():
            rated = [pa.array(r) for r in rate(own, total, sizes)]
            return pa.RecordBatch.from_arrays(rated, label_cols)

        for batch in batches:
            for task, passing, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                if not passing:
                    if block is not None:
                        yield result()
                    block, (rows, own), total, sizes = task, unpack(*packed), 0.0, 0.0
                else:
                    others, members = unpack(*packed)
                    total, sizes = total + distance_sums(rows, others, members), sizes + members.sum(0)
        if block is not None:
            yield result()

    n_blocks = min(max(1, math.ceil(found["n"] / block_rows)), MAX_BLOCKS)
    blocks = stored(scaled.select("features", *label_cols).repartition(n_blocks)
                    .mapInArrow(pack, "n long, features binary, own binary").withColumn("block", F.monotonically_increasing_id()))
    own_first = blocks.select(F.col("block").alias("task"), F.lit(False).alias("passing"), "n", "features", "own")
    passing = blocks.crossJoin(F.broadcast(blocks.select(F.col("block").alias("task")))) \
        .select("task", F.lit(True).alias("passing"), "n", "features", "own")
    rated = (own_first.union(passing).repartition(n_blocks, "task").sortWithinPartitions("task", "passing")
             .mapInArrow(meet, ", ".join(f"`{c}` double" for c in label_cols)))
    means = rated.agg(*[F.avg(c).alias(c) for c in label_cols])
    return means.select(F.explode(F.array(*[F.struct(F.lit(c).alias("labelling"), F.col(c).alias("silhouette"))
                                            for c in label_cols])).alias("s")).select("s.*").filter("silhouette IS NOT NULL")


def segment_summary(segmented: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per segment: customers, share of all customers and the mean of each
    unscaled profile feature, in long form ``(cluster, feature, mean)`` plus
    the size columns."""
    cols = cols or PROFILE_FEATURES
    per = segmented.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
    total = F.sum("customers").over(Window.partitionBy())
    per = per.withColumn("share", F.col("customers") / total)
    return per.select("cluster", "customers", "share", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in cols])).alias("f")) \
        .select(F.col("cluster").cast("int").alias("cluster"), "customers", "share", "f.feature", "f.mean")
