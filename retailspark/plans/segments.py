"""Segmentation and segment-explanation jobs over a table folder."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import evaluation, explain, segmentation
from retailspark.operators.cleaning import drop_anonymous
from retailspark.operators.customers import customer_profile
from retailspark.plans.cleaning import cleaned_lines, stored_lines
from retailspark.plans.customers import CUSTOMER_CTE, customer_profile_table
from retailspark.schema import PROFILE_FEATURES
from retailspark.session import materialize, scratch_path, stored
from retailspark.sources import models
from retailspark.sources.sinks import publish
from retailspark.sources.tables import read_lines

_Q = ", ".join(f"quantile_cont({c}, [0.25, 0.5, 0.75]) AS q_{c}" for c in PROFILE_FEATURES)
_SCALED = ", ".join(
    f"({c} - q_{c}[2]) / CASE WHEN q_{c}[3] - q_{c}[1] = 0 THEN 1 ELSE q_{c}[3] - q_{c}[1] END"
    for c in PROFILE_FEATURES)

SCALED_CTE = CUSTOMER_CTE + f""",
qs AS (SELECT {_Q} FROM profile),
scaled AS (SELECT CustomerID, [{_SCALED}] AS features FROM profile, qs)
"""

ROBUST_SCALE_SQL = f"WITH {SCALED_CTE} SELECT CustomerID, features FROM scaled"

SILHOUETTE_SQL = f"""WITH {SCALED_CTE},
lab AS (SELECT CustomerID, features, CAST(k.k AS INTEGER) AS k, CAST(CustomerID % k.k AS INTEGER) AS cluster
        FROM scaled, (VALUES (4), (6), (8), (11)) k(k)),
pair AS (SELECT a.CustomerID, a.k, a.cluster AS own, b.cluster, avg(list_distance(a.features, b.features)) AS md,
                count(*) AS n
         FROM lab a JOIN lab b ON a.k = b.k AND a.CustomerID <> b.CustomerID GROUP BY 1, 2, 3, 4),
per AS (SELECT CustomerID, k, max(CASE WHEN cluster = own THEN md END) AS a,
               min(CASE WHEN cluster <> own THEN md END) AS b FROM pair GROUP BY 1, 2)
SELECT l.k, avg(CASE WHEN per.a IS NULL OR per.b IS NULL THEN 0.0
                     ELSE (per.b - per.a) / greatest(per.a, per.b) END) AS silhouette
FROM (SELECT DISTINCT CustomerID, k FROM lab) l LEFT JOIN per ON l.CustomerID = per.CustomerID AND l.k = per.k
GROUP BY l.k"""

HOLDOUT_SPLIT_SQL = f"""WITH {CUSTOMER_CTE}
SELECT CustomerID,
       CASE WHEN CAST(('0x' || substr(md5(CAST(CustomerID AS VARCHAR) || ':0'), 1, 8)) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM profile"""

SEGMENT_COUNT = 4


def scaled_profile(spark: SparkSession, root: str) -> DataFrame:
    """Robust-scaled ten-feature profile of every identified customer."""
    return segmentation.robust_scale(stored(customer_profile_table(spark, root)))


def inertia_table(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.inertia_curve(materialize(scaled_profile(spark, root)), range(1, 11))


def elbow_table(spark: SparkSession, root: str) -> DataFrame:
    curve = inertia_table(spark, root)
    return segmentation.elbow(curve.withColumn("curve_id", F.lit(0)))


def assigned_segments(spark: SparkSession, root: str, k: int = SEGMENT_COUNT) -> DataFrame:
    """Each customer's nearest centre among ``k`` centres of a seeded fit."""
    scaled = materialize(scaled_profile(spark, root))
    return segmentation.nearest_centre(scaled, segmentation.converged_centres(scaled, k)).select("CustomerID", "cluster")


def auto_segments(spark: SparkSession, root: str) -> DataFrame:
    scaled = materialize(scaled_profile(spark, root))
    assigned, _, _, _ = segmentation.auto_segment(scaled)
    return assigned.select("CustomerID", "cluster")


SEGMENT_COUNTS = (4, 6, 8, 11)


def segment_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Segments and fit of every customer for several numbers of segments."""
    scaled, parts = materialize(scaled_profile(spark, root)), []
    if scaled.isEmpty():
        return spark.createDataFrame([], "k int, CustomerID long, cluster int, silhouette double, mean_silhouette double")
    for k in SEGMENT_COUNTS:
        rated = materialize(segmentation.rate_segments(scaled, segmentation.converged_centres(scaled, k)))
        mean = rated.agg(F.avg("silhouette")).first()[0]
        parts.append(rated.select(F.lit(k).alias("k"), "CustomerID", "cluster", "silhouette", F.lit(mean).alias("mean_silhouette")))
    return reduce(DataFrame.unionByName, parts)


def fit_and_save_segments(profile: DataFrame, model_root: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Segment the customers of ``profile`` automatically and save the scaler and the
    segment centres as numbered versions.

    Returns ``CustomerID, cluster`` and the inertia curve.
    """
    spark = profile.sparkSession
    scaler = segmentation.fit_scaler(profile)
    scaled = materialize(segmentation.scale(profile, scaler))
    assigned, _, centres, curve = segmentation.auto_segment(scaled)
    models.save_parameters(spark.createDataFrame([(i, c, *s) for i, (c, s) in enumerate(scaler.items())],
                                                 "position int, feature string, median double, range double"),
                           model_root, "scaler", run_date)
    models.save_parameters(spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>"),
                           model_root, "segments", run_date)
    return assigned.select("CustomerID", "cluster"), curve


def place_in_saved_segments(profile: DataFrame, model_root: str) -> DataFrame:
    """Segment of every customer of ``profile`` by the newest saved scaler and
    centres; nothing is fitted.  Returns ``CustomerID, cluster``."""
    spark = profile.sparkSession
    scaler = models.load_parameters(spark, model_root, "scaler")
    centres = models.load_parameters(spark, model_root, "segments")
    if scaler is None or centres is None:
        raise ValueError(f"no saved segments under {model_root}")
    scaler = {r["feature"]: (r["median"], r["range"]) for r in scaler.orderBy("position").collect()}
    centres = [list(r["centre"]) for r in centres.orderBy("cluster").collect()]
    return segmentation.nearest_centre(segmentation.scale(profile, scaler), centres).select("CustomerID", "cluster")


def saved_segment_table(spark: SparkSession, root: str, first_run: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Segments of all customers by a model fitted and saved on an earlier run.

    The first run sees what had landed by ``first_run``.  The second sees all lines
    and places every customer, new ones included, in the saved segments.
    ``old_cluster`` is the segment of the first run, null for new customers.
    """
    lines, store = drop_anonymous(stored_lines(spark, root)), scratch_path(spark, "saved-segments")
    early = stored(customer_profile(lines.filter(F.col("landed_date") <= F.lit(first_run))))
    old, _ = fit_and_save_segments(early, store, first_run)
    new = place_in_saved_segments(customer_profile(lines), store)
    return new.join(old.withColumnRenamed("cluster", "old_cluster"), "CustomerID", "left").select("CustomerID", "old_cluster", "cluster")


def silhouette_table(spark: SparkSession, root: str) -> DataFrame:
    scaled = scaled_profile(spark, root)
    labelled = scaled.select("CustomerID", "features", *[
        (F.col("CustomerID") % k).cast("int").alias(f"label_{k}") for k in (4, 6, 8, 11)])
    out = segmentation.silhouette(materialize(labelled))
    return out.select(F.regexp_extract("labelling", r"(\d+)$", 1).cast("int").alias("k"), "silhouette")


def large_segments(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.drop_small_segments(auto_segments(spark, root), 2)



def segment_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Size, share and mean profile of every automatic segment."""
    return segmentation.segment_summary(segmented_profile(spark, root, automatic=True))


def holdout_table(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.holdout(customer_profile_table(spark, root)).select("CustomerID", "split")


def segmented_profile(spark: SparkSession, root: str, automatic: bool = False) -> DataFrame:
    """Profile with each customer's segment, persisted, since every
    explanation step rereads it.  Segments come from one seeded k-means fit
    with ``SEGMENT_COUNT`` centres, or from the elbow search when
    ``automatic`` is set."""
    profile = customer_profile_table(spark, root)
    segs = auto_segments(spark, root) if automatic else assigned_segments(spark, root)
    return materialize(profile.join(segs, "CustomerID"))


def classifier_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Segment classifier fitted on the training customers and applied to
    all: ``CustomerID, split, label, prediction``."""
    data = evaluation.holdout(segmented_profile(spark, root))
    model = explain.fit_segment_classifier(data.filter(F.col("split") == "train"))
    scored = explain.predict(model, explain.prepare(data))
    return scored.select("CustomerID", "split", F.col("cluster").alias("label"), "prediction")


def test_metrics(spark: SparkSession, root: str) -> DataFrame:
    preds = classifier_predictions(spark, root).filter(F.col("split") == "test")
    return evaluation.classification_metrics(preds)


def test_report(spark: SparkSession, root: str) -> DataFrame:
    preds = classifier_predictions(spark, root).filter(F.col("split") == "test")
    return evaluation.classification_report(preds)


def search_table(spark: SparkSession, root: str) -> DataFrame:
    data = evaluation.holdout(segmented_profile(spark, root)).filter(F.col("split") == "train")
    return explain.random_search(data)


def importance_table(spark: SparkSession, root: str) -> DataFrame:
    data = segmented_profile(spark, root)
    model = explain.fit_segment_classifier(evaluation.holdout(data).filter(F.col("split") == "train"))
    return explain.permutation_importance(model, data)


def driver_table(spark: SparkSession, root: str) -> DataFrame:
    return explain.top_drivers(importance_table(spark, root), 5)


def anomaly_table(spark: SparkSession, root: str) -> DataFrame:
    return explain.flag_anomalous_segments(driver_table(spark, root))


def rule_table(spark: SparkSession, root: str) -> DataFrame:
    return explain.segment_rules(segmented_profile(spark, root))


def explain_segments(profile: DataFrame, model_root: str, run_date: dt.date, force: bool = False,
                     threshold: float = 0.75, search_draws: int = 10):
    """Score the saved classifier on the current segments; retrain it when
    forced, missing or below the F1 threshold, with the best of ``search_draws``
    settings (0: the default settings); then rank per-segment drivers
    by permutation importance and flag anomalous segments.

    ``profile`` holds the ten features and ``cluster``.  Returns
    ``(flagged_drivers, record)`` where ``record`` holds the run's metrics,
    model version and retrain decision.
    """
    spark = profile.sparkSession
    model = models.load_latest(spark, model_root, "classifier")
    scored = None if model is None else explain.predict(model, explain.prepare(profile))
    decision = evaluation.needs_retrain(
        None if scored is None else scored.select(F.col("cluster").alias("label"), "prediction"),
        force, threshold).first()
    params = dict(explain.DEFAULT_GBT)
    version = None
    train_date = None
    if decision["retrain"]:
        data = evaluation.holdout(profile)
        train = data.filter(F.col("split") == "train")
        if search_draws:
            best = explain.random_search(train, draws=search_draws).first()
            params = {k: type(explain.DEFAULT_GBT[k])(float(v)) for k, v in best["params"].items()}
        model = explain.fit_segment_classifier(train, params)
        version = models.save_model(model, model_root, "classifier", run_date)
        train_date = run_date
        scored = explain.predict(model, explain.prepare(data.filter(F.col("split") == "test")))
    metrics = evaluation.classification_metrics(
        scored.select(F.col("cluster").alias("label"), "prediction")).first()
    drivers = explain.top_drivers(explain.permutation_importance(model, profile), 5)
    flagged = explain.flag_anomalous_segments(drivers)
    record = {
        "interpreter_params": {k: str(v) for k, v in params.items()},
        "f1_score_macro": metrics["f1"], "accuracy": metrics["accuracy"],
        "precision": metrics["precision"], "recall": metrics["recall"],
        "interpreter_model_version": version, "interpreter_train_date": train_date,
        "is_train_interpreter": bool(decision["retrain"]),
    }
    return flagged, record


def explain_segments_job(spark: SparkSession, root: str) -> DataFrame:
    flagged, _ = explain_segments(segmented_profile(spark, root, automatic=True), scratch_path(spark, "models"),
                                  dt.date.today())
    return flagged


def needs_retrain_table(spark: SparkSession, root: str) -> DataFrame:
    """Train and save a classifier, then decide whether the saved model must
    be retrained against the current segments."""
    data = segmented_profile(spark, root)
    store = scratch_path(spark, "models")
    model = explain.fit_segment_classifier(evaluation.holdout(data).filter(F.col("split") == "train"))
    models.save_model(model, store, "classifier", dt.date.today())
    saved = models.load_latest(spark, store, "classifier")
    scored = explain.predict(saved, explain.prepare(data)).select(F.col("cluster").alias("label"), "prediction")
    return evaluation.needs_retrain(scored, force=False)


def run_segmentation(lines: DataFrame, out_root: str, run_date: dt.date, force_train: bool = False) -> DataFrame:
    """Daily segmentation job over one run date's cleaned lines.

    Profiles customers, segments them automatically, explains the segments
    (reusing the saved classifier while it still fits), publishes the
    segments and drivers under ``run_date``, versions the fitted models and
    writes the run record last.  Returns the run record.
    """
    spark = lines.sparkSession
    profile = materialize(customer_profile(drop_anonymous(lines)))
    store = os.path.join(out_root, "models")
    assigned, curve = fit_and_save_segments(profile, store, run_date)
    segmented = materialize(profile.join(assigned, "CustomerID"))
    flagged, record = explain_segments(segmented, store, run_date, force_train)
    publish(segmented, out_root, "segments", run_date)
    publish(flagged, out_root, "drivers", run_date)
    publish(curve, out_root, "inertia", run_date)
    is_anomaly = flagged.agg(F.bool_or("is_anomaly_exist")).first()[0]
    rec = spark.createDataFrame([(
        record["interpreter_params"], record["f1_score_macro"], record["accuracy"], record["precision"],
        record["recall"], record["interpreter_model_version"], record["interpreter_train_date"],
        record["is_train_interpreter"], bool(is_anomaly), run_date)], models.RUN_RECORD_SCHEMA)
    records_root = os.path.join(out_root, "run_records")
    models.write_run_record(rec, records_root)
    return models.read_run_records(spark, records_root).filter(F.col("run_date") == F.lit(run_date))


def publish_and_segment(lines: DataFrame, out_root: str, run_date: dt.date, force_train: bool = False) -> DataFrame:
    """Publish cleaned lines under ``run_date`` and segment the customers of that
    run date alone; earlier run dates in the folder are not read."""
    published = publish(lines, out_root, "lines", run_date)
    return run_segmentation(read_lines(lines.sparkSession, published, run_date), out_root, run_date, force_train)


def run_segmentation_job(spark: SparkSession, root: str) -> DataFrame:
    lines = cleaned_lines(spark, root)
    run_date = lines.agg(F.max("landed_date")).first()[0]
    return publish_and_segment(lines, scratch_path(spark, "segmentation"), run_date)
