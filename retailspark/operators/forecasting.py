"""Demand forecasting: leak-free features, expanding-window backtests,
a searched boosted regressor, and one model per series for many series.

Every feature of a day is built from earlier rows only (lags, lagged moving
averages) or from the calendar, so no backtest sees same-day values.  A daily
series is bounded by the number of days, so each fit is one group of
``applyInPandas``: all features, settings and folds of a backtest run side by
side in one Spark job.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.operators import demand
from retailspark.operators.boosting import boosted_scores
from retailspark.session import materialize

CALENDAR = ["dayofweek", "month", "dayofmonth"]

#: Models compared by the backtests of features.
MODELS = {"tree": {"trees": 1, "step": 1.0, "depth": 5}, "gbt": {"trees": 20, "step": 0.2, "depth": 4}}

#: Search space of the boosted regressor: setting -> candidate values.
REGRESSOR_GRID = {
    "trees": [10, 20, 40, 80],
    "depth": [2, 3, 4, 5],
    "step": [0.05, 0.1, 0.2, 0.3],
    "share": [0.6, 0.8, 1.0],
    "min_rows": [1, 5, 10],
}


def _model_rows(series: DataFrame, features: list[str], target: str, *keys) -> DataFrame:
    """``keys, day, y, x`` for the rows without a missing feature or target."""
    return series.dropna(subset=[*features, target]).select(
        *keys, "day", F.col(target).cast("double").alias("y"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"))


def backtest(rows: DataFrame, models: dict[str, dict], splits: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """Errors of every model on every expanding fold of every series.

    ``rows`` holds ``keys, day, y, x`` with one row per day of a series; a fold
    trains on all days before its test block.  Returns ``keys, model, fold, r2, rmse,
    mae``; ``r2`` is null where the test days are all alike.  Series with fewer than
    ``splits + 1`` days have no folds.
    """
    names = F.explode(F.array(*[F.lit(name) for name in models])).alias("model")
    folds = rows.join(demand.expanding_folds(rows, splits, keys), [*keys, "day"]).select("*", names)
    key = [*keys, "model", "fold"]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        if train.empty or test.empty:
            return pd.DataFrame(columns=[*key, "r2", "rmse", "mae"])
        y = test["y"].to_numpy()
        error = y - boosted_scores(np.stack(train["x"]), train["y"].to_numpy(), np.stack(test["x"]), **models[pdf["model"].iloc[0]])
        spread = ((y - y.mean()) ** 2).sum()
        return pdf[key].head(1).assign(r2=1 - (error ** 2).sum() / spread if spread else None,
                                       rmse=np.sqrt((error ** 2).mean()), mae=np.abs(error).mean())

    types = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in folds.select(*key).schema)
    return folds.groupBy(*key).applyInPandas(score, types + "r2 double, rmse double, mae double")


def _means(scores: DataFrame, *keys) -> DataFrame:
    return scores.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in ("r2", "rmse", "mae")])


def lag_features(series: DataFrame, lag: int, cols=("total_qty", "total_sales", "total_unique_item")) -> tuple:
    """Series with ``lag``-row lags of ``cols`` and calendar columns."""
    lagged = demand.with_lags(demand.calendar_features(series), {c: lag for c in cols})
    return lagged, [f"lag_{c}_{lag}" for c in cols] + CALENDAR


def select_lag(series: DataFrame, lags=(3, 6, 9, 12), target: str = "total_qty", splits: int = 5) -> DataFrame:
    """Mean backtest errors of a decision tree and a boosted model for each lag:
    ``model, lag, r2, rmse, mae``."""
    rows = [_model_rows(*lag_features(series, lag), target, F.lit(lag).alias("lag")) for lag in lags]
    return _means(backtest(reduce(DataFrame.unionByName, rows), MODELS, splits, ("lag",)), "model", "lag")


def select_sma(series: DataFrame, windows=range(1, 16), target: str = "total_qty", splits: int = 5) -> DataFrame:
    """Mean backtest errors of a boosted model on each lagged moving-average
    window: ``window, r2, rmse, mae``."""
    base = demand.calendar_features(series)
    rows = [_model_rows(demand.lagged_sma(base, target, n), [f"sma_{target}_{n}", *CALENDAR], target, F.lit(n).alias("window"))
            for n in windows]
    return _means(backtest(reduce(DataFrame.unionByName, rows), {"gbt": MODELS["gbt"]}, splits, ("window",)), "window")


def fit_forecaster(features: DataFrame, feature_cols: list[str], target: str = "total_qty", draws: int = 100,
                   splits: int = 10, train: float = 0.8, seed: int = 0) -> tuple[DataFrame, dict]:
    """Random search of boosted-regressor settings on expanding folds of the
    training days (lowest mean squared error wins), then a fit on all training
    days and a forecast of the test days next to the training-mean baseline.

    Returns ``(predictions, best_settings)``; predictions hold ``day,
    <target>, prediction, baseline``.  With too few days for the folds the first
    settings drawn are used.
    """
    rng = random.Random(seed)
    settings = {str(i): {k: rng.choice(v) for k, v in REGRESSOR_GRID.items()} for i in range(draws)}
    split = materialize(demand.chronological_split(_model_rows(features, feature_cols, target), train))
    scores = backtest(split.filter("split = 'train'").drop("split"), settings, splits)
    winner = scores.groupBy("model").agg(F.avg(F.col("rmse") ** 2).alias("mse")).orderBy("mse", F.col("model").cast("int")).first()
    best = settings[winner["model"] if winner else "0"]

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        past, ahead = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        if past.empty or ahead.empty:
            return ahead.assign(prediction=None, baseline=None)[["day", "y", "prediction", "baseline"]]
        guess = boosted_scores(np.stack(past["x"]), past["y"].to_numpy(), np.stack(ahead["x"]), **best)
        return ahead[["day", "y"]].assign(prediction=guess, baseline=past["y"].mean())

    out = split.groupBy().applyInPandas(forecast, "day date, y double, prediction double, baseline double")
    return out.withColumnRenamed("y", target), best


def _series_forecast(pdf: pd.DataFrame, key: str, target: str, lags: tuple, train: float) -> pd.DataFrame:
    """Ridge regression on lagged values and weekday for one series, against
    the training-mean baseline on the last ``1 - train`` share of rows.

    Test days are those of that share with all lags.  A series too short to fit
    has both rows with null scores."""
    pdf = pdf.sort_values("day").reset_index(drop=True)
    y = pdf[target].astype("float64").to_numpy()
    n = len(y)
    cols = [np.roll(y, L) for L in lags]
    X = np.column_stack(cols + [np.eye(7)[pd.to_datetime(pdf["day"]).dt.weekday.to_numpy()]]) if n else np.empty((0, 0))
    valid = np.arange(n) >= max(lags)
    cut = int(np.floor(train * n))
    tr = valid & (np.arange(n) < cut)
    te = valid & (np.arange(n) >= cut)
    out = [{key: pdf[key].iloc[0], "model": name, "test_days": int(te.sum())} for name in ("ridge", "baseline")]
    if tr.sum() >= 2 and te.sum() >= 1:
        A = np.column_stack([np.ones(tr.sum()), X[tr]])
        coef = np.linalg.solve(A.T @ A + 1e-3 * np.eye(A.shape[1]), A.T @ y[tr])
        pred = np.column_stack([np.ones(te.sum()), X[te]]) @ coef
        base = np.full(te.sum(), y[tr].mean())
        for row, p in zip(out, (pred, base)):
            err = y[te] - p
            sst = ((y[te] - y[te].mean()) ** 2).sum()
            row |= {"r2": float(1 - (err ** 2).sum() / sst) if sst > 0 else None,
                    "rmse": float(np.sqrt((err ** 2).mean())), "mae": float(np.abs(err).mean()),
                    "mape": float((np.abs(err) / np.maximum(np.abs(y[te]), 1e-12)).mean())}
    return pd.DataFrame(out, columns=[key, "model", "test_days", "r2", "rmse", "mae", "mape"])


def forecast_by_series(series: DataFrame, key: str = "Country", target: str = "total_qty",
                       lags: tuple = (1, 7), train: float = 0.8) -> DataFrame:
    """One forecaster per series, all series in parallel: each group is one
    series (bounded by the number of days) handled in one task."""
    schema = f"{key} string, model string, test_days int, r2 double, rmse double, mae double, mape double"
    data = series.select(key, "day", F.col(target).cast("double").alias(target))
    return data.groupBy(key).applyInPandas(lambda p: _series_forecast(p, key, target, lags, train), schema)
