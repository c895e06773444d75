"""Settings searches, backtests and segment explanations on data with known answers."""

import datetime as dt

import numpy as np
import pytest

from retailspark.operators import customers, demand, forecasting
from retailspark.schema import PROFILE_FEATURES


@pytest.fixture(scope="module")
def segmented(spark):
    """Made-up profiles: recency and frequency alone decide the segment, the rest is noise."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        x = rng.random(len(PROFILE_FEATURES))
        rows.append((i + 1, *map(float, x), int(x[0] > 0.5) + 2 * int(x[1] > 0.7)))
    columns = ", ".join(f"{c} double" for c in PROFILE_FEATURES)
    return spark.createDataFrame(rows, f"CustomerID long, {columns}, cluster int").cache()


@pytest.fixture(scope="module")
def echo(spark):
    """A made-up daily series in which each value repeats the one six rows before, with a little noise."""
    rng = np.random.default_rng(2)
    y = list(rng.integers(10, 1000, 6).astype(float))
    while len(y) < 300:
        y.append(y[-6] + rng.normal(0, 3) if len(y) % 60 else float(rng.integers(10, 1000)))
    y = [float(v) for v in y]
    start = dt.date(2023, 1, 1)
    return spark.createDataFrame([(start + dt.timedelta(days=i), v, v, 1) for i, v in enumerate(y)],
                                 "day date, total_qty double, total_sales double, total_unique_item int").cache()


def test_the_lag_that_repeats_wins(echo):
    scores = {(r.model, r.lag): r.rmse for r in forecasting.select_lag(echo).collect()}
    assert len(scores) == 8
    assert all(min((rmse, lag) for (m, lag), rmse in scores.items() if m == model)[1] in (6, 12) for model in ("tree", "gbt"))
    assert scores["gbt", 6] < 0.6 * min(scores["gbt", 3], scores["gbt", 9])


def test_moving_average_backtest_has_a_row_per_window(echo):
    rows = {r.window: r for r in forecasting.select_sma(echo, (1, 2, 7)).collect()}
    assert set(rows) == {1, 2, 7} and all(r.rmse >= r.mae > 0 for r in rows.values())


def test_searched_forecaster_beats_the_mean(echo):
    data, features = forecasting.lag_features(echo, 6)
    forecast, best = forecasting.fit_forecaster(data, features, draws=8, splits=4)
    rows = forecast.collect()
    assert len(rows) == 294 - int(0.8 * 294) and set(best) == set(forecasting.REGRESSOR_GRID)
    error = lambda column: sum((r["total_qty"] - r[column]) ** 2 for r in rows)
    assert error("prediction") < 0.5 * error("baseline")
    short, _ = forecasting.fit_forecaster(data.filter("day < DATE'2023-01-09'"), features, draws=2)
    assert [(r["prediction"] is not None) for r in short.collect()] == [True]


def test_lags_by_calendar_day(spark):
    days = [(dt.date(2023, 1, d), d) for d in (1, 2, 4, 5, 9)]
    series = spark.createDataFrame(days, "day date, total_qty int")
    got = demand.with_lags(series, {"total_qty": 2}, densify=True).orderBy("day").collect()
    assert [r.lag_total_qty_2 for r in got] == [None, None, 2, 0, 0]


def test_recency_since_the_last_invoice(spark):
    at = dt.datetime(2023, 1, 1, 12)
    lines = spark.createDataFrame([(f"{c}-{d}", at + dt.timedelta(days=d), c, 1.0) for c, d in ((1, 0), (1, 3), (2, 1), (3, 10))],
                                  "InvoiceNo string, InvoiceDate timestamp_ntz, CustomerID long, total_spend double")
    assert dict(customers.recency(lines).collect()) == {1: 3, 2: 9, 3: 0}
    assert dict(customers.recency(lines, since_last=True).collect()) == {1: 7, 2: 9, 3: 0}
