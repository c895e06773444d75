import datetime as dt

from pyspark.sql import functions as F

from retailspark.operators import demand, forecasting


def _weekly_series(spark, countries=("A", "B"), days=140):
    rows = []
    for ci, c in enumerate(countries):
        for t in range(days):
            day = dt.date(2023, 1, 2) + dt.timedelta(days=t)
            rows.append((c, day, float(100 + 10 * ci + 30 * (day.weekday() == 4) + (t % 7))))
    return spark.createDataFrame(rows, "Country string, day date, total_qty double")


def test_folds_never_train_on_the_future(spark):
    series = _weekly_series(spark, ("A",)).drop("Country")
    folds = demand.expanding_folds(series, 5).collect()
    for f in range(1, 6):
        train = [r["day"] for r in folds if r["fold"] == f and r["role"] == "train"]
        test = [r["day"] for r in folds if r["fold"] == f and r["role"] == "test"]
        assert train and test and max(train) < min(test)
        assert len(test) == 140 // 6


def test_per_series_forecast_beats_the_mean_on_held_out_days(spark):
    out = forecasting.forecast_by_series(_weekly_series(spark), "Country", "total_qty")
    got = {(r["Country"], r["model"]): r for r in out.collect()}
    for c in ("A", "B"):
        assert got[(c, "ridge")]["rmse"] < 0.5 * got[(c, "baseline")]["rmse"]
        assert got[(c, "ridge")]["test_days"] == got[(c, "baseline")]["test_days"] > 0


def test_series_too_short_to_fit_keep_their_rows(spark):
    for days, test_days in ((1, 0), (9, 2), (11, 3)):
        got = forecasting.forecast_by_series(_weekly_series(spark, days=days), "Country", "total_qty").collect()
        assert sorted(tuple(r) for r in got) == [
            (c, model, test_days, None, None, None, None) for c in ("A", "B") for model in ("baseline", "ridge")]


def test_lag_features_only_look_back(spark):
    series = _weekly_series(spark, ("A",)).drop("Country").withColumns(
        {"total_sales": F.col("total_qty") * 2, "total_unique_item": F.lit(1)})
    data, feats = forecasting.lag_features(series, 3)
    rows = sorted(data.collect(), key=lambda r: r["day"])
    for i, r in enumerate(rows):
        assert r["lag_total_qty_3"] == (rows[i - 3]["total_qty"] if i >= 3 else None)
    assert "total_qty" not in feats
