"""Worked values of the health and what-if formulas, forecast quality and planted anomalies."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltaic.operators import anomaly, forecast
from voltaic.operators.booster import Booster
from voltaic.plans import catalog
from voltaic.plans.inputs import Inputs

AS_OF = "2025-12-31 23:59:59"
D = dt.date(2025, 12, 31)

BATTERY = (
    "battery_id string, manufacturing_date date, chemistry_type string, cycle_count int, current_health double, "
    "nominal_capacity_kwh double, current_station_id string, status string, thermal_stress_score double, "
    "replacement_risk string, avg_temperature double, peak_temperature double"
)


def battery(spark, **kw):
    row = dict(
        battery_id="B1", manufacturing_date=D - dt.timedelta(days=365), chemistry_type="LFP", cycle_count=600,
        current_health=0.85, nominal_capacity_kwh=2.0, current_station_id=None, status="active",
        thermal_stress_score=0.25, replacement_risk="low", avg_temperature=28.0, peak_temperature=38.0,
    )
    row.update(kw)
    cols = [c.split()[0] for c in BATTERY.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in cols)], BATTERY)


def _events(spark, n_per_day: int, stations: list[str]):
    """Successful swaps spread evenly over the 30 days before D, made up for the test."""
    per_station = n_per_day * 30
    base = spark.range(per_station * len(stations))
    start = dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc)
    return base.select(
        F.col("id").cast("string").alias("event_id"),
        (F.lit(start) + F.make_interval(days=(F.col("id") % 30).cast("int"))).alias("timestamp"),
        F.element_at(F.array(*[F.lit(s) for s in stations]), (F.floor(F.col("id") / per_station) + 1).cast("int")).alias(
            "station_id"
        ),
        F.lit("success").alias("outcome"),
    )


def test_forecast_beats_lag7_and_band_laws(spark, sf001):
    fc = catalog.forecast_demand(spark, sf001).cache()
    assert fc.filter(~((F.col("confidence_lower") <= F.col("predicted_swaps"))
                       & (F.col("predicted_swaps") <= F.col("confidence_upper")))).count() == 0
    widths = fc.filter(F.col("confidence_lower") > 0).groupBy("station_id").agg(
        F.countDistinct(F.round(F.col("confidence_upper") - F.col("confidence_lower"), 1)).alias("w")
    )
    assert widths.filter(F.col("w") > 2).count() == 0
    assert fc.groupBy("station_id").count().filter(F.col("count") != 7).count() == 0
    model = fc.groupBy("station_id").agg(F.first("mae").alias("mae"))
    base = catalog.backtest_metrics_lag7(spark, sf001).join(model.select("station_id"), "station_id")
    assert model.agg(F.avg("mae")).first()[0] <= base.agg(F.avg("mae")).first()[0]


def test_time_series_folds_worked_value(spark):
    days = [D - dt.timedelta(days=k) for k in range(365, 0, -1)]
    series = spark.createDataFrame([("S", d, k % 9) for k, d in enumerate(days)], "station_id string, date date, daily_swaps bigint")
    feats = forecast.lag_rolling_features(series)
    assert feats.count() == 335
    folds = forecast.time_series_folds(feats).filter("role = 'test'").groupBy("fold").agg(F.count("*").alias("n"))
    assert sorted(r.n for r in folds.collect()) == [55] * 5


def test_battery_detector_flags_planted_extremes(spark, sf001):
    clean = Inputs(spark, sf001).batteries()
    planted = clean.limit(3).withColumns(
        {
            "battery_id": F.concat(F.lit("planted-"), F.col("battery_id")),
            "cycle_count": F.lit(9000),
            "current_health": F.lit(0.05),
            "thermal_stress_score": F.lit(1.0),
            "peak_temperature": F.lit(95.0),
        }
    )
    found = anomaly.battery_anomalies(clean.unionByName(planted)).cache()
    ids = {r.battery_id for r in found.collect()}
    assert all(r.battery_id in ids for r in planted.collect())
    n = clean.count() + 3
    assert 0.025 * n <= len(ids) <= 0.10 * n
    bad = found.filter(
        ~(((F.col("score") > 0.8) & (F.col("severity") == "critical"))
          | ((F.col("score") <= 0.8) & (F.col("score") > 0.5) & (F.col("severity") == "warning"))
          | ((F.col("score") <= 0.5) & (F.col("severity") == "info")))
    )
    assert bad.count() == 0


def test_ewm_of_a_long_series_stays_exact(spark):
    y = [(i * 7919) % 23 for i in range(3000)]
    start = dt.date(2015, 1, 1)
    series = spark.createDataFrame([("s", start + dt.timedelta(days=i), v) for i, v in enumerate(y)],
                                   "station_id string, date date, daily_swaps bigint")
    got = forecast.ewm_features(series).orderBy("date").collect()
    for span in (7, 30):
        r, num, den = 1 - 2 / (span + 1), 0.0, 0.0
        for row, v in zip(got, y):
            value = row[f"ewm_{span}"]
            assert value is None if not den else abs(value - num / den) < 1e-9
            num, den = num * r + v, den * r + 1


def test_station_with_40_days_is_forecast_and_backtested(spark):
    start = dt.date(2025, 11, 22)
    series = spark.createDataFrame([("s", start + dt.timedelta(days=i), i % 7) for i in range(39)],
                                   "station_id string, date date, daily_swaps bigint")
    found = forecast.forecast_demand(series).cache()
    assert found.count() == 7 and forecast.backtest(series).count() == 1


def test_stations_are_fitted_a_few_at_a_time_and_whole():
    rows = pd.DataFrame({"station_id": np.repeat([f"s{i}" for i in range(8)], 5), "day": np.tile(np.arange(5), 8)})
    for size in (3, 5, 12, 40):  # however the rows are cut into batches
        found = list(forecast._whole_stations(rows.iloc[i:i + size] for i in range(0, 40, size)))
        assert [len(few) for few in found] == [6, 2]
        assert [(own["station_id"].unique().tolist(), own["day"].tolist()) for few in found for own in few] == [
            ([f"s{i}"], [0, 1, 2, 3, 4]) for i in range(8)]


def test_stations_fitted_together_are_forecast_as_if_alone(spark):
    start = dt.date(2025, 12, 31)
    rows = [(f"s{i}", start - dt.timedelta(days=d), (d * (i + 3)) % 11) for i, n in enumerate((33, 40, 70, 150)) for d in range(1, n + 1)]
    series = spark.createDataFrame(rows, "station_id string, date date, daily_swaps bigint").coalesce(1)
    together = forecast.forecast_demand(series).collect()
    alone = [r for i in range(4) for r in forecast.forecast_demand(series.where(F.col("station_id") == f"s{i}")).collect()]
    assert len(together) == 28 and sorted(map(str, together)) == sorted(map(str, alone))
    assert {r.station_id for r in together if r.mae is None} == {"s0"}  # too short for a fold


def test_backtest_alone_equals_the_metrics_of_the_forecast(spark, sf0001):
    with_forecast = forecast.backtest_metrics(catalog.forecast_demand(spark, sf0001))
    assert sorted(with_forecast.collect()) == sorted(catalog.backtest_metrics(spark, sf0001).collect())


def test_stored_models_forecast_without_training(spark, sf0001):
    i = Inputs(spark, sf0001)
    swaps, stations = i.swaps(["station_id", "timestamp", "outcome"]), i.stations()
    then, now = dt.date(2025, 12, 24), dt.date(2025, 12, 31)
    models = forecast.train_models(forecast.demand_series(swaps, stations, f"{then} 23:59:59")).cache()
    assert {r.trained_through for r in models.select("trained_through").collect()} == {dt.date(2025, 12, 23)}
    # as of the day of training a stored model forecasts what training and forecasting at once does
    columns = ["station_id", "date", "predicted_swaps", "confidence_lower", "confidence_upper"]
    series = forecast.demand_series(swaps, stations, f"{then} 23:59:59")
    at_once = forecast.forecast_demand(series, f"{then} 23:59:59", min_history=36).select(columns)
    assert sorted(forecast.forecast_from_models(models, series, f"{then} 23:59:59").select(columns).collect()) == sorted(at_once.collect())
    found = catalog.forecast_from_stored_models(spark, sf0001).collect()
    assert len(found) == 7 * models.count() and {r.date for r in found} == {now + dt.timedelta(days=k) for k in range(7)}
    assert all(r.confidence_lower <= r.predicted_swaps <= r.confidence_upper and r.date.strftime("%A") == r.day_name for r in found)


def test_stored_detector_judges_each_swap_by_itself(spark, sf001):
    found = catalog.score_new_swaps(spark, sf001).collect()
    swaps = Inputs(spark, sf001).swaps(catalog.SWAP_FEATURE_INPUTS).cache()
    later = swaps.filter(F.col("timestamp").between(F.lit(dt.datetime(2025, 12, 1)), F.lit(dt.datetime(2025, 12, 31, 23, 59, 59))))
    assert 0.015 <= len(found) / later.count() <= 0.06
    detector = anomaly.fit_swap_detector(swaps.filter(F.col("timestamp") < F.lit(dt.datetime(2025, 12, 1))))
    even = F.crc32("event_id") % 2 == 0
    parts = [r for part in (even, ~even) for r in anomaly.score_new_swaps(later.filter(part), detector).collect()]
    assert sorted(parts) == sorted(found)


def test_swap_detector_flags_planted_extremes(spark, sf001):
    swaps = Inputs(spark, sf001).swaps(catalog.SWAP_FEATURE_INPUTS)
    planted = swaps.limit(3).withColumns({"event_id": F.concat(F.lit("planted-"), "event_id"), "duration_seconds": F.lit(5000),
                                          "energy_delivered_kwh": F.lit(60.0), "soh_at_swap": F.lit(0.1)})
    found = {r.event_id: r for r in anomaly.swap_anomalies(swaps.unionByName(planted)).collect()}
    assert sum(e.startswith("planted-") for e in found) == 3
    assert 0.015 <= len(found) / swaps.count() <= 0.06
    assert all(r.severity == ("critical" if r.score > 0.75 else "warning" if r.score > 0.45 else "info") for r in found.values())


def test_models_grown_together_equal_those_fitted_alone():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 9, (200, 6)).astype(float), rng.integers(0, 20, 200).astype(float)
    x[rng.random(x.shape) < 0.05] = np.nan
    sizes = [12, 60, 200]
    rows = np.concatenate([np.arange(n) for n in sizes])
    together = Booster().fit(x[rows], y[rows], np.repeat(np.arange(3), sizes))
    for k, n in enumerate(sizes):
        alone = Booster().fit(x[:n], y[:n])
        assert np.array_equal(together.predict(x, np.full(200, k)), alone.predict(x))
        assert np.array_equal(Booster.from_json(alone.to_json()).predict(x), alone.predict(x))
