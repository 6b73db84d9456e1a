"""Model runs that store their results: demand forecasts, anomaly scans, transfer plans.

Each run computes its result with the library's operators, appends it to the
stored table with a keyed insert (so a rerun with the same inputs stores
nothing new) and writes a small report beside it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import md5_id
from voltaic.operators import anomaly, forecast, health, rebalance
from voltaic.session import reliable_checkpoint
from voltaic.sources import writers
from voltaic.sources.keyed import KeyedTable

FORECAST_KEYS = ["station_id", "forecast_date", "model_version"]


def _report(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True, default=str),)], "report string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def demand_forecast_run(spark: SparkSession, swaps: DataFrame, stations: DataFrame, store: str, as_of=None,
                        horizon: int = 7, model_version: str = forecast.MODEL_VERSION) -> DataFrame:
    """Forecast every station with enough history, store new (station, date, version) keys, report the rest."""
    a = AsOf.of(as_of)
    series = reliable_checkpoint(forecast.demand_series(swaps, stations, a))
    fc = forecast.forecast_demand(series, a, horizon=horizon, model_version=model_version,
                                  min_history=forecast.MIN_HISTORY_DAYS)
    fc = reliable_checkpoint(fc)
    rows = fc.select(
        md5_id("station_id", "date", "model_version").alias("forecast_id"),
        "station_id", F.col("date").alias("forecast_date"), "predicted_swaps", "confidence_lower",
        "confidence_upper", "model_version", a.lit.alias("created_at"),
    )
    inserted, skipped = KeyedTable(spark, f"{store}/daily_demand_forecasts", FORECAST_KEYS).insert_new(
        rows, [F.col("created_at"), F.col("forecast_id")]
    )
    lengths = series.groupBy("station_id").agg(F.count(F.lit(1)).alias("days"))
    short = lengths.filter(F.col("days") < forecast.MIN_HISTORY_DAYS)
    short.write.mode("overwrite").parquet(f"{store}/_runs/forecast/as_of={a.ts:%Y%m%dT%H%M%S}/skipped_stations")
    forecast.backtest_metrics(fc).write.mode("overwrite").parquet(
        f"{store}/_runs/forecast/as_of={a.ts:%Y%m%dT%H%M%S}/backtest_metrics"
    )
    _report(spark, f"{store}/_runs/forecast/as_of={a.ts:%Y%m%dT%H%M%S}/summary",
            {"inserted": inserted, "skipped_existing": skipped, "model_version": model_version})
    return fc.select(
        "station_id", F.col("date").alias("forecast_date"), "day_name", "predicted_swaps", "confidence_lower",
        "confidence_upper", "model_version",
    )


def anomaly_scan_run(spark: SparkSession, batteries: DataFrame, swaps: DataFrame, stations: DataFrame, store: str,
                     as_of=None) -> DataFrame:
    """Score batteries and swaps with forests and stations with rules; append new anomaly records."""
    a = AsOf.of(as_of)
    found = anomaly.findings(batteries, swaps, stations)
    if found is None:
        return spark.createDataFrame([], "anomaly_id string, entity_type string, entity_id string, anomaly_type string, "
                                         "severity string, score double, description string, detected_at timestamp, "
                                         "is_resolved boolean")
    records = reliable_checkpoint(anomaly.anomaly_records(found, a))
    inserted, skipped = KeyedTable(spark, f"{store}/anomaly_records", ["anomaly_id"]).insert_new(
        records.withColumn("resolved_at", F.lit(None).cast("timestamp"))
    )
    counts = records.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "warning").alias("warning"),
        F.count_if(F.col("severity") == "info").alias("info"),
    ).first().asDict()
    _report(spark, f"{store}/_runs/anomaly/as_of={a.ts:%Y%m%dT%H%M%S}/summary",
            {**counts, "inserted": inserted, "skipped_existing": skipped})
    return records


def stored_model_forecast(spark: SparkSession, swaps: DataFrame, stations: DataFrame, store: str, as_of=None,
                          age_days: int = 7) -> DataFrame:
    """Train and store a model per station as of ``age_days`` ago, then forecast from ``as_of`` with the stored ones."""
    a = AsOf.of(as_of)
    then = AsOf.of(a.days_before(age_days))
    version = f"{forecast.MODEL_VERSION}_{then.date(-1):%Y%m%d}"
    models = forecast.train_models(forecast.demand_series(swaps, stations, then))
    writers.publish_versioned({"models": models.withColumn("model_version", F.lit(version))}, store, version)
    stored = writers.read_current(spark, store, "models")
    found = forecast.forecast_from_models(stored, forecast.demand_series(swaps, stations, a), a)
    return found.select("station_id", "date", "day_name", "predicted_swaps", "confidence_lower", "confidence_upper",
                        F.lit(version).alias("model_version"), "trained_through")


def score_new_swaps_run(spark: SparkSession, swaps: DataFrame, store: str, as_of=None, days: int = 30) -> DataFrame:
    """Fit a detector on the swaps before the last ``days``, store it, and judge the later ones by the stored one."""
    a = AsOf.of(as_of)
    ts, start = F.col("timestamp"), F.lit(a.midnight(-days))
    anomaly.fit_swap_detector(swaps.filter(ts < start)).save(spark, store, f"before={a.midnight(-days):%Y%m%d}")
    stored = anomaly.Detector.load(spark, store, anomaly.SWAP_FEATURES)
    return anomaly.score_new_swaps(swaps.filter((ts >= start) & (ts <= a.lit)), stored)


def rebalancing_run(spark: SparkSession, stations: DataFrame, forecasts: DataFrame, store: str, as_of=None,
                    max_km: float = 50.0, model_version: str = "gbt_v2.4") -> DataFrame:
    """Plan transfers region by region, store the plan as pending transfers at ``as_of``, report the method."""
    a = AsOf.of(as_of)
    balance = rebalance.station_balance(stations, rebalance.expected_demand(forecasts, a, model_version))
    balance = reliable_checkpoint(balance)
    flows, method = rebalance.optimal_transfers(balance, max_km)
    plan = reliable_checkpoint(rebalance.prioritize_transfers(flows, balance))
    stored = plan.select(
        md5_id("from_station_id", "to_station_id", F.lit(a.ts.isoformat())).alias("transfer_id"),
        "from_station_id", "to_station_id", F.col("quantity").cast("int").alias("quantity"), "priority",
        F.lit("pending").alias("status"), a.lit.alias("recommended_at"), F.lit(None).cast("timestamp").alias("executed_at"),
        "reason",
    )
    inserted, skipped = KeyedTable(spark, f"{store}/inventory_transfers", ["transfer_id"]).insert_new(stored)
    _report(spark, f"{store}/_runs/rebalancing/as_of={a.ts:%Y%m%dT%H%M%S}/summary",
            {"method": method, "inserted": inserted, "skipped_existing": skipped, "max_km": max_km})
    return plan.select(
        "from_station_id", "to_station_id", F.col("quantity").cast("int").alias("quantity"), "distance_km", "urgency",
        "priority", "reason",
    )


def apply_health_readings_job(spark: SparkSession, batteries: DataFrame, readings: DataFrame, target: str,
                              as_of=None) -> DataFrame:
    """Apply the latest readings and publish the updated battery table as a new version."""
    a = AsOf.of(as_of)
    updated = health.apply_health_readings(batteries, readings, a)
    writers.publish_versioned({"batteries": updated}, target, a.ts.strftime("readings_as_of=%Y%m%dT%H%M%S"))
    return writers.read_current(spark, target, "batteries")


def merge_changes_job(spark: SparkSession, current: DataFrame, changes: DataFrame, key: str, columns: list[str], target: str,
                      as_of=None) -> DataFrame:
    """Store ``current`` by key and merge a change set into it, rejected whole on unknown or repeated ids.

    Only the parts of the stored table that hold a changed id are written again.
    """
    table = KeyedTable(spark, target, [key])
    table.replace(current)
    table.update(changes, columns, {"updated_at": AsOf.of(as_of).lit})
    return table.read()
