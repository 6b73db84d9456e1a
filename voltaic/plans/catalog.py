"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
query reads the tables it needs, cleans them with the library's own rules and
runs the operator with its default parameters (``as_of`` 2025-12-31 23:59:59
UTC).  Jobs that write (ETL, exports, refreshes, stores, streams) write under
``session.output_root(spark)``, a folder shared by the cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import (
    analytics,
    anomaly,
    features,
    forecast,
    health,
    marts,
    operations,
    planning,
    quality,
    rebalance,
    summaries,
)
from voltaic.functions.asof import AsOf
from voltaic.plans import etl, intake, pages, refresh, report, runs
from voltaic.plans.inputs import Inputs
from voltaic.session import output_root, pin_utc
from voltaic.sources import writers
from voltaic.sources.tables import STORED_COLUMNS
from voltaic.streaming import swaps as swap_stream


A = AsOf.of(None)
SWAP_FEATURE_INPUTS = ["duration_seconds", "energy_delivered_kwh", "revenue_inr", "soh_at_swap", "timestamp"]


def _baseline_swaps(i: Inputs) -> DataFrame:
    """Clean events of the 30 days before the as-of date, as the what-if baselines need them."""
    return i.swaps(["station_id", "timestamp", "outcome"], A.midnight(-30), A.midnight(0))


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one data folder, under the session's shared output root."""
    pin_utc(spark)
    tag = hashlib.md5(writers.qualified(spark, data_dir).encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{job}/{tag}"

# --- cleaning and audits ----------------------------------------------------


def validate_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).batteries()


def validate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stations()


def validate_swap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).swaps()


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).vehicles()


def audit_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.audit_uploads({n: i.raw_plain(n) for n in ("stations", "batteries", "swap_events")})


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.audit_constraints({n: i.raw_plain(n) for n in ("stations", "batteries", "vehicles", "swap_events")})


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    names = ("stations", "batteries", "vehicles", "swap_events", "daily_demand_forecasts", "inventory_transfers")
    return quality.find_orphans({n: i.raw_plain(n) for n in names})


def enrich_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enrich_stations(Inputs(spark, data_dir).stations()).select(
        "station_id", "utilization_rate", "daily_swaps_7d_avg", "revenue_7d_inr"
    )


def enrich_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enrich_batteries(Inputs(spark, data_dir).first_batteries()).select(
        "battery_id", "current_health", "thermal_stress_score", "replacement_risk", "avg_temperature",
        "peak_temperature",
    )


# --- analytics ----------------------------------------------------------------


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["timestamp", "outcome", "revenue_inr"], A.days_before(30), A.ts)
    return analytics.network_kpis(swaps, i.batteries(), i.stations())


def station_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["station_id", "timestamp", "outcome", "revenue_inr", "duration_seconds"], A.days_before(30), A.ts)
    return analytics.station_rankings(i.stations(), swaps)


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["station_id", "timestamp", "outcome"], A.days_before(60), A.ts)
    return analytics.rolling_demand(swaps)


def battery_revenue_top(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["battery_out_id", "timestamp", "outcome", "revenue_inr"], A.midnight(-90), A.ts)
    return analytics.battery_revenue_top(swaps, i.batteries())


def station_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["station_id", "timestamp", "outcome", "revenue_inr"], A.midnight(-60), A.ts)
    return analytics.station_demand_trend(swaps, i.stations())


def degradation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.degradation_cohorts(Inputs(spark, data_dir).batteries())


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(
        ["timestamp", "outcome", "revenue_inr", "duration_seconds"], A.midnight(-30), A.ts
    )
    return analytics.demand_heatmap(swaps)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.anomaly_summary(Inputs(spark, data_dir).stored("anomaly_records"))


def station_inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.station_inventory_risk(i.stations(), i.stored("daily_demand_forecasts"))


# --- marts ----------------------------------------------------------------------


def station_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(
        ["station_id", "timestamp", "outcome", "is_anomalous", "revenue_inr", "duration_seconds", "energy_delivered_kwh"]
    )
    return marts.station_daily_performance(swaps, i.stations())


def cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cohort_mart(Inputs(spark, data_dir).batteries())


def hourly_demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(
        ["station_id", "timestamp", "outcome", "revenue_inr", "duration_seconds"], A.days_before(90), A.ts
    )
    return marts.hourly_demand_pattern(swaps, i.stations())


def battery_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(
        ["battery_out_id", "timestamp", "outcome", "revenue_inr", "energy_delivered_kwh"], A.days_before(180), A.ts
    )
    return marts.battery_revenue_ranking(swaps, i.batteries())


# --- features, profiles and listings ------------------------------------------


def battery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.battery_features(Inputs(spark, data_dir).batteries()).select(
        "battery_id", "age_days", "soh_category", "degradation_rate", "estimated_remaining_cycles"
    )


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.station_features(Inputs(spark, data_dir).stations()).select(
        "station_id", "utilization_rate", "utilization_tier", "available_capacity"
    )


def swap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["station_id", "timestamp", "revenue_inr", "energy_delivered_kwh"])
    return features.swap_features(swaps).select(
        "event_id", "hour", "day_of_week", "month", "quarter", "week", "swap_date", "is_weekend", "is_peak_hour",
        "revenue_per_kwh", "station_daily_swaps",
    )


def battery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.battery_profile(Inputs(spark, data_dir).batteries())


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.station_profile(Inputs(spark, data_dir).first_stations())


def find_stations(spark: SparkSession, data_dir: str, city: str | None = "Varenpur", status: str | None = "operational") -> DataFrame:
    return features.find_stations(Inputs(spark, data_dir).stations(), city=city, status=status)


def swap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.swap_flags(Inputs(spark, data_dir).swaps(["timestamp", "duration_seconds"]))


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.vehicle_segments(Inputs(spark, data_dir).vehicles())


def critical_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.critical_batteries(Inputs(spark, data_dir).batteries())


def high_risk_batteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.high_risk_batteries(Inputs(spark, data_dir).batteries())


def degradation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.degradation_candidates(Inputs(spark, data_dir).batteries())


def low_inventory_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.low_inventory_stations(Inputs(spark, data_dir).stations())


def vehicle_swap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["vehicle_id", "timestamp", "station_id", "outcome", "revenue_inr"])
    return features.vehicle_swap_history(swaps)


def recent_anomalous_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(
        ["timestamp", "station_id", "vehicle_id", "anomaly_score", "outcome", "is_anomalous"]
    )
    return features.recent_anomalous_swaps(swaps)


def station_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.station_map_layer(quality.enrich_stations(Inputs(spark, data_dir).stations()))


# --- dashboard summaries ---------------------------------------------------------


def daily_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_swaps(Inputs(spark, data_dir).raw_plain("swap_events"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return summaries.overview_kpis(
        summaries.daily_swaps(i.raw_plain("swap_events")), i.batteries(), quality.enrich_stations(i.stations())
    )


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_moving_average(summaries.daily_swaps(Inputs(spark, data_dir).raw_plain("swap_events")))


def hourly_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_demand_index(Inputs(spark, data_dir).swaps(["station_id", "timestamp"]))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.city_summary(quality.enrich_stations(Inputs(spark, data_dir).stations()))


def soh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.soh_bands(Inputs(spark, data_dir).batteries())


def soh_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.soh_histogram(Inputs(spark, data_dir).batteries())


def anomaly_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.anomaly_score_histogram(Inputs(spark, data_dir).stored("anomaly_records"))


def soh_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.soh_box_stats(Inputs(spark, data_dir).batteries())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return summaries.category_counts(i.batteries(), i.stations(), i.stored("anomaly_records"))


def soh_cycle_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.soh_cycle_trendline(Inputs(spark, data_dir).batteries())


def top_stations_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_stations_by_revenue(quality.enrich_stations(Inputs(spark, data_dir).stations()))


def batteries_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batteries_per_station(Inputs(spark, data_dir).batteries())


def swap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.swap_counts(Inputs(spark, data_dir).swaps(["station_id", "timestamp"], A.midnight(-29), A.ts))


def station_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.station_network_summary(Inputs(spark, data_dir).stations())


def cohort_soh_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cohort_soh_quantiles_approx(Inputs(spark, data_dir).batteries())


# --- battery health -----------------------------------------------------------------


def modelled_soh(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.modelled_soh(Inputs(spark, data_dir).batteries())


def thermal_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.thermal_stress(Inputs(spark, data_dir).batteries())


def replacement_risk_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.replacement_risk_points(Inputs(spark, data_dir).batteries())


def replacement_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.replacement_risk_factors(Inputs(spark, data_dir).batteries())


def degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.degradation_trend(Inputs(spark, data_dir).stored("battery_readings"))


def soh_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.soh_drop_scan(Inputs(spark, data_dir).stored("battery_readings"))


def lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.lifecycle_report(Inputs(spark, data_dir).batteries())


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.health_report(Inputs(spark, data_dir).batteries())


def fleet_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.fleet_health_summary(Inputs(spark, data_dir).batteries())


# --- demand forecasting ----------------------------------------------------------


def _year_of_swaps(i: Inputs) -> DataFrame:
    """Clean events of the 365 days that demand series cover."""
    return i.swaps(["station_id", "timestamp", "outcome"], A.midnight(-365), A.ts)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return forecast.demand_series(_year_of_swaps(i), i.stations())


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.calendar_features(_series(spark, data_dir))


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.lag_rolling_features(_series(spark, data_dir))


def ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.ewm_features(_series(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.time_series_folds(forecast.lag_rolling_features(_series(spark, data_dir)))


def backtest_metrics_lag7(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.lag7_backtest(forecast.feature_rows(_series(spark, data_dir)))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_demand(_series(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.backtest(_series(spark, data_dir))


def forecast_from_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["station_id", "timestamp", "outcome"], A.midnight(-372), A.ts)
    return runs.stored_model_forecast(spark, swaps, i.stations(), job_dir(spark, "demand_models", data_dir))


def network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.network_forecast(Inputs(spark, data_dir).stored("daily_demand_forecasts"))


# --- anomaly detection --------------------------------------------------------------


def battery_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.battery_anomaly_features(Inputs(spark, data_dir).batteries())


def swap_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.swap_anomaly_features(Inputs(spark, data_dir).swaps(SWAP_FEATURE_INPUTS))


def battery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.battery_anomalies(Inputs(spark, data_dir).batteries())


def swap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.swap_anomalies(Inputs(spark, data_dir).swaps(SWAP_FEATURE_INPUTS))


def score_new_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(SWAP_FEATURE_INPUTS)
    return runs.score_new_swaps_run(spark, swaps, job_dir(spark, "swap_detector", data_dir))


def station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.station_anomalies(Inputs(spark, data_dir).first_stations())


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return anomaly.anomaly_report(i.batteries(), i.swaps(SWAP_FEATURE_INPUTS), i.first_stations())


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.top_anomalies(Inputs(spark, data_dir).stored("anomaly_records"))


# --- rebalancing -----------------------------------------------------------------------


def _balance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rebalance.station_balance(i.stations(), rebalance.expected_demand(i.stored("daily_demand_forecasts")))


def station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balance(spark, data_dir)


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance.transfer_candidates(_balance(spark, data_dir))


def optimal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance.optimal_transfers(_balance(spark, data_dir))[0]


def greedy_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance.greedy_transfers(_balance(spark, data_dir))


def prioritize_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    balance = _balance(spark, data_dir)
    return rebalance.prioritize_transfers(rebalance.greedy_transfers(balance), balance)


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance.transfer_summary(Inputs(spark, data_dir).stored("inventory_transfers"), _balance(spark, data_dir))


# --- what-if planning -------------------------------------------------------------------


def expansion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return planning.expansion_impact(i.stored("what_if_scenarios"), _baseline_swaps(i), i.stations())


def demand_shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return planning.demand_shock_impact(i.stored("what_if_scenarios"), _baseline_swaps(i), i.stations())


def retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return planning.retirement_impact(i.stored("what_if_scenarios"), i.batteries(), _baseline_swaps(i), i.stations())


# --- jobs that write ------------------------------------------------------------------


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.run_etl(spark, data_dir, job_dir(spark, "etl", data_dir))


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    tables = {
        "stations": i.stations(),
        "batteries": i.batteries(),
        "vehicles": i.vehicles(),
        "swap_events": i.swaps().withColumn("swap_date", F.to_date("timestamp")),
    }
    return writers.export_parquet(tables, job_dir(spark, "export", data_dir), {"swap_events": ["swap_date"]})


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return refresh.refresh_marts(spark, i.swaps(), i.stations(), i.batteries(), job_dir(spark, "marts", data_dir))


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return runs.demand_forecast_run(spark, _year_of_swaps(i), i.stations(), job_dir(spark, "store", data_dir))


def anomaly_scan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return runs.anomaly_scan_run(
        spark, i.batteries(), i.swaps(SWAP_FEATURE_INPUTS), i.first_stations(), job_dir(spark, "store", data_dir)
    )


def rebalancing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return runs.rebalancing_run(spark, i.stations(), i.stored("daily_demand_forecasts"), job_dir(spark, "store", data_dir))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return report.report_tables(
        spark, i.swaps(["timestamp", "outcome", "revenue_inr"], A.days_before(30), A.ts), i.batteries(), i.stations(),
        i.stored("daily_demand_forecasts"), job_dir(spark, "report", data_dir),
    )


def apply_health_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return runs.apply_health_readings_job(
        spark, i.batteries(), i.stored("battery_readings"), job_dir(spark, "batteries_readings", data_dir)
    )


def swap_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "stream", data_dir)
    swap_stream.ingest_swap_stream(
        spark, f"{data_dir.rstrip('/')}/swap_events.parquet", f"{base}/clean_events", f"{base}/_checkpoints/ingest"
    )
    return swap_stream.read_ingested(spark, f"{base}/clean_events")


def stream_station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "stream", data_dir)
    swap_stream.ingest_swap_stream(
        spark, f"{data_dir.rstrip('/')}/swap_events.parquet", f"{base}/clean_events", f"{base}/_checkpoints/ingest"
    )
    swap_stream.station_daily_counts_stream(
        spark, f"{base}/clean_events", f"{base}/station_daily_counts", f"{base}/_checkpoints/counts"
    )
    return swap_stream.read_day_totals(spark, f"{base}/station_daily_counts")


def merge_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    current = i.stations()
    fields = [c for c in STORED_COLUMNS["stations"] if c not in ("station_id", "created_at", "updated_at")]
    return runs.merge_changes_job(
        spark, current, quality.station_changes(i.raw("stations"), current, A.lit), "station_id", fields,
        job_dir(spark, "stations_merge", data_dir),
    )


def battery_page(spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 50) -> DataFrame:
    target = job_dir(spark, "battery_list", data_dir)
    pages.publish_list(features.battery_list(Inputs(spark, data_dir).batteries()), "battery_id", target)
    return pages.read_page(spark, target, page, page_size)


# --- follow-up of operations ------------------------------------------------------


def cohort_revenue_by_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["timestamp", "outcome", "battery_out_id", "revenue_inr"], A.midnight(-90), A.ts)
    return operations.cohort_revenue_by_chemistry(swaps, i.batteries())


def transfer_execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.transfer_execution_rate(Inputs(spark, data_dir).stored("inventory_transfers"))


def vehicle_activity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return operations.vehicle_activity_drift(i.vehicles(), i.swaps(["timestamp", "outcome", "vehicle_id"]))


def station_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return operations.station_outage_impact(i.stations(), i.swaps(["station_id", "timestamp", "outcome"]))


def operator_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    swaps = i.swaps(["timestamp", "outcome", "vehicle_id", "energy_delivered_kwh", "revenue_inr"])
    return operations.operator_statements(swaps, i.vehicles())


def network_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.network_slice(Inputs(spark, data_dir).stations(), daily_swaps(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return operations.forecast_accuracy(i.stored("daily_demand_forecasts"), i.swaps(["station_id", "timestamp", "outcome"]))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["event_id", "station_id", "timestamp", "outcome", "vehicle_id"])
    return operations.stockout_episodes(swaps)


def battery_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["event_id", "timestamp", "outcome", "battery_out_id", "battery_in_id", "vehicle_id"])
    return operations.battery_trips(swaps)


def station_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["event_id", "timestamp", "outcome", "battery_out_id", "battery_in_id", "vehicle_id", "station_id"]
    return operations.station_pair_traffic(Inputs(spark, data_dir).swaps(columns))


def refused_swap_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    swaps = Inputs(spark, data_dir).swaps(["event_id", "timestamp", "outcome", "vehicle_id", "station_id"])
    return operations.refused_swap_followup(swaps)


def restated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.restated_station_days(Inputs(spark, data_dir).raw("swap_events").filter(quality.swap_event_is_valid()))


def battery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.battery_survival_curve(i.batteries(), i.stored("battery_readings"))


def intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.intake_report(spark, Inputs(spark, data_dir).raw_tables(), job_dir(spark, "intake", data_dir))
