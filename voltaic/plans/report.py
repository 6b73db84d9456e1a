"""The data behind the operations report: KPI pairs plus battery, station, fleet-health and plan sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.operators import analytics, health, quality, rebalance
from voltaic.session import reliable_checkpoint
from voltaic.sources import writers

STATION_SHEET = [
    "station_id", "name", "city", "capacity", "inventory_count", "status", "utilization_rate", "daily_swaps_7d_avg",
]
BATTERY_SHEET = ["battery_id", "chemistry_type", "current_health", "cycle_count", "replacement_risk", "status"]


def metric_pairs(one_row: DataFrame) -> DataFrame:
    """Unpivot a one-row table into (metric, value): field name with spaces for underscores, words capitalised."""
    cols = [c for c in one_row.columns]
    as_double = one_row.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = as_double.unpivot([], cols, "metric", "value")
    return long.select(F.initcap(F.regexp_replace("metric", "_", " ")).alias("metric"), "value")


def fleet_pairs(summary: DataFrame) -> DataFrame:
    scalars = summary.select("total_batteries", "avg_soh", "median_soh", "avg_cycles", "replace_within_30_days")
    maps = summary.select(
        F.explode(F.map_concat(
            F.transform_keys("soh_distribution", lambda k, v: F.concat(F.lit("SOH "), k)),
            F.transform_keys("risk_distribution", lambda k, v: F.concat(F.lit("Risk "), k)),
        )).alias("metric", "value")
    ).select("metric", F.col("value").cast("double").alias("value"))
    return metric_pairs(scalars).unionByName(maps)


def report_tables(spark: SparkSession, swaps: DataFrame, batteries: DataFrame, stations: DataFrame,
                  forecasts: DataFrame, target: str, as_of=None, battery_rows: int = 2000,
                  plan_rows: int = 8) -> DataFrame:
    """Write every sheet under ``target`` as one published version and return the KPI pairs."""
    a = AsOf.of(as_of)
    kpis = metric_pairs(analytics.network_kpis(swaps, batteries, stations, a))
    balance = reliable_checkpoint(rebalance.station_balance(stations, rebalance.expected_demand(forecasts, a)))
    # optimal plans can tie: both sheets have to come from the same one
    plan = reliable_checkpoint(rebalance.prioritize_transfers(rebalance.optimal_transfers(balance)[0], balance))
    sheets = {
        "kpis": kpis,
        "batteries": batteries.select(*BATTERY_SHEET).orderBy("battery_id").limit(battery_rows),
        "stations": quality.enrich_stations(stations).select(*STATION_SHEET),
        "fleet_health": fleet_pairs(health.fleet_health_summary(batteries)),
        "transfer_plan": plan,
        "transfer_plan_top": plan.orderBy(F.desc("urgency"), "from_station_id", "to_station_id").limit(plan_rows),
    }
    writers.publish_versioned(sheets, target, a.ts.strftime("as_of=%Y%m%dT%H%M%S"))
    return writers.read_current(spark, target, "kpis")
