"""Row-level features, served profiles and filtered listings.

Everything here is a projection or a filter over one table, so each operator
is a single narrow stage (no shuffle) except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import age_days, is_peak_hour, round_half_away, soh_category, weekday_mon0


def battery_features(batteries: DataFrame, as_of=None) -> DataFrame:
    """Age, SOH category, loss per 100 cycles and estimated remaining cycles of every battery."""
    a = AsOf.of(as_of)
    soh, cyc = F.col("current_health"), F.col("cycle_count")
    rate = (F.lit(1.0) - soh) / F.greatest(cyc, F.lit(1)) * 100
    remaining = F.greatest(soh - 0.6, F.lit(0.0)) / F.greatest(F.col("degradation_rate"), F.lit(1e-6)) * 100
    return batteries.withColumns(
        {
            "age_days": age_days("manufacturing_date", a.day),
            "soh_category": soh_category(soh),
            "degradation_rate": rate,
        }
    ).withColumn("estimated_remaining_cycles", remaining.cast("bigint"))


def station_features(stations: DataFrame) -> DataFrame:
    """Rack fill rate, fill tier (right-closed bins; 0 has no tier) and free rack space."""
    u = F.col("inventory_count") / F.greatest(F.col("capacity"), F.lit(1))
    tier = (
        F.when((F.col("utilization_rate") > 0) & (F.col("utilization_rate") <= 0.3), "underutilized")
        .when((F.col("utilization_rate") > 0.3) & (F.col("utilization_rate") <= 0.7), "normal")
        .when((F.col("utilization_rate") > 0.7) & (F.col("utilization_rate") <= 0.9), "high")
        .when((F.col("utilization_rate") > 0.9) & (F.col("utilization_rate") <= 1.01), "overloaded")
    )
    return stations.withColumn("utilization_rate", u).withColumns(
        {"utilization_tier": tier, "available_capacity": F.col("capacity") - F.col("inventory_count")}
    )


def swap_features(swaps: DataFrame) -> DataFrame:
    """Calendar parts, weekend and peak flags, revenue per kWh and same-day station volume.

    The same-day volume is a count per (station, day) combined map-side and
    joined back, so a station-day holding a large share of all events is
    counted in every task instead of being gathered into one window partition;
    the count table has one row per station-day and is broadcast when small.
    """
    ts = F.col("timestamp")
    out = swaps.withColumns(
        {
            "hour": F.hour(ts),
            "day_of_week": weekday_mon0(ts),
            "month": F.month(ts),
            "quarter": F.quarter(ts),
            "week": F.weekofyear(ts),
            "swap_date": F.to_date(ts),
        }
    )
    volume = out.groupBy("station_id", "swap_date").agg(F.count(F.lit(1)).alias("station_daily_swaps"))
    return out.withColumns(
        {
            "is_weekend": F.col("day_of_week") >= 5,
            "is_peak_hour": is_peak_hour("hour"),
            "revenue_per_kwh": F.col("revenue_inr") / F.greatest(F.col("energy_delivered_kwh"), F.lit(0.01)),
        }
    ).join(volume, ["station_id", "swap_date"], "left")


def battery_profile(batteries: DataFrame, as_of=None) -> DataFrame:
    """Served battery: age, SOH category, defaults for missing readings, swap eligibility."""
    return batteries.select("battery_id", *[c.alias(name) for name, c in _served_columns(as_of).items()])


def _served_columns(as_of=None) -> dict[str, Column]:
    risk = F.coalesce(F.col("replacement_risk"), F.lit("low"))
    return {
        "age_days": age_days("manufacturing_date", AsOf.of(as_of).day),
        "soh_category": soh_category("current_health"),
        "thermal_stress_score": F.coalesce("thermal_stress_score", F.lit(0.0)),
        "replacement_risk": risk,
        "avg_temperature": F.coalesce("avg_temperature", F.lit(25.0)),
        "peak_temperature": F.coalesce("peak_temperature", F.lit(35.0)),
        "is_eligible_for_swap": (F.col("status") == "active") & (F.col("current_health") >= 0.70) & (risk != "critical"),
    }


BATTERY_LIST = [
    "battery_id", "manufacturing_date", "chemistry_type", "cycle_count", "current_health", "nominal_capacity_kwh", "current_station_id",
    "status", "thermal_stress_score", "replacement_risk", "avg_temperature", "peak_temperature", "last_swap_at", "age_days",
    "soh_category", "is_eligible_for_swap",
]


def battery_list(batteries: DataFrame, as_of=None) -> DataFrame:
    """Stored columns of every battery with those that are derived when it is served."""
    return batteries.withColumns(_served_columns(as_of)).select(*BATTERY_LIST)


def station_profile(stations: DataFrame) -> DataFrame:
    """Served station: rounded fill rate, level (0.30 is normal), free space, ability to swap now."""
    cap, inv = F.col("capacity"), F.col("inventory_count")
    rate = F.when(cap <= 0, F.lit(0.0)).otherwise(round_half_away(inv / F.when(cap > 0, cap), 4))
    level = (
        F.when(F.col("utilization_rate") < 0.3, "underutilized")
        .when(F.col("utilization_rate") <= 0.7, "normal")
        .when(F.col("utilization_rate") <= 0.9, "high")
        .otherwise("overloaded")
    )
    return (
        stations.withColumn("utilization_rate", rate)
        .select(
            "station_id",
            "utilization_rate",
            level.alias("utilization_level"),
            F.greatest(cap - inv, F.lit(0)).alias("available_capacity"),
            ((F.col("status") == "operational") & (inv > 0)).alias("can_fulfill_swap"),
        )
    )


def swap_flags(swaps: DataFrame) -> DataFrame:
    """Fast-swap, peak-hour, weekday and weekend flags of every swap."""
    ts = F.col("timestamp")
    dow = weekday_mon0(ts)
    return swaps.select(
        "event_id",
        (F.col("duration_seconds") <= 120).alias("is_fast_swap"),
        F.hour(ts).alias("hour_of_day"),
        is_peak_hour(F.hour(ts)).alias("is_peak_hour"),
        dow.alias("day_of_week"),
        (dow < 5).alias("is_weekday"),
        (dow >= 5).alias("is_weekend"),
    )


def vehicle_segments(vehicles: DataFrame) -> DataFrame:
    """Usage segment by average daily swaps (NULL reads 0) and the high-frequency flag."""
    v = F.coalesce(F.col("avg_daily_swaps"), F.lit(0.0))
    seg = F.when(v >= 5, "Very High").when(v >= 3, "High").when(v >= 1.5, "Medium").otherwise("Low")
    return vehicles.select("vehicle_id", seg.alias("usage_segment"), (v >= 3).alias("is_high_frequency_user"))


def critical_batteries(batteries: DataFrame) -> DataFrame:
    """Batteries whose stored risk is exactly 'critical'."""
    return batteries.filter(F.col("replacement_risk") == "critical").select(
        "battery_id", "chemistry_type", "current_health", "cycle_count", "status", "current_station_id"
    )


def high_risk_batteries(batteries: DataFrame) -> DataFrame:
    """High-risk batteries followed by critical ones, in one scan."""
    r = F.col("replacement_risk")
    return (
        batteries.filter(r.isin("high", "critical"))
        .select(
            "battery_id", "replacement_risk",
            F.when(r == "high", 1).otherwise(2).alias("risk_order"),
            "current_health", "cycle_count", "status",
        )
        .orderBy("risk_order", "battery_id")
    )


def degradation_candidates(batteries: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Active batteries with SOH at or below ``threshold`` (0.5..1), worst first."""
    if not 0.5 <= threshold <= 1.0:
        raise ValueError(f"threshold must lie in [0.5, 1], got {threshold}")
    return (
        batteries.filter((F.col("status") == "active") & (F.col("current_health") <= F.lit(float(threshold))))
        .select("battery_id", "current_health", "cycle_count", "chemistry_type", "current_station_id")
        .orderBy("current_health", "battery_id")
    )


def low_inventory_stations(stations: DataFrame, threshold: float = 0.25, n: int = 20) -> DataFrame:
    """Stations with fill below ``threshold``, emptiest first, the first ``n``."""
    u = F.col("inventory_count") / F.greatest(F.col("capacity"), F.lit(1))
    return (
        stations.withColumn("_u", u)
        .filter(F.col("_u") < F.lit(float(threshold)))
        .orderBy("_u", "station_id")
        .limit(n)
        .select(
            "station_id", "name", "city", "inventory_count", "capacity",
            round_half_away(F.col("_u") * 100, 1).alias("utilization_pct"),
        )
    )


def vehicle_swap_history(swaps: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest swaps of every vehicle.

    ``row_number() <= n`` over a per-vehicle window is planned with a group
    limit applied before the shuffle, so a very active vehicle sends at most
    ``n`` rows per input partition.
    """
    w = Window.partitionBy("vehicle_id").orderBy(F.desc("timestamp"), F.asc("event_id"))
    return (
        swaps.select("vehicle_id", "event_id", "timestamp", "station_id", "outcome", "revenue_inr")
        .withColumn("recency_rank", F.row_number().over(w))
        .filter(F.col("recency_rank") <= n)
        .select("vehicle_id", "recency_rank", "event_id", "timestamp", "station_id", "outcome", "revenue_inr")
    )


def recent_anomalous_swaps(swaps: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` newest swaps already marked anomalous."""
    return (
        swaps.filter(F.col("is_anomalous"))
        .orderBy(F.desc("timestamp"), F.asc("event_id"))
        .limit(n)
        .select("event_id", "timestamp", "station_id", "vehicle_id", "anomaly_score", "outcome")
    )


def station_map_layer(stations: DataFrame, metric: str = "utilization") -> DataFrame:
    """Coordinates and capacity with one measure: utilization, daily_swaps or status score."""
    if metric == "utilization":
        value = F.col("utilization_rate")
    elif metric == "daily_swaps":
        value = F.col("daily_swaps_7d_avg")
    elif metric == "status":
        s = F.col("status")
        value = (
            F.when(s == "operational", 1.0).when(s == "degraded", 0.5).when(s == "maintenance", 0.3)
            .when(s == "offline", 0.0)
        )
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return stations.select(
        "station_id", "name", "latitude", "longitude", "capacity", value.cast("double").alias("value")
    )


# --- lookups -------------------------------------------------------------------


def find_batteries(batteries: DataFrame, battery_id=None, station_id=None, status=None, risk=None) -> DataFrame:
    """Equality lookups on id, station, status and stored risk (all given filters apply)."""
    out = batteries
    for c, v in (("battery_id", battery_id), ("current_station_id", station_id), ("status", status),
                 ("replacement_risk", risk)):
        if v is not None:
            out = out.filter(F.col(c) == F.lit(v))
    return out


def find_stations(stations: DataFrame, station_id=None, city=None, status=None) -> DataFrame:
    out = stations
    for c, v in (("station_id", station_id), ("city", city), ("status", status)):
        if v is not None:
            out = out.filter(F.col(c) == F.lit(v))
    return out


def find_swaps(swaps: DataFrame, event_id=None, station_id=None, start=None, end=None, vehicle_id=None,
               anomalous: bool | None = None, n: int | None = None) -> DataFrame:
    """Swap lookups, newest first; time bounds prune ``swap_date`` partitions when present."""
    out = swaps
    for c, v in (("event_id", event_id), ("station_id", station_id), ("vehicle_id", vehicle_id)):
        if v is not None:
            out = out.filter(F.col(c) == F.lit(v))
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.lit(start))
        if "swap_date" in swaps.columns:
            out = out.filter(F.col("swap_date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.filter(F.col("timestamp") <= F.lit(end))
        if "swap_date" in swaps.columns:
            out = out.filter(F.col("swap_date") <= F.to_date(F.lit(end)))
    if anomalous is not None:
        out = out.filter(F.col("is_anomalous") == F.lit(anomalous))
    out = out.orderBy(F.desc("timestamp"), F.asc("event_id"))
    return out.limit(n) if n else out
