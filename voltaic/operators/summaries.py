"""Descriptive aggregates behind the dashboard: daily series, overview, histograms, counts.

Distributions are computed as aggregates with a fixed number of output rows
(bins, bands, categories); an empty bin or band is produced from a generated
list of bins joined to the counts, never by collecting data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import round_half_away


def _success():
    return F.col("outcome") == "success"


def daily_swaps(swaps: DataFrame) -> DataFrame:
    """Per UTC date: attempts, successes and revenue (0 when all NULL); rows without a timestamp drop out."""
    return (
        swaps.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_swaps"),
            F.count_if(_success()).alias("successful_swaps"),
            F.coalesce(F.sum("revenue_inr"), F.lit(0.0)).alias("revenue_inr"),
        )
    )


def overview_kpis(daily: DataFrame, batteries: DataFrame, stations: DataFrame, as_of=None,
                  start=None, end=None) -> DataFrame:
    """One-row overview for a date range (default D-29..D) from the daily series and clean tables."""
    a = AsOf.of(as_of)
    start = start or a.date(-29)
    end = end or a.day
    d = F.col("date")
    in_range = (d >= F.lit(start)) & (d <= F.lit(end))
    e = daily.agg(
        F.coalesce(F.sum(F.when(d == F.lit(a.day), F.col("total_swaps"))), F.lit(0)).cast("bigint").alias("total_swaps_today"),
        F.coalesce(F.sum(F.when(in_range, F.col("total_swaps"))), F.lit(0)).cast("bigint").alias("swaps_in_range"),
        F.sum(F.when(in_range, F.col("successful_swaps"))).alias("_succ"),
    )
    e = e.withColumn("revenue_today_est", F.lit(30.2) * F.col("total_swaps_today")).withColumn(
        "revenue_month_est", F.lit(30.0) * F.col("revenue_today_est")
    ).withColumn(
        "success_rate_pct",
        F.when(F.col("swaps_in_range") > 0, round_half_away(F.col("_succ") * 100.0 / F.col("swaps_in_range"), 1)),
    )
    b = batteries.agg(
        F.count_if(F.col("status") == "active").alias("active_batteries"),
        F.count_if(F.col("replacement_risk") == "critical").alias("critical_batteries"),
        round_half_away(F.avg("current_health"), 3).alias("avg_soh"),
    )
    s = stations.agg(
        F.count_if(F.col("status") == "operational").alias("active_stations"),
        F.count_if(F.col("status") == "offline").alias("offline_stations"),
        round_half_away(F.avg("utilization_rate") * 100, 1).alias("utilization_pct"),
    )
    return e.crossJoin(b).crossJoin(s).select(
        "total_swaps_today", "revenue_today_est", "revenue_month_est", "swaps_in_range", "active_batteries",
        "critical_batteries", "avg_soh", "active_stations", "offline_stations", "utilization_pct",
        "success_rate_pct",
    )


def daily_moving_average(daily: DataFrame, as_of=None, start=None, end=None, n: int = 7) -> DataFrame:
    """``n``-row mean of daily attempts within the range; NULL until ``n`` rows exist.

    The window spans only the chosen range (one row per day), so its single
    partition holds at most a few hundred rows.
    """
    a = AsOf.of(as_of)
    start = start or a.date(-29)
    end = end or a.day
    d = daily.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    w = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    return d.select(
        "date", "total_swaps",
        F.when(F.count(F.lit(1)).over(w) == n, F.avg("total_swaps").over(w)).alias("moving_avg"),
    ).orderBy("date")


def hourly_demand_index(swaps: DataFrame) -> DataFrame:
    """24 x each hour's share of events, per station and network-wide (station_id NULL)."""
    per = swaps.groupBy("station_id", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("swaps"))
    station_total = F.sum("swaps").over(Window.partitionBy("station_id"))
    stations = per.select(
        "station_id", "hour", "swaps", round_half_away(F.lit(24.0) * F.col("swaps") / station_total, 3).alias("relative_demand")
    )
    net = per.groupBy("hour").agg(F.sum("swaps").cast("bigint").alias("swaps"))
    net = net.select(
        F.lit(None).cast("string").alias("station_id"), "hour", "swaps",
        round_half_away(F.lit(24.0) * F.col("swaps") / F.sum("swaps").over(Window.partitionBy()), 3).alias(
            "relative_demand"
        ),
    )
    return stations.unionByName(net)


def city_summary(stations: DataFrame) -> DataFrame:
    """Stations and summed seven-day revenue per city, text as stored."""
    return stations.groupBy("city").agg(
        F.count(F.lit(1)).alias("station_count"), F.sum("revenue_7d_inr").alias("revenue_7d_inr")
    )


SOH_BANDS = [
    # (label, order, lower exclusive, upper inclusive)
    ("End-of-Life (<60%)", 1, 0.0, 0.60),
    ("Degraded (60-70%)", 2, 0.60, 0.70),
    ("Fair (70-80%)", 3, 0.70, 0.80),
    ("Good (80-90%)", 4, 0.80, 0.90),
    ("Excellent (>90%)", 5, 0.90, 1.01),
]


def soh_bands(batteries: DataFrame) -> DataFrame:
    """Counts in five right-closed SOH bands, empty bands included; SOH 0 is in none."""
    soh = F.col("current_health")
    one = batteries.agg(
        *[F.count_if((soh > lo) & (soh <= hi)).alias(f"b{order}") for _, order, lo, hi in SOH_BANDS]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("band"), F.lit(order).alias("band_order"), F.col(f"b{order}").alias("battery_count"))
                for label, order, _, _ in SOH_BANDS
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


def histogram(df: DataFrame, value: str, bins: int, by: str | None = None, count_name: str = "n") -> DataFrame:
    """Equal-width histogram between the smallest and largest value.

    Bin ``b`` (1..bins) holds ``lower <= v < upper``; the maximum goes to the
    last bin and, when all values are equal, everything is in bin 1.  With
    ``by``, one histogram per group value over the shared edges, empty bins
    included for every group present.
    """
    v = F.col(value)
    data = df.filter(v.isNotNull())
    stats = data.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    near = F.least(F.floor((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(bins))) + 1, F.lit(bins))
    # rounding can put a value one bin off the edges that are printed, so those decide
    edge = F.col("_lo") + (near - 1) * width
    fits = near + F.when((near < bins) & (v >= F.col("_lo") + near * width), 1).when((near > 1) & (v < edge), -1).otherwise(0)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(fits).cast("int")
    keys = [by] if by else []
    counts = data.crossJoin(F.broadcast(stats)).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = stats.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if by:
        grid = grid.crossJoin(data.select(by).distinct())
    grid = grid.withColumns(
        {
            "lower": F.col("_lo") + (F.col("bin") - 1) * width,
            "upper": F.col("_lo") + F.col("bin") * width,
        }
    )
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lower", "upper", F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name)
    )
    return out.orderBy(*keys, "bin")


def soh_histogram(batteries: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(batteries, "current_health", bins, count_name="battery_count")


def anomaly_score_histogram(records: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(records, "score", bins, by="severity", count_name="record_count").select(
        "severity", "bin", "lower", "upper", "record_count"
    )


def soh_box_stats(batteries: DataFrame) -> DataFrame:
    """Per chemistry: quartiles, whiskers within 1.5 IQR and outlier count.

    Quartiles are one small aggregate per chemistry, broadcast back to the rows
    for the conditional minimum, maximum and count.
    """
    b = batteries.filter(F.col("current_health").isNotNull())
    q = b.groupBy("chemistry_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("current_health", [0.25, 0.5, 0.75]).alias("_q")
    ).select(
        "chemistry_type", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    q = q.withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col("current_health")
    j = b.select("chemistry_type", "current_health").join(F.broadcast(q), "chemistry_type")
    w = j.groupBy("chemistry_type").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return q.join(w, "chemistry_type").select(
        "chemistry_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def category_counts(batteries: DataFrame, stations: DataFrame, records: DataFrame) -> DataFrame:
    """Frequency tables: batteries by stored risk, stations by status, records by entity type."""
    parts = [
        df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(src).alias("source"), "value", "n"
        )
        for src, df, c in (
            ("battery_risk", batteries, "replacement_risk"),
            ("station_status", stations, "status"),
            ("anomaly_entity", records, "entity_type"),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


def soh_cycle_trendline(batteries: DataFrame) -> DataFrame:
    """Least-squares SOH against cycles per stored risk level (more than 10 rows, two cycle values)."""
    b = batteries.filter(F.col("current_health").isNotNull() & F.col("cycle_count").isNotNull())
    y, x = F.col("current_health"), F.col("cycle_count").cast("double")
    g = b.groupBy("replacement_risk").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
    )
    return g.filter((F.col("n") > 10) & (F.col("_xmin") < F.col("_xmax"))).select(
        "replacement_risk", "n", "slope", "intercept",
        F.when(F.col("_vy") == 0, F.lit(0.0)).otherwise(F.col("_r2")).alias("r2"),
    )


def top_stations_by_revenue(stations: DataFrame, n: int = 10) -> DataFrame:
    return (
        stations.orderBy(F.desc("revenue_7d_inr"), F.asc("station_id"))
        .limit(n)
        .select("station_id", "name", "city", "revenue_7d_inr")
    )


def batteries_per_station(batteries: DataFrame) -> DataFrame:
    """Batteries located at each station id (any status, even ids with no station)."""
    return (
        batteries.filter(F.col("current_station_id").isNotNull())
        .groupBy(F.col("current_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("battery_count"))
    )


def swap_counts(swaps: DataFrame, as_of=None, start=None, end=None) -> DataFrame:
    """Daily counts per station in a range (default D-29 00:00 .. as_of) plus one network-total row."""
    a = AsOf.of(as_of)
    start = start or a.midnight(-29)
    end = end or a.ts
    ts = F.col("timestamp")
    ev = swaps.filter((ts >= F.lit(start)) & (ts <= F.lit(end)))
    per = ev.groupBy("station_id", F.to_date(ts).alias("swap_date")).agg(F.count(F.lit(1)).alias("swaps"))
    total = per.agg(F.sum("swaps").cast("bigint").alias("swaps")).select(
        F.lit(None).cast("string").alias("station_id"), F.lit(None).cast("date").alias("swap_date"), "swaps"
    )
    return per.unionByName(total)


def station_network_summary(stations: DataFrame) -> DataFrame:
    """One row: station counts by status, total capacity and inventory."""
    s = F.col("status")
    return stations.agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(s == "operational").alias("operational"),
        F.count_if(s == "degraded").alias("degraded"),
        F.count_if(s == "offline").alias("offline"),
        F.count_if(s == "maintenance").alias("maintenance"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("bigint").alias("total_capacity"),
        F.coalesce(F.sum("inventory_count"), F.lit(0)).cast("bigint").alias("total_inventory"),
    )


def cohort_soh_quantiles_approx(batteries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate SOH quartiles per in-service cohort with bounded memory.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with distinct values; its rank error is at most ``1/accuracy`` of
    the cohort (1e-4 by default), well inside a 1 % rank tolerance.  Each
    reported value occurs in the cohort.
    """
    b = batteries.filter(F.col("status").isin("active", "charging"))
    g = b.groupBy("chemistry_type", F.trunc("manufacturing_date", "quarter").alias("manufacture_quarter")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.percentile_approx("current_health", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(
        "chemistry_type", "manufacture_quarter", "cohort_size",
        F.col("_q")[0].alias("p25_soh"), F.col("_q")[1].alias("median_soh"), F.col("_q")[2].alias("p75_soh"),
    )
