"""Validation, deduplication, audits and upload enrichment.

Cleaning filters first and deduplicates second, so the first *valid* row of a
key survives and an invalid row never hides a later valid one.  "First" is the
input order (file name, then row position), carried in ``_input_order``.

Deduplication is ``row_number() = 1`` per key in input order.  Spark plans it
with a partial group limit before the shuffle (each map task keeps only its
first row per key), so a key carrying a large share of all rows is reduced to
one row per task before it reaches the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.exprs import (
    BATTERY_STATUSES,
    CHEMISTRIES,
    FLEET_TYPES,
    OUTCOMES,
    RISK_LEVELS,
    STATION_STATUSES,
    VEHICLE_STATUSES,
    risk_level_from_points,
    round_half_away,
)
from voltaic.sources.tables import ORDER_COL, STORED_COLUMNS

# Columns the ETL requires per raw table.
ETL_REQUIRED = {
    "batteries": [
        "battery_id", "manufacturing_date", "chemistry_type", "cycle_count", "current_health",
        "nominal_capacity_kwh", "status",
    ],
    "stations": [
        "station_id", "name", "city", "latitude", "longitude", "capacity", "inventory_count", "status",
    ],
    "swap_events": [
        "event_id", "timestamp", "station_id", "battery_in_id", "battery_out_id", "vehicle_id",
        "duration_seconds", "energy_delivered_kwh", "outcome",
    ],
}


def require_columns(df: DataFrame, dataset: str, required: dict[str, list[str]] = ETL_REQUIRED) -> DataFrame:
    """Raise ``ValueError`` naming the required columns ``df`` lacks; no job runs."""
    missing = [c for c in required.get(dataset, []) if c not in df.columns]
    if missing:
        raise ValueError(f"{dataset}: missing required columns: {', '.join(missing)}")
    return df


def dedupe_first(df: DataFrame, keys: list[str], order: str = ORDER_COL) -> DataFrame:
    """The first row of each key in ``order``; the order column is dropped.

    ``row_number() = 1`` over the key is planned with a partial group limit
    before the shuffle, so hot keys are cut down map-side.
    """
    if order not in df.columns:
        raise ValueError(f"dedupe_first needs an order column {order!r}")
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    first = df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1)
    return first.select(*[c for c in df.columns if c != order])


def _not_nan(c: str):
    return ~F.isnan(F.col(c))


def battery_is_valid():
    soh = F.col("current_health")
    return (
        F.col("battery_id").isNotNull()
        & soh.isNotNull()
        & _not_nan("current_health")
        & soh.between(0.0, 1.0)
        & (F.col("cycle_count") >= 0)
        & F.col("chemistry_type").isin(CHEMISTRIES)
    )


def station_is_valid():
    lat, lon = F.col("latitude"), F.col("longitude")
    inv, cap = F.col("inventory_count"), F.col("capacity")
    return (
        F.col("station_id").isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & (cap > 0)
        & (inv >= 0)
        & (inv <= cap)
    )


def swap_event_is_valid():
    return (
        F.col("event_id").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("duration_seconds") > 0)
        & (F.col("energy_delivered_kwh") >= 0)
        & _not_nan("energy_delivered_kwh")
        & F.coalesce(F.col("battery_in_id") != F.col("battery_out_id"), F.lit(True))
    )


def validate_batteries(df: DataFrame) -> DataFrame:
    """Batteries with id and SOH present, SOH in [0, 1], cycles >= 0, a known chemistry; first valid row per id."""
    return dedupe_first(df.filter(battery_is_valid()), ["battery_id"])


def validate_stations(df: DataFrame) -> DataFrame:
    """Stations with coordinates in range, capacity > 0, 0 <= stock <= capacity; first valid row per id."""
    return dedupe_first(df.filter(station_is_valid()), ["station_id"])


def station_changes(raw: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """The latest valid snapshot of each station up to ``as_of``, where it is newer than the station's ``current`` row.

    Of snapshots with the same ``updated_at`` the first in input order counts.
    """
    valid = raw.filter(station_is_valid() & (F.col("updated_at") <= as_of))
    order = F.struct(-F.unix_micros("updated_at"), F.col(ORDER_COL))
    cols = [c for c in raw.columns if c not in ("station_id", ORDER_COL)]
    latest = valid.groupBy("station_id").agg(F.min_by(F.struct(*cols), order).alias("_r")).select("station_id", "_r.*")
    before = current.select("station_id", F.col("updated_at").alias("_before"))
    return latest.join(before, "station_id").filter(F.col("updated_at") > F.col("_before")).drop("_before")


def validate_swap_events(df: DataFrame, columns: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Events with id, station, timestamp, duration > 0, energy >= 0 and distinct packs; first valid row per id.

    ``columns`` limits the output (and so the scan and the shuffle) to what a
    caller needs.  With a time window ``[start, end]`` only events whose kept
    row falls in the window are returned, and only ids with a valid row in the
    window take part in the deduplication: the window's ids are found first
    (a pushed-down scan) and the full history is semi-joined on them, so the
    first valid row of each such id is still chosen over all history.
    """
    valid = df.filter(swap_event_is_valid())
    window = None
    if start is not None or end is not None:
        ts = F.col("timestamp")
        window = F.lit(True)
        if start is not None:
            window = window & (ts >= F.lit(start))
        if end is not None:
            window = window & (ts <= F.lit(end))
        ids = valid.filter(window).select("event_id").distinct()
        valid = valid.join(ids, "event_id", "left_semi")
    if columns is not None:
        keep = ["event_id"] + [c for c in columns if c != "event_id"]
        if window is not None and "timestamp" not in keep:
            keep.append("timestamp")
        valid = valid.select(*keep, ORDER_COL)
    out = dedupe_first(valid, ["event_id"])
    if window is not None:
        out = out.filter(window)
        if columns is not None:
            out = out.select("event_id", *[c for c in columns if c != "event_id"])
    return out


def dedupe_vehicles(df: DataFrame) -> DataFrame:
    """Vehicle cleaning: the first row of each vehicle_id, nothing else."""
    return dedupe_first(df, ["vehicle_id"])


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """The first raw row of each key with no value rule (upload and profile paths)."""
    return dedupe_first(df, [key])


# --- upload audit ---------------------------------------------------------

UPLOAD_REQUIRED = {
    "stations": ["station_id", "name", "city", "latitude", "longitude", "capacity", "inventory_count", "status"],
    "batteries": ["battery_id", "chemistry_type", "current_health", "cycle_count", "status"],
    "swap_events": ["event_id", "timestamp", "station_id", "battery_out_id", "vehicle_id", "outcome"],
}
UPLOAD_NUMERIC = {
    "stations": ["capacity", "inventory_count", "latitude", "longitude"],
    "batteries": ["current_health", "cycle_count"],
    "swap_events": ["duration_seconds", "energy_delivered_kwh", "revenue_inr"],
}
UPLOAD_INTEGER = {
    "stations": ["capacity", "inventory_count"],
    "batteries": ["cycle_count"],
    "swap_events": ["duration_seconds"],
}

AUDIT_SCHEMA = "dataset string, level string, rule string, column_name string, n bigint"


def audit_upload(df: DataFrame, dataset: str) -> DataFrame:
    """Blocking errors and warnings of an uploaded table, one row per finding with n > 0.

    Numeric columns are compared as doubles, so text uploads should be coerced
    first (see ``voltaic.sources.uploads``).  ``valid`` is true on every row of
    a dataset that has no error row.
    """
    spark = df.sparkSession
    missing = [c for c in UPLOAD_REQUIRED.get(dataset, []) if c not in df.columns]
    has = set(df.columns)
    checks = []  # (level, rule, column_name, aggregate expression)
    checks.append(("error", "no_rows", None, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)))
    for c in UPLOAD_INTEGER.get(dataset, []):
        if c in has:
            x = F.col(c).cast("double")
            checks.append(
                ("error", "fractional_integer", c, F.count_if(x.isNotNull() & ~F.isnan(x) & (x != F.floor(x))))
            )
    if "latitude" in has:
        x = F.col("latitude").cast("double")
        checks.append(("error", "latitude_range", "latitude", F.count_if((x < -90) | (x > 90))))
    if "longitude" in has:
        x = F.col("longitude").cast("double")
        checks.append(("error", "longitude_range", "longitude", F.count_if((x < -180) | (x > 180))))
    for c in UPLOAD_NUMERIC.get(dataset, []):
        if c in has:
            x = F.col(c).cast("double")
            checks.append(("warning", "null_numeric", c, F.count_if(x.isNull() | F.isnan(x))))
    if dataset == "stations" and {"inventory_count", "capacity"} <= has:
        checks.append(
            ("warning", "inventory_over_capacity", "inventory_count",
             F.count_if(F.col("inventory_count").cast("double") > F.col("capacity").cast("double")))
        )
    if dataset == "batteries" and "current_health" in has:
        x = F.col("current_health").cast("double")
        checks.append(("warning", "soh_out_of_range", "current_health", F.count_if((x < 0) | (x > 1))))
    if dataset == "batteries" and "chemistry_type" in has:
        ch = F.col("chemistry_type")
        checks.append(
            ("warning", "unknown_chemistry", "chemistry_type",
             F.count_distinct(F.when(ch.isNotNull() & ~ch.isin(CHEMISTRIES), ch)))
        )
    one = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, _, e) in enumerate(checks)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(level).alias("level"),
                    F.lit(rule).alias("rule"),
                    F.lit(colname).cast("string").alias("column_name"),
                    F.col(f"c{i}").alias("n"),
                )
                for i, (level, rule, colname, _) in enumerate(checks)
            ]
        )
    )
    found = one.select(rows.alias("r")).select(F.lit(dataset).alias("dataset"), "r.*")
    if missing:
        found = found.unionByName(
            spark.createDataFrame([(dataset, "error", "missing_columns", None, len(missing))], AUDIT_SCHEMA)
        )
    found = found.filter(F.col("n") > 0)
    w = Window.partitionBy("dataset")
    return found.withColumn("valid", ~F.max(F.col("level") == "error").over(w))


def audit_uploads(tables: dict[str, DataFrame]) -> DataFrame:
    """``audit_upload`` over several datasets at once (dataset = table name)."""
    parts = [audit_upload(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# --- stored-schema constraints -------------------------------------------

NULLABLE = {
    "stations": {"last_outage_at"},
    "batteries": {
        "current_station_id", "thermal_stress_score", "replacement_risk", "avg_temperature",
        "peak_temperature", "last_swap_at",
    },
    "vehicles": {"total_swaps", "total_distance_km", "avg_daily_swaps", "last_swap_at"},
    "swap_events": {"anomaly_score"},
}
ENUMS = {
    "stations": {"status": STATION_STATUSES},
    "batteries": {"chemistry_type": CHEMISTRIES, "status": BATTERY_STATUSES, "replacement_risk": RISK_LEVELS},
    "vehicles": {"fleet_type": FLEET_TYPES, "status": VEHICLE_STATUSES},
    "swap_events": {"outcome": OUTCOMES},
}


def _breaks(cond, *cols):
    """Rows where ``cond`` is false; NULL inputs never break a CHECK."""
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return F.count_if(nonnull & ~F.coalesce(cond, F.lit(False)))


def _checks(table: str):
    if table == "stations":
        return [
            ("check", "capacity", _breaks(F.col("capacity") > 0, "capacity")),
            ("check", "inventory_count", _breaks(F.col("inventory_count") >= 0, "inventory_count")),
            ("check_le_capacity", "inventory_count",
             _breaks(F.col("inventory_count") <= F.col("capacity"), "inventory_count", "capacity")),
        ]
    if table == "batteries":
        soh = F.col("current_health")
        return [
            ("check", "cycle_count", _breaks(F.col("cycle_count") >= 0, "cycle_count")),
            ("check", "current_health", _breaks(soh.between(0.0, 1.0) & ~F.isnan(soh), "current_health")),
        ]
    if table == "swap_events":
        e = F.col("energy_delivered_kwh")
        return [
            ("check", "duration_seconds", _breaks(F.col("duration_seconds") > 0, "duration_seconds")),
            ("check", "energy_delivered_kwh", _breaks((e >= 0) & ~F.isnan(e), "energy_delivered_kwh")),
        ]
    return []


def _repeats(df: DataFrame, column: str) -> DataFrame:
    """One row ``n``: rows beyond the first of each value, and all rows without one.

    Counted apart from the other rules, so that only this column is shuffled and none of their counters with it.
    """
    sizes = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return sizes.agg(F.coalesce(F.sum(F.col("rows") - F.col(column).isNotNull().cast("int")), F.lit(0)).cast("bigint").alias("n"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking NOT NULL, CHECK, enum, primary-key and UNIQUE rules, per table and rule (zeros kept)."""
    parts = []
    for table, df in tables.items():
        cols = [c for c in STORED_COLUMNS[table] if c in df.columns]
        rules = []
        for c in cols:
            if c not in NULLABLE.get(table, set()):
                rules.append(("not_null", c, F.count_if(F.col(c).isNull())))
        rules.extend(_checks(table))
        for c, allowed in ENUMS.get(table, {}).items():
            if c in df.columns:
                rules.append(("enum", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(allowed))))
        key = STORED_COLUMNS[table][0]
        unique = [("primary_key", key)]
        if table == "vehicles" and "registration_number" in df.columns:
            unique.append(("unique", "registration_number"))
        one = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, e) in enumerate(rules)])
        exploded = one.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n"))
                        for i, (r, c, _) in enumerate(rules)
                    ]
                )
            ).alias("r")
        )
        parts.append(exploded.select(F.lit(table).alias("table_name"), "r.rule", "r.column_name", "r.n"))
        parts += [_repeats(df, c).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), "n")
                  for rule, c in unique]
    return reduce(DataFrame.unionByName, parts)


# --- referential integrity -------------------------------------------------

RELATIONSHIPS = [
    ("batteries", "current_station_id", "stations", "station_id"),
    ("swap_events", "station_id", "stations", "station_id"),
    ("swap_events", "battery_in_id", "batteries", "battery_id"),
    ("swap_events", "battery_out_id", "batteries", "battery_id"),
    ("swap_events", "vehicle_id", "vehicles", "vehicle_id"),
    ("daily_demand_forecasts", "station_id", "stations", "station_id"),
    ("inventory_transfers", "from_station_id", "stations", "station_id"),
    ("inventory_transfers", "to_station_id", "stations", "station_id"),
]


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign-key values with no parent row, over the eight relationships.

    The keys of a parent table and the values of all columns that point to it
    are counted in one aggregate, combined before the shuffle.  An anti join on
    counted values would not do: Spark moves it below the counting, where it
    shuffles and sorts every child row.
    """
    parts = []
    for parent, key in dict.fromkeys(r[2:] for r in RELATIONSHIPS):
        links = [r[:2] for r in RELATIONSHIPS if r[2] == parent and r[0] in tables]
        if parent not in tables or not links:
            continue
        seen = [tables[name].select(F.col(column).alias("value"), F.lit(n).alias("_link"))
                for n, (name, column) in enumerate([*links, (parent, key)])]
        counts = reduce(DataFrame.unionAll, seen).filter(F.col("value").isNotNull()).groupBy("value").agg(
            *[F.count_if(F.col("_link") == n).alias(f"_{n}") for n in range(len(seen))]
        )
        found = F.array(*[
            F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.col(f"_{n}").alias("rows"))
            for n, (child, column) in enumerate(links)
        ])
        orphans = counts.filter(F.col(f"_{len(links)}") == 0).select("value", F.inline(found)).filter("rows > 0")
        parts.append(orphans.select("child_table", "child_column", "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


# --- dashboard enrichment --------------------------------------------------


def enrich_stations(df: DataFrame) -> DataFrame:
    """Add utilization_rate, daily_swaps_7d_avg and revenue_7d_inr only where the column is absent."""
    out = df
    if "utilization_rate" not in out.columns:
        out = out.withColumn(
            "utilization_rate",
            round_half_away(F.col("inventory_count") / F.greatest(F.col("capacity"), F.lit(1)), 4),
        )
    if "daily_swaps_7d_avg" not in out.columns:
        out = out.withColumn("daily_swaps_7d_avg", F.lit(50.0))
    if "revenue_7d_inr" not in out.columns:
        out = out.withColumn("revenue_7d_inr", F.col("daily_swaps_7d_avg").cast("double") * 7 * 30)
    return out


def upload_risk_points(soh, cycles, stress):
    """Upload-path risk points: SOH and cycle steps plus 20 x stress (no age term)."""
    s, c = F.col(soh) if isinstance(soh, str) else soh, F.col(cycles) if isinstance(cycles, str) else cycles
    pts = (
        F.when(s < 0.70, 40).when(s < 0.80, 20).otherwise(0)
        + F.when(c > 1500, 30).when(c > 1000, 15).otherwise(0)
        + F.lit(20.0) * stress
    )
    return pts


def enrich_batteries(df: DataFrame) -> DataFrame:
    """Clip SOH to [0, 1] (NULL stays NULL); absent stress, temperatures and risk get defaults."""
    soh = F.col("current_health")
    out = df.withColumn("current_health", F.when(soh.isNull(), soh).otherwise(F.least(F.greatest(soh, F.lit(0.0)), F.lit(1.0))))
    if "thermal_stress_score" not in out.columns:
        out = out.withColumn("thermal_stress_score", F.lit(0.25))
    if "avg_temperature" not in out.columns:
        out = out.withColumn("avg_temperature", F.lit(28.0))
    if "peak_temperature" not in out.columns:
        out = out.withColumn("peak_temperature", F.lit(38.0))
    if "replacement_risk" not in out.columns:
        pts = upload_risk_points("current_health", "cycle_count", F.col("thermal_stress_score"))
        out = out.withColumn("replacement_risk", risk_level_from_points(pts))
    return out
