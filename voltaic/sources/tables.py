"""Stored table layout and raw Parquet reads.

Raw inputs are read with their input order (file name, then row position in
the file) attached as a struct column, because cleaning keeps the first valid
row of each key in that order.  The order comes from Spark's file metadata
columns, so it is exact however the scan is split across tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.writers import exists

log = logging.getLogger(__name__)

ORDER_COL = "_input_order"

# Columns of the stored schema, per table, in declaration order.
STORED_COLUMNS = {
    "stations": [
        "station_id", "name", "city", "state", "latitude", "longitude", "capacity",
        "inventory_count", "charging_slots", "status", "operator_name", "pincode",
        "created_at", "updated_at", "last_outage_at",
    ],
    "batteries": [
        "battery_id", "manufacturing_date", "chemistry_type", "cycle_count", "current_health",
        "nominal_capacity_kwh", "current_station_id", "status", "thermal_stress_score",
        "replacement_risk", "avg_temperature", "peak_temperature", "last_swap_at",
        "created_at", "updated_at",
    ],
    "vehicles": [
        "vehicle_id", "fleet_type", "region", "city", "operator_id", "registration_number",
        "status", "total_swaps", "total_distance_km", "avg_daily_swaps", "last_swap_at",
        "created_at",
    ],
    "swap_events": [
        "event_id", "timestamp", "station_id", "battery_in_id", "battery_out_id", "vehicle_id",
        "duration_seconds", "energy_delivered_kwh", "outcome", "revenue_inr", "soh_at_swap",
        "is_anomalous", "anomaly_score", "created_at",
    ],
    "daily_demand_forecasts": [
        "forecast_id", "station_id", "forecast_date", "predicted_swaps", "confidence_lower",
        "confidence_upper", "model_version", "created_at",
    ],
    "inventory_transfers": [
        "transfer_id", "from_station_id", "to_station_id", "quantity", "priority", "status",
        "recommended_at", "executed_at", "reason",
    ],
    "anomaly_records": [
        "anomaly_id", "entity_type", "entity_id", "anomaly_type", "severity", "score",
        "description", "detected_at", "resolved_at", "is_resolved",
    ],
}

BASE_TABLES = ["stations", "batteries", "vehicles", "swap_events"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def with_input_order(df: DataFrame) -> DataFrame:
    """Attach ``_input_order`` = (file name, file path, row index) to a file scan."""
    return df.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.row_index").alias("row_index"),
        ),
    )


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its input order attached."""
    return with_input_order(read_table(spark, data_dir, name))


def with_row_order(df: DataFrame) -> DataFrame:
    """Attach an input order to an in-memory frame whose partitions are in order.

    For frames built with ``createDataFrame`` from a list; file scans should
    use :func:`with_input_order`, which is exact under any split.
    """
    return df.withColumn(
        ORDER_COL,
        F.struct(
            F.lit("").alias("file_name"),
            F.lit("").alias("file_path"),
            F.monotonically_increasing_id().alias("row_index"),
        ),
    )


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_COL) if ORDER_COL in df.columns else df


def load_raw(spark: SparkSession, data_dir: str, names=BASE_TABLES) -> dict[str, DataFrame]:
    """Read the raw base tables; a missing table is skipped with a warning."""
    out: dict[str, DataFrame] = {}
    for name in names:
        path = table_path(data_dir, name)
        if not exists(spark, path):
            log.warning("raw table %s not found at %s; skipped", name, path)
            continue
        out[name] = read_raw(spark, data_dir, name)
    return out


# Spark types of the stored schema, per table.
STORED_TYPES = {
    "stations": "station_id string, name string, city string, state string, latitude double, longitude double, "
    "capacity int, inventory_count int, charging_slots int, status string, operator_name string, pincode string, "
    "created_at timestamp, updated_at timestamp, last_outage_at timestamp",
    "batteries": "battery_id string, manufacturing_date date, chemistry_type string, cycle_count int, "
    "current_health double, nominal_capacity_kwh double, current_station_id string, status string, "
    "thermal_stress_score double, replacement_risk string, avg_temperature double, peak_temperature double, "
    "last_swap_at timestamp, created_at timestamp, updated_at timestamp",
    "swap_events": "event_id string, timestamp timestamp, station_id string, battery_in_id string, "
    "battery_out_id string, vehicle_id string, duration_seconds int, energy_delivered_kwh double, outcome string, "
    "revenue_inr double, soh_at_swap double, is_anomalous boolean, anomaly_score double, created_at timestamp",
}
