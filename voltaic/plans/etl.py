"""Batch ETL: load raw tables, validate and deduplicate, derive features, publish clean tables.

Stages are lazy Spark plans; the only actions are the table writes (whose row
counts are observed while writing) and one count of the raw input.  Features
are derived from the clean rows just written and stored beside them, as tables
named ``<table>_features``.  All tables are published together as one version,
so a rerun after a stop leaves neither partial nor doubled output.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.operators import features, quality
from voltaic.sources import writers
from voltaic.sources.tables import BASE_TABLES, STORED_COLUMNS, drop_order, load_raw

log = logging.getLogger(__name__)

STAGES = ["load_raw", "validate", "feature_engineering", "load_to_db"]
REPORT_SCHEMA = "stage string, rows_in bigint, rows_out bigint, dropped bigint, drop_rate double, error string, seconds double"


class StageFailed(RuntimeError):
    pass


def _count_all(tables: dict[str, DataFrame]) -> int:
    """Row total over several tables in one job (a union of per-table counts)."""
    if not tables:
        return 0
    parts = [df.select(F.lit(1).alias("_one")) for df in tables.values()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.count()


def validate(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Required columns, value rules and first-valid-row deduplication per table."""
    out = {}
    for name, df in raw.items():
        quality.require_columns(df, name)
        if name == "stations":
            out[name] = quality.validate_stations(df)
        elif name == "batteries":
            out[name] = quality.validate_batteries(df)
        elif name == "swap_events":
            out[name] = quality.validate_swap_events(df)
        elif name == "vehicles":
            out[name] = quality.dedupe_vehicles(df)
    return out


#: Per table, its key and the function that derives its features.
FEATURES = {
    "batteries": ("battery_id", features.battery_features),
    "stations": ("station_id", lambda stations, as_of: features.station_features(stations)),
    "swap_events": ("event_id", lambda swaps, as_of: features.swap_features(swaps)),
}


def feature_table(name: str, as_of) -> Callable[[DataFrame], DataFrame]:
    """From the stored rows of a table to its key and derived columns."""
    key, derive = FEATURES[name]

    def table(stored: DataFrame) -> DataFrame:
        rows = derive(stored, as_of)
        kept = [c for c in rows.columns if c == key or c == "swap_date" or c not in stored.columns]
        return rows.select(*kept)

    return table


def stored_form(name: str, df: DataFrame) -> DataFrame:
    """Only the stored schema's columns (plus ``swap_date`` as the events' partition column)."""
    cols = [c for c in STORED_COLUMNS[name] if c in df.columns]
    if name == "swap_events":
        return df.select(*cols, F.to_date("timestamp").alias("swap_date"))
    return drop_order(df.select(*cols))


def run_etl(spark: SparkSession, src_dir: str, target: str, as_of=None) -> DataFrame:
    """Run the ETL from ``src_dir`` into ``target`` and return one report row per stage.

    A failed stage is recorded in the report (written beside the output) and
    then raised.
    """
    a = AsOf.of(as_of)
    version = a.ts.strftime("as_of=%Y%m%dT%H%M%S")
    report = []

    def record(stage, rows_in, rows_out, t0, error=None, seconds=None):
        dropped = rows_in - rows_out
        rate = math.floor(dropped / max(rows_in, 1) * 1e4 + 0.5 + 1e-7) / 1e4
        took = round(time.time() - t0, 3) if seconds is None else seconds
        report.append((stage, rows_in, rows_out, dropped, rate, error, took))

    def fail(stage, t0, rows_in, exc):
        record(stage, rows_in, rows_in, t0, f"{type(exc).__name__}: {exc}")
        spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{target}/_etl_report/v={version}"
        )
        raise StageFailed(f"stage {stage} failed: {exc}") from exc

    t0 = time.time()
    try:
        raw = load_raw(spark, src_dir, BASE_TABLES)
        n_raw = _count_all(raw)
    except Exception as exc:
        fail("load_raw", t0, 0, exc)
    record("load_raw", n_raw, n_raw, t0)

    # validation only defines lazy plans; the rows are produced while load_to_db writes, and the written counts are
    # observed there, so the clean tables are computed once
    t0 = time.time()
    try:
        clean = validate(raw)
        for name, df in clean.items():
            if missing := [c for c in STORED_COLUMNS[name] if c not in df.columns]:
                log.warning("%s: stored columns missing from the input: %s", name, ", ".join(missing))
    except Exception as exc:
        fail("validate", t0, n_raw, exc)
    t_validate = round(time.time() - t0, 3)

    t0 = time.time()
    try:
        order = [n for n in ("stations", "batteries", "vehicles", "swap_events") if n in clean]
        tables = {n: stored_form(n, clean[n]) for n in order}
        rows = writers.publish_versioned(tables, target, version, partition_by={"swap_events": ["swap_date"]},
                                         derived={n: feature_table(n, a) for n in order if n in FEATURES})
    except Exception as exc:
        fail("load_to_db", t0, n_raw, exc)
    written = sum(rows[n] for n in order)
    derived = sum(rows.get(f"{n}_features", rows[n]) for n in order)  # vehicles have no features
    record("validate", n_raw, written, t0, seconds=t_validate)
    record("feature_engineering", written, derived, t0)
    record("load_to_db", written, written, t0)
    return spark.createDataFrame(report, REPORT_SCHEMA)
