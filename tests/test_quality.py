"""Cleaning rules on boundary rows, built here (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voltaic.operators import quality
from voltaic.sources.tables import with_row_order

TS = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
EVENTS = (
    "event_id string, timestamp timestamp, station_id string, battery_in_id string, battery_out_id string, "
    "duration_seconds int, energy_delivered_kwh double, outcome string"
)


def test_swap_event_rules_and_first_valid_row(spark):
    rows = [
        ("e1", TS, "s", "a", "b", 60, 1.0, "success"),          # valid
        ("e2", TS, "s", None, "b", 60, 0.0, "success"),         # null pack in passes, zero energy passes
        ("e3", TS, "s", "a", "a", 60, 1.0, "success"),          # same pack in and out
        ("e4", TS, "s", "a", "b", 0, 1.0, "success"),           # zero duration
        ("e5", TS, "s", "a", "b", None, 1.0, "success"),        # null duration
        ("e6", TS, "s", "a", "b", 60, float("nan"), "success"),  # NaN energy
        ("e7", TS, "s", "a", "b", 60, -0.1, "success"),         # negative energy
        ("e8", None, "s", "a", "b", 60, 1.0, "success"),        # no timestamp
        ("e9", TS, None, "a", "b", 60, 1.0, "success"),         # no station
        ("e10", TS, "s", "a", "b", 0, 1.0, "success"),          # invalid first copy ...
        ("e10", TS, "s", "a", "b", 30, 1.0, "Success"),         # ... does not hide this valid one
        ("e10", TS, "s", "a", "b", 45, 1.0, "cancelled"),       # later corrected re-send is dropped
    ]
    df = with_row_order(spark.createDataFrame(rows, EVENTS).coalesce(1))
    got = {r.event_id: r for r in quality.validate_swap_events(df).collect()}
    assert set(got) == {"e1", "e2", "e10"}
    assert got["e10"].duration_seconds == 30 and got["e10"].outcome == "Success"


def test_battery_rules(spark):
    schema = "battery_id string, current_health double, cycle_count int, chemistry_type string"
    rows = [
        ("b1", 0.0, 0, "LFP"), ("b2", 1.0, 10, "NMC"), ("b3", 1.0001, 10, "LTO"), ("b4", -0.01, 10, "LMFP"),
        ("b5", None, 10, "LFP"), ("b6", 0.9, -1, "LFP"), ("b7", 0.9, 1, "lfp"), ("b8", 0.9, 1, "NMC "),
        ("b9", 0.9, 1, "Li-ion"), (None, 0.9, 1, "LFP"), ("b10", float("nan"), 1, "LFP"),
    ]
    df = with_row_order(spark.createDataFrame(rows, schema).coalesce(1))
    assert {r.battery_id for r in quality.validate_batteries(df).collect()} == {"b1", "b2"}


def test_station_rules_keep_first_valid_even_if_later_is_newer(spark):
    schema = "station_id string, latitude double, longitude double, capacity int, inventory_count int, note string"
    rows = [
        ("s1", 90.0, 180.0, 10, 10, "first"), ("s1", 10.0, 10.0, 10, 5, "newer snapshot"),
        ("s2", 90.5, 0.0, 10, 1, ""), ("s3", None, 0.0, 10, 1, ""), ("s4", 0.0, -180.0, 0, 0, ""),
        ("s5", 0.0, 0.0, 10, 11, ""), ("s6", 0.0, 0.0, 10, -1, ""), ("s7", -90.0, -180.0, 1, 0, "edge"),
    ]
    df = with_row_order(spark.createDataFrame(rows, schema).coalesce(1))
    got = {r.station_id: r.note for r in quality.validate_stations(df).collect()}
    assert got == {"s1": "first", "s7": "edge"}


def test_dedupe_vehicles_keeps_first_row_only(spark):
    rows = [("v1", "2W", None), ("v1", "3W", 4.0), ("v2", "LCV", 1.0)]
    df = with_row_order(spark.createDataFrame(rows, "vehicle_id string, fleet_type string, avg_daily_swaps double").coalesce(1))
    got = {r.vehicle_id: r.fleet_type for r in quality.dedupe_vehicles(df).collect()}
    assert got == {"v1": "2W", "v2": "LCV"}


def test_require_columns_names_what_is_missing(spark):
    df = spark.createDataFrame([("x",)], "station_id string")
    try:
        quality.require_columns(df, "stations")
    except ValueError as exc:
        assert "latitude" in str(exc) and "capacity" in str(exc)
    else:
        raise AssertionError("missing columns were not reported")


def test_enrichment_only_adds_absent_columns(spark):
    st = spark.createDataFrame([("s1", 5, 0), ("s2", 7, 10)], "station_id string, inventory_count int, capacity int")
    e = {r.station_id: r for r in quality.enrich_stations(st).collect()}
    assert e["s1"].utilization_rate == 5.0 and e["s2"].utilization_rate == 0.7
    assert e["s1"].revenue_7d_inr == 10500.0
    kept = quality.enrich_stations(st.withColumn("revenue_7d_inr", F.lit(1.0))).first().revenue_7d_inr
    assert kept == 1.0
    b = spark.createDataFrame([("b1", 1.2, 1600), ("b2", None, 0)], "battery_id string, current_health double, cycle_count int")
    eb = {r.battery_id: r for r in quality.enrich_batteries(b).collect()}
    assert eb["b1"].current_health == 1.0 and eb["b2"].current_health is None
    # clipped SOH 1.0 scores 0, cycles above 1500 score 30, default stress 0.25 adds 5: moderate
    assert eb["b1"].replacement_risk == "moderate" and eb["b1"].avg_temperature == 28.0
