"""Runs that store their results: what they return, what they store, and that a second run stores nothing new."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from voltaic.operators import quality, summaries
from voltaic.plans import catalog, report, runs
from voltaic.plans.inputs import Inputs
from voltaic.sources import uploads, writers
from voltaic.sources.keyed import KeyedTable

AS_OF = "as_of=20251231T235959"


def summary(spark, store, job):
    return json.loads(spark.read.text(f"{store}/_runs/{job}/{AS_OF}/summary").first()[0])


def test_forecast_run_stores_each_station_day_once(spark, sf0001, tmp_path):
    i, store = Inputs(spark, sf0001), str(tmp_path)
    swaps = i.swaps(["station_id", "timestamp", "outcome"])
    found = [runs.demand_forecast_run(spark, swaps, i.stations(), store).count() for _ in range(2)]
    stored = KeyedTable(spark, f"{store}/daily_demand_forecasts", runs.FORECAST_KEYS).read()
    assert found[0] == found[1] == stored.count() == stored.select(*runs.FORECAST_KEYS).distinct().count() > 0
    assert stored.where("confidence_lower > predicted_swaps or predicted_swaps > confidence_upper").isEmpty()
    last = summary(spark, store, "forecast")
    assert (last["inserted"], last["skipped_existing"]) == (0, found[0])


def test_anomaly_scan_reads_raw_stations_and_stores_findings_once(spark, sf001, tmp_path):
    i, store = Inputs(spark, sf001), str(tmp_path)
    stations = i.first_stations()
    over_full = stations.limit(1).withColumns({"inventory_count": F.lit(30), "capacity": F.lit(10)})
    stations = stations.join(over_full.select("station_id"), "station_id", "left_anti").select(*over_full.columns).union(over_full)
    found = runs.anomaly_scan_run(spark, i.batteries(), None, stations, store)
    again = runs.anomaly_scan_run(spark, i.batteries(), None, stations, store)
    assert found.select("anomaly_id").exceptAll(again.select("anomaly_id")).isEmpty()
    assert found.where("anomaly_type = 'inventory_discrepancy'").select("entity_id").collect() == over_full.select("station_id").collect()
    share = found.where("entity_type = 'battery'").count() / i.batteries().count()
    assert 0.025 <= share <= 0.1
    last = summary(spark, store, "anomaly")
    assert (last["inserted"], last["skipped_existing"]) == (0, found.count()) and last["info"] >= 0
    assert last["total"] == last["critical"] + last["warning"] + last["info"]
    assert runs.anomaly_scan_run(spark, None, None, stations.limit(0), f"{store}/none").count() == 0


def test_station_findings_are_the_same_in_scan_and_report(spark, sf001):
    columns = ["entity_type", "entity_id", "anomaly_type", "severity", "score"]
    one, other = [q(spark, sf001).where("entity_type = 'station'").select(*columns) for q in (catalog.anomaly_scan_run, catalog.anomaly_report)]
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty() and one.count() > 0


def test_report_sheets(spark, sf001, tmp_path):
    i = Inputs(spark, sf001)
    kpis = report.report_tables(spark, i.swaps(), i.batteries(), i.stations(), i.stored("daily_demand_forecasts"), str(tmp_path))
    read = {n: writers.read_current(spark, str(tmp_path), n) for n in ("batteries", "stations", "fleet_health", "transfer_plan", "transfer_plan_top")}
    assert read["stations"].columns == [
        "station_id", "name", "city", "capacity", "inventory_count", "status", "utilization_rate", "daily_swaps_7d_avg"]
    want = quality.enrich_stations(i.stations()).select(*read["stations"].columns)
    assert read["stations"].exceptAll(want).isEmpty() and read["stations"].count() == want.count()
    assert read["batteries"].count() == min(2000, i.batteries().count())
    assert read["transfer_plan_top"].exceptAll(read["transfer_plan"]).isEmpty()
    assert read["transfer_plan_top"].count() == min(8, read["transfer_plan"].count())
    assert read["fleet_health"].where("metric = 'Total Batteries'").first().value == i.batteries().count()
    assert kpis.count() == len(catalog.network_kpis(spark, sf001).columns)


def test_approximate_quartiles_stay_within_their_rank_error(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("b"), "id").alias("battery_id"), F.lit("LFP").alias("chemistry_type"), F.lit("active").alias("status"),
                                      F.lit("2024-02-01").cast("date").alias("manufacturing_date"), (F.col("id") / 20_000).alias("current_health"))
    row = summaries.cohort_soh_quantiles_approx(rows).first().asDict()
    values = sorted(v for k, v in row.items() if isinstance(v, float))
    assert values[-3:] == pytest.approx([0.25, 0.5, 0.75], abs=0.005)


def test_uploads_keep_quoted_line_breaks_and_coerce_numbers(spark, tmp_path):
    folder = tmp_path / "in stations"
    folder.mkdir()
    head = "station_id,name,latitude,capacity\n"
    (folder / "a b.csv").write_text(head + 's1,"Two\nlines, ""one"" name",10.5,8\ns2,Plain,oops,8\n')
    (folder / "c.csv").write_text(head + 's3,"Quoted, ""simply""",1e1,\n')
    got = uploads.coerce_numeric(uploads.read_csv_dataset(spark, str(folder)), "stations").orderBy("station_id").collect()
    assert [tuple(r) for r in got] == [("s1", 'Two\nlines, "one" name', 10.5, 8), ("s2", "Plain", None, 8), ("s3", 'Quoted, "simply"', 10, None)]
    (folder / "a b.csv").write_text(head + "s2,Plain,1,8\n")
    assert uploads.read_csv_dataset(spark, str(folder)).count() == 2
