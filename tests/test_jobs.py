"""Jobs that write: ETL, export, mart refresh, keyed inserts, streaming ingest with restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltaic.operators import features
from voltaic.plans import etl
from voltaic.plans.inputs import Inputs
from voltaic.sources import writers
from voltaic.sources.tables import STORED_COLUMNS


def scratch():
    return tempfile.mkdtemp(prefix="voltaic-job-")


def test_etl_counts_and_publish(spark, sf0001):
    target = scratch()
    report = {r.stage: r for r in etl.run_etl(spark, sf0001, target).collect()}
    i = Inputs(spark, sf0001)
    raw = sum(i.raw_plain(n).count() for n in ("stations", "batteries", "vehicles", "swap_events"))
    clean = i.stations().count() + i.batteries().count() + i.vehicles().count() + i.swaps().count()
    assert [*report] == ["load_raw", "validate", "feature_engineering", "load_to_db"]
    assert report["load_raw"].rows_in == raw and report["load_raw"].dropped == 0
    assert report["validate"].rows_out == clean
    assert report["validate"].dropped == raw - clean
    assert report["validate"].drop_rate == pytest.approx(round((raw - clean) / raw, 4), abs=1e-4)
    assert report["load_to_db"].rows_out == clean and report["load_to_db"].error is None
    events = writers.read_current(spark, target, "swap_events")
    assert set(events.columns) == set(STORED_COLUMNS["swap_events"]) | {"swap_date"}
    assert events.count() == i.swaps().count()
    made = writers.read_current(spark, target, "swap_events_features").drop("swap_date")
    want = features.swap_features(i.swaps()).select(*made.columns)
    assert "station_daily_swaps" in made.columns and made.exceptAll(want).isEmpty() and made.count() == want.count()
    assert writers.read_current(spark, target, "batteries_features").columns[1:] == [
        "age_days", "soh_category", "degradation_rate", "estimated_remaining_cycles"]
    first = writers.current_version(spark, target)
    etl.run_etl(spark, sf0001, target)
    assert writers.current_version(spark, target)["rows"] == first["rows"]
    assert writers.read_current(spark, target, "swap_events").count() == i.swaps().count()


def test_etl_missing_required_column_fails_and_is_recorded(spark, sf0001):
    src = scratch()
    for name in ("stations", "batteries", "vehicles", "swap_events"):
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "stations":
            df = df.drop("capacity")
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    target = scratch()
    with pytest.raises(etl.StageFailed, match="capacity"):
        etl.run_etl(spark, src, target)
    rec = spark.read.json(f"{target}/_etl_report").collect()
    assert any(r.stage == "validate" and "capacity" in (r.error or "") for r in rec)


def test_unreadable_table_is_recorded(spark):
    src, target = scratch(), scratch()
    with open(os.path.join(src, "stations.parquet"), "w") as f:
        f.write("not a table")  # deliberately broken for the test
    with pytest.raises(etl.StageFailed, match="load_raw"):
        etl.run_etl(spark, src, target)
    assert [r.stage for r in spark.read.json(f"{target}/_etl_report").collect()] == ["load_raw"]


def test_export_round_trip_and_overwrite(spark, sf0001):
    target = scratch()
    i = Inputs(spark, sf0001)
    tables = {"stations": i.stations(), "swap_events": i.swaps().withColumn("swap_date", F.to_date("timestamp"))}
    out = {r.table_name: r for r in writers.export_parquet(tables, target, {"swap_events": ["swap_date"]}).collect()}
    for name, df in tables.items():
        back = spark.read.parquet(out[name].path).select(*df.columns)
        assert out[name].rows == df.count() == back.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    writers.export_parquet(tables, target, {"swap_events": ["swap_date"]})
    assert spark.read.parquet(out["stations"].path).count() == tables["stations"].count()


def test_a_partition_folder_gets_one_file_whatever_the_number_of_tasks(spark):
    base = scratch()
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "cast(id % 5 as int) as part")
    assert writers.write_parquet(rows, f"{base}/t", ["part"]) == 400
    written = spark.read.parquet(f"{base}/t")
    assert written.count() == 400 and len(written.inputFiles()) == 5


def test_stopped_rerun_leaves_the_published_set_whole(spark):
    target = scratch()
    old = {n: spark.createDataFrame([(1,)], "x int") for n in ("a", "b")}
    writers.publish_versioned(old, target, "v")
    stops = spark.createDataFrame([(2,)], "x int").select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        writers.publish_versioned({"a": spark.createDataFrame([(2,)], "x int"), "b": stops}, target, "v")
    assert [writers.read_current(spark, target, n).first().x for n in ("a", "b")] == [1, 1]


def _split_events(spark, sf0001, parts=3):
    """Write the raw event table as several files, in order, to stream them one by one."""
    folder = scratch()
    table = pq.read_table(os.path.join(sf0001, "swap_events.parquet"))
    n = table.num_rows
    step = (n + parts - 1) // parts
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k}.parquet"))
    return folder
