"""Keyed tables: inserts, merges, what they leave untouched, and what they reject."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from voltaic.sources.keyed import KeyedTable, MergeRejected


def numbers(spark, start, stop):
    return spark.range(start, stop).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"), F.lit("a").alias("name"))


def test_inserts_add_new_keys_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 0, "y"), ("b", 5, "z"), (None, 1, "n")], "k string, created int, v string")
    table = KeyedTable(spark, str(tmp_path), ["k"])
    assert table.insert_new(rows.where("k is not null"), [F.col("created")]) == (2, 1)
    assert KeyedTable(spark, str(tmp_path), ["k"]).insert_new(rows.where("k is not null"), [F.col("created")]) == (0, 3)
    assert sorted(r.v for r in KeyedTable(spark, str(tmp_path), ["k"]).read().collect()) == ["y", "z"]
    assert KeyedTable(spark, str(tmp_path / "none"), ["k"]).insert_new(rows.limit(0)) == (0, 0)
    assert KeyedTable(spark, str(tmp_path / "none"), ["k"]).read().columns == rows.columns


def test_a_small_run_reads_and_writes_few_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=16)
    table.replace(numbers(spark, 0, 2000))
    before = set(glob.glob(f"{tmp_path}/run-*/*/*.parquet"))
    assert table.insert_new(numbers(spark, 1999, 2001)) == (1, 1)
    assert table.update(spark.createDataFrame([("7", None)], "k string, v long"), ["v"], {"name": F.lit("b")}) == 1
    after = {f.removeprefix("file://") for f in table.read().inputFiles()}
    assert len(before) == 16 and len(before - after) == 1 and len(after - before) <= 3
    old_parts = KeyedTable(spark, str(tmp_path), ["k"]).read(table._parts_of(numbers(spark, 5, 6)))
    assert len(old_parts.inputFiles()) <= 3
    got = {r.k: (r.v, r.name) for r in table.read().collect()}
    assert got == {str(i): (2 * i, "a") for i in range(2001)} | {"7": (None, "b")}


def test_a_merge_with_unknown_or_repeated_ids_writes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.replace(numbers(spark, 0, 20))
    for bad in (numbers(spark, 19, 21), numbers(spark, 3, 4).union(numbers(spark, 3, 4))):
        with pytest.raises(MergeRejected):
            table.update(bad, ["v"])
    assert table.read().exceptAll(numbers(spark, 0, 20)).isEmpty()
