"""Distributed global numbering, rank and n-tile equal the single-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.functions.ranking import ntile_of, number_globally, rank_from_numbers


@pytest.mark.parametrize("seed,n,parts", [(1, 1, 1), (2, 7, 3), (3, 250, 8), (4, 1000, 5)])
def test_matches_window_functions(spark, seed, n, parts):
    rng = random.Random(seed)
    # made-up revenues with many ties and some NULLs
    rows = [(f"id{i:05d}", None if rng.random() < 0.05 else float(rng.randint(0, 30))) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, v double").repartition(parts)
    order = [F.desc_nulls_first("v"), F.asc("key")]
    numbered = number_globally(df, order, "_rn")
    ranked = rank_from_numbers(numbered, ["v"], "_rn", "rk")
    total = df.count()
    got = {
        r.key: (r._rn, r.rk, r.q)
        for r in ranked.withColumn("q", ntile_of(F.col("_rn"), F.lit(total), 10)).collect()
    }
    w = Window.orderBy(*order)
    expected = {
        r.key: (r.rn, r.rk, r.q)
        for r in df.select(
            "key",
            F.row_number().over(w).alias("rn"),
            F.rank().over(Window.orderBy(F.desc_nulls_first("v"))).alias("rk"),
            F.ntile(10).over(w).alias("q"),
        ).collect()
    }
    assert got == expected
