"""Medians by narrowing equal Spark's own."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltaic.functions.medians import exact_medians


def test_equal_to_median_whatever_the_values(spark):
    n = 60_001
    h = F.xxhash64("id")
    df = spark.range(n).select(
        (h / 1e3).alias("distinct"), F.exp(F.pmod(h, F.lit(1400)) - 700.0).alias("wide"), F.when(h % 3 == 0, h % 100).alias("gaps"),
        F.when(h % 5 == 0, h / 7.0).otherwise(1.5).alias("ties"), F.when(F.col("id") < 2, F.col("id")).alias("pair"),
        F.lit(None).cast("double").alias("none"), F.when(h % 3 == 0, float("nan")).otherwise(F.col("id")).alias("nan"))
    want = df.agg(*[F.median(c).alias(c) for c in df.columns]).first().asDict()
    assert exact_medians(df, df.columns, at_once=50) == want
    assert exact_medians(df, df.columns) == want
    assert exact_medians(df.limit(0), ["wide"]) == {"wide": None}
