"""Spread CPU-heavy per-group Python work over the whole cluster.

The shuffle in front of ``applyInPandas`` carries little data (a few hundred
rows per station or region), so adaptive execution would coalesce it into a
handful of partitions and the fits would run nearly one after another.  An
explicit hash repartition on the group key, to at least the configured number of
shuffle partitions, keeps all task slots busy, also those of executors that join
later; the grouping that follows reuses this partitioning, so no second exchange
is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
