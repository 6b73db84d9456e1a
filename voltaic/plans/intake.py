"""What intake keeps and drops of each raw table, with the dropped rows set aside for review."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import quality
from voltaic.sources import writers
from voltaic.sources.tables import ORDER_COL, STORED_COLUMNS

log = logging.getLogger(__name__)

#: Key and value rules of each table; vehicles have none.
RULES = {
    "stations": ("station_id", quality.station_is_valid),
    "batteries": ("battery_id", quality.battery_is_valid),
    "vehicles": ("vehicle_id", lambda: F.lit(True)),
    "swap_events": ("event_id", quality.swap_event_is_valid),
}


def dropped_rows(raw: DataFrame, key: str, valid: Column) -> DataFrame:
    """Rows of ``raw`` that cleaning drops, with their ``reason``: ``invalid`` or ``repeated``.

    Only keys with several valid rows meet the table again, so a frequent key is counted where its rows are.
    """
    valid = F.coalesce(valid, F.lit(False))
    firsts = raw.filter(valid).groupBy(F.col(key).alias("_key")).agg(
        F.min(ORDER_COL).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    later = raw.filter(valid).join(firsts, F.col(key).eqNullSafe(F.col("_key")) & (F.col(ORDER_COL) != F.col("_first")))
    invalid = raw.filter(~valid).withColumn("reason", F.lit("invalid"))
    return invalid.unionByName(later.drop("_key", "_first").withColumn("reason", F.lit("repeated"))).drop(ORDER_COL)


def intake_report(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """One row per table: rows in and out, rows dropped by reason, and stored columns the input lacks.

    The dropped rows are published together as one quarantine table per raw table under ``target``.  A missing column
    that validation needs raises ``ValueError``; any other gives a warning.
    """
    missing = {}
    for name, df in raw.items():
        quality.require_columns(df, name)
        missing[name] = [c for c in STORED_COLUMNS[name] if c not in df.columns]
        for column in missing[name]:
            log.warning("%s: stored column %s is missing", name, column)
    if not raw:
        return spark.createDataFrame([], "table_name string, rows_in bigint, rows_out bigint, invalid bigint, "
                                         "repeated bigint, missing_columns array<string>")
    dropped = {name: dropped_rows(df, RULES[name][0], RULES[name][1]()) for name, df in raw.items()}
    writers.publish_versioned(dropped, target, "quarantine")

    def counts(name: str) -> DataFrame:
        held = writers.read_current(spark, target, name)
        reasons = held.agg(F.count_if(F.col("reason") == "invalid").alias("invalid"),
                           F.count_if(F.col("reason") == "repeated").alias("repeated"))
        columns = F.array(*map(F.lit, missing[name])).cast("array<string>")
        return raw[name].agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(reasons).select(
            F.lit(name).alias("table_name"), "rows_in", (F.col("rows_in") - F.col("invalid") - F.col("repeated")).alias("rows_out"),
            "invalid", "repeated", columns.alias("missing_columns"))

    return reduce(DataFrame.unionByName, map(counts, raw))
