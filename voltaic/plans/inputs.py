"""Raw and clean tables of one data folder, built lazily for the catalogue's queries.

A production deployment runs the ETL once and points operators at the clean
tables it wrote; the catalogue cleans on the fly so each query is
self-contained over the raw folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import quality
from voltaic.session import pin_utc
from voltaic.sources.tables import load_raw, read_raw, read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        pin_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def stored(self, name: str) -> DataFrame:
        """A table exactly as stored (forecasts, anomaly records, transfers, scenarios)."""
        return read_table(self.spark, self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        """A raw table with its input order attached."""
        return read_raw(self.spark, self.data_dir, name)

    def raw_tables(self) -> dict[str, DataFrame]:
        """The raw base tables that are there, with their input order."""
        return load_raw(self.spark, self.data_dir)

    def raw_plain(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stations(self) -> DataFrame:
        return quality.validate_stations(self.raw("stations"))

    def batteries(self) -> DataFrame:
        return quality.validate_batteries(self.raw("batteries"))

    def vehicles(self) -> DataFrame:
        return quality.dedupe_vehicles(self.raw("vehicles"))

    def swaps(self, columns: list[str] | None = None, start=None, end=None) -> DataFrame:
        """Clean events, optionally only ``columns`` and only those kept in ``[start, end]``."""
        return quality.validate_swap_events(self.raw("swap_events"), columns, start, end)

    def first_stations(self) -> DataFrame:
        """Raw stations, first row per id, no value rule."""
        return quality.first_per_key(self.raw("stations"), "station_id")

    def first_batteries(self) -> DataFrame:
        """Raw batteries, first row per id, no value rule."""
        return quality.first_per_key(self.raw("batteries"), "battery_id")
