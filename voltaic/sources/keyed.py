"""Stored tables that are looked up and changed by key.

Rows lie in parts by the hash of their key.  A run that inserts or changes rows reads and writes only the parts that its
keys fall in, so its cost follows the change and not the table.  No file is ever rewritten in place: a run writes a new
folder, and then one small manifest, switched by a rename, lists for each part the folders that hold it now.  Readers
see the table before the run or after it, and a run that stops halfway changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltaic.sources import writers

PARTS = 64
_PART = "_part"


class MergeRejected(ValueError):
    """A change set names an unknown key or one key twice; nothing is merged."""


def check_changes(current: DataFrame, changes: DataFrame, keys: list[str]) -> None:
    """Raise :class:`MergeRejected` when a changed key is unknown or repeated (one small aggregate job)."""
    ids = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    known = current.select(*keys).distinct().withColumn("_known", F.lit(True))
    bad = ids.join(known, keys, "left").agg(
        F.count_if(F.col("_known").isNull()).alias("unknown"), F.count_if(F.col("n") > 1).alias("repeated")
    ).first()
    if bad["unknown"] or bad["repeated"]:
        raise MergeRejected(f"merge rejected: {bad['unknown']} unknown and {bad['repeated']} repeated ids")


class KeyedTable:
    """The table at ``root``, whose rows are told apart by ``keys``; ``parts`` counts only when it is first written."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], parts: int = PARTS):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self._manifest = writers.current_version(spark, self.root) or {"parts": parts, "folders": {}, "schema": None}

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PART, F.pmod(F.xxhash64(*self.keys), F.lit(self._manifest["parts"])).cast("int"))

    def _parts_of(self, df: DataFrame) -> list[int]:
        return [r[0] for r in self._with_part(df).select(_PART).distinct().collect()]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        if self._manifest["schema"] is None:
            raise FileNotFoundError(f"no table at {self.root}")
        schema = StructType.fromJson(self._manifest["schema"])
        paths = [f"{self.root}/{run}/{_PART}={part}" for part, runs in self._manifest["folders"].items()
                 if parts is None or int(part) in parts for run in runs]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, keep: Callable[[str], bool]) -> int:
        """Write ``df`` and switch to it; older folders stay listed only for the parts that ``keep`` names."""
        run = f"run-{uuid.uuid4().hex}"
        # one file for each part: all rows of a part meet in one task before they are written
        rows = writers.write_parquet(self._with_part(df).repartition(_PART), f"{self.root}/{run}", [_PART])
        folders = {part: runs for part, runs in self._manifest["folders"].items() if keep(part)}
        for name in writers.folder_names(self.spark, f"{self.root}/{run}"):
            if name.startswith(f"{_PART}="):
                part = name.split("=")[1]
                folders[part] = [*folders.get(part, []), run]
        schema = df.schema.jsonValue() if self._manifest["schema"] is None or not folders else self._manifest["schema"]
        self._manifest = {"parts": self._manifest["parts"], "folders": folders, "schema": schema}
        writers.switch_pointer(self.spark, self.root, self._manifest)
        return rows

    def replace(self, df: DataFrame) -> int:
        """Make ``df`` the whole table."""
        self._manifest["schema"] = None
        return self._write(df, lambda part: False)

    def insert_new(self, rows: DataFrame, order: list | None = None) -> tuple[int, int]:
        """Add the rows whose keys are not stored yet; returns how many were inserted and skipped.

        Of new rows that share a key only the first by ``order`` is added.  Stored rows are never touched, so inserting
        the same rows again adds nothing.
        """
        offered = rows.count()
        if self._manifest["schema"] is not None:
            rows = rows.join(self.read(self._parts_of(rows)).select(*self.keys), self.keys, "left_anti").select(*rows.columns)
        chosen = writers.first_per_key(rows, self.keys, order) if order else rows.dropDuplicates(self.keys)
        inserted = self._write(chosen, lambda part: True)
        return inserted, offered - inserted

    def update(self, changes: DataFrame, columns: list[str], stamp: dict | None = None) -> int:
        """Give the rows that ``changes`` names its values of ``columns``, nulls included, and those of ``stamp``.

        The whole change set is rejected if it names an unknown key, or one key twice.  Returns the number of changed rows.
        """
        touched = self._parts_of(changes)
        current = self.read(touched)
        check_changes(current, changes, self.keys)
        changed = changes.count()
        if changed:
            self._write(merged(current, changes, self.keys, columns, stamp), lambda part: int(part) not in touched)
        return changed


def merged(current: DataFrame, changes: DataFrame, keys: list[str], columns: list[str], stamp: dict | None = None) -> DataFrame:
    """``current`` with the values of ``columns`` from ``changes``, nulls included, and ``stamp`` on every changed row."""
    new = changes.select(*keys, F.struct(*columns).alias("_new"))
    hit = F.col("_new").isNotNull()
    values = {c: F.col(f"_new.{c}") for c in columns} | (stamp or {})
    return current.join(new, keys, "left").withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()}).select(*current.columns)
