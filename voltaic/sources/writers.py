"""Writers: versioned publishing and Parquet export.

Parquet has no transaction across tables, so a multi-table job writes every
table under a new version folder first and then switches one small pointer
file (``_CURRENT``) with a rename.  Readers resolve the pointer, so they see
either the previous complete set or the new complete set, never a mix.  A job
that stops before the switch leaves the previous version current and whole;
every run writes folders of its own, so a rerun never changes what is being read.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"  # pointer files are named _CURRENT-0000000001, -0000000002, ...


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically (write a unique sibling, rename to a new name).

    Returns False when ``path`` already exists; nothing is overwritten.
    """
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return False
    return bool(fs.rename(tmp, p))


def _pointers(spark: SparkSession, root: str) -> list[str]:
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith(POINTER + "-"))


def switch_pointer(spark: SparkSession, root: str, payload: dict) -> None:
    """Make ``payload`` current by creating the next numbered pointer file (readers take the highest)."""
    for _ in range(20):
        existing = _pointers(spark, root)
        seq = int(existing[-1].rsplit("-", 1)[1]) + 1 if existing else 1
        if write_text(spark, f"{root}/{POINTER}-{seq:010d}", json.dumps(payload, sort_keys=True)):
            return
    raise RuntimeError(f"could not switch the pointer under {root}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder."""
    fs, p, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """The full name of a path, with its file system, whatever folder the program runs in."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds data files or partitions, whatever markers are there."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and any(s.getPath().getName()[0] not in "._" for s in fs.listStatus(p))


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of a partition folder in one task, or in several where they are many.

    Else every task writes a file to every folder, and the number of files grows with tasks times folders.
    Without adaptive execution, as in a stateful stream's batches, a folder's rows are one task's.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartition(*partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the number of rows written (observed during the write)."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed = gathered(observed, partition_by)
    w = observed.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get["rows"])


def publish_versioned(tables: dict[str, DataFrame], root: str, version: str,
                      partition_by: dict[str, list[str]] | None = None, meta: dict | None = None,
                      derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> dict[str, int]:
    """Write every table under a new folder ``root/<table>/v=<version>-<run>``, then make all current at once.

    ``derived`` computes further tables ``<table>_features`` from the rows just written, which saves making those again.

    No run touches a folder that readers may be using; one that stops before the switch changes nothing for them.
    """
    spark = next(iter(tables.values())).sparkSession
    partition_by = partition_by or {}
    version = f"{version}-{uuid.uuid4().hex[:12]}"
    rows = {}
    for name, df in tables.items():
        rows[name] = write_parquet(df, f"{root}/{name}/v={version}", partition_by.get(name))
    for name, derive in (derived or {}).items():
        written = spark.read.schema(tables[name].schema).parquet(f"{root}/{name}/v={version}")
        rows[f"{name}_features"] = write_parquet(derive(written), f"{root}/{name}_features/v={version}", partition_by.get(name))
    switch_pointer(spark, root, {"version": version, "tables": list(rows), "rows": rows, **(meta or {})})
    return rows


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The payload of the highest pointer file under ``root``, or None."""
    names = _pointers(spark, root)
    if not names:
        return None
    text = read_text(spark, f"{root}/{names[-1]}")
    return json.loads(text) if text else None


def read_current(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the current published version of table ``name`` under ``root``; partitioned tables without rows need a ``schema``."""
    cur = current_version(spark, root)
    if cur is None:
        raise FileNotFoundError(f"nothing published under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/{name}/v={cur['version']}")


def export_parquet(tables: dict[str, DataFrame], target: str,
                   partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Overwrite one Parquet dataset per table at ``target/<name>``; returns (table_name, path, rows)."""
    spark = next(iter(tables.values())).sparkSession
    partition_by = partition_by or {}
    out = []
    for name, df in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        out.append((name, path, write_parquet(df, path, partition_by.get(name))))
    return spark.createDataFrame(out, "table_name string, path string, rows bigint")


def first_per_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the smallest by ``order`` (a map-side combined ``min_by``)."""
    cols = [c for c in rows.columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*rows.columns)
