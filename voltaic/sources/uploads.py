"""Uploaded CSV files: read as text, coerce numbers by name, audit, enrich and keep valid uploads.

Every column is read as text and nothing is trimmed.  Numeric columns are
coerced by name with ``try_cast`` through double, so text that is not a
number becomes NULL and ``'1.0'`` is a valid integer.  Only uploads without
error findings are enriched and kept as typed tables.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.operators import quality
from voltaic.sources import writers
from voltaic.sources.tables import STORED_TYPES


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with every column as text, whitespace kept, empty fields NULL.

    Fields may hold line breaks within quotes.  Only the files that have some, which shows in lines with an odd number of
    quotes, are read whole by one task each; all others are split over many.
    """

    def read(paths: str | list[str], whole: bool) -> DataFrame:
        options = {"header": True, "inferSchema": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                   "encoding": "UTF-8", "escape": '"', "multiLine": whole}
        return spark.read.options(**options).csv(paths)

    lines = spark.read.text(path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1)
    broken = [writers.qualified(spark, unquote(r[0])) for r in lines.select("_metadata.file_path").distinct().collect()]
    if not broken:
        return read(path, False)
    others = sorted({writers.qualified(spark, unquote(f)) for f in spark.read.text(path).inputFiles()} - set(broken))
    parts = [read(broken, True)] + ([read(others, False)] if others else [])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def coerce_numeric(df: DataFrame, dataset: str) -> DataFrame:
    """Numeric columns of an upload, by name, as doubles (text that is not a number becomes NULL)."""
    cols = {c: F.expr(f"try_cast(`{c}` AS double)") for c in quality.UPLOAD_NUMERIC.get(dataset, []) if c in df.columns}
    return df.withColumns(cols) if cols else df


def typed(df: DataFrame, dataset: str) -> DataFrame:
    """Cast an upload to the stored types of its table (columns it lacks are left out)."""
    schema = T._parse_datatype_string(STORED_TYPES[dataset])
    out = []
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            out.append(F.expr(f"try_cast(try_cast(`{f.name}` AS double) AS {f.dataType.simpleString()})").alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            out.append(F.expr(f"try_to_timestamp(`{f.name}`)").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.expr(f"try_cast(`{f.name}` AS date)").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(F.expr(f"try_cast(`{f.name}` AS boolean)").alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*out, *extra)


def ingest_uploads(spark: SparkSession, paths: dict[str, str], target: str) -> DataFrame:
    """Audit each uploaded CSV; enrich and keep the valid ones as typed Parquet under ``target``.

    Returns the audit findings of all uploads (one row per dataset, level,
    rule and column with a positive count).
    """
    audits = []
    for dataset, path in paths.items():
        raw = read_csv_dataset(spark, path)
        coerced = coerce_numeric(raw, dataset)
        audit = quality.audit_upload(coerced, dataset)
        audits.append(audit)
        has_error = audit.filter(F.col("level") == "error").limit(1).count() > 0
        if has_error:
            continue
        kept = typed(raw, dataset)
        if dataset == "stations":
            kept = quality.enrich_stations(kept)
        elif dataset == "batteries":
            kept = quality.enrich_batteries(kept)
        writers.write_parquet(kept, f"{target.rstrip('/')}/{dataset}")
    return reduce(DataFrame.unionByName, audits)
