"""What the operators of this package share: held-out folds, staged tables, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.session import checkpoint_dir


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document from the checksum of its id, so a split survives reruns and other table layouts.

    A null id falls in no fold (null).
    """
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(c.cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents: those with the smallest hash of their id.

    Labels other than 0 and 1 don't count; of several for one document the smallest does.  The chosen labels, which
    ``limit`` bounds, go to the documents.  Of rows that share an id one is taken.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = marks.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def quoted(name: str) -> str:
    """A column's name as it is, whatever dots it holds."""
    return f"`{name.replace('`', '``')}`"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files whatever executors are lost, and nothing expensive above
    is computed twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: list[str], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges ``[start, end)`` of ``texts`` holding about ``chars`` characters each (one long text stays whole)."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > chars:
            yield start, i
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield start, len(texts)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``a[i]`` and ``b[i]``; ``label[x]`` is the smallest member of the class of ``x``."""
    while True:
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            return label
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label = up


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``component``.

    Alternates two steps until no link changes: every node hands its larger neighbours, then its smaller ones,
    to the smallest neighbour it knows.  The smallest neighbours are map-side combined minima and the links
    meet them in a join whose hot keys adaptive execution splits, so a node with very many links is never
    gathered in one task.  Rounds grow with the logarithm of the longest chain.
    """
    e = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    e = staged(e)
    before = None
    while True:
        both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")
        e = staged(small.where("u != v").distinct())
        now = tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")

