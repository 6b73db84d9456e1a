"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosines.

On unit vectors a cosine is a distance.  A p-stable hash quantises the projection on a random direction; close
vectors mostly fall in the same interval.  A table's bucket is the combination of several such hashes, and there are
enough tables that two vectors at the limit meet in one of them with a probability of 98 %, closer ones nearly
always.  All vectors of a bucket are compared exactly, so no link is wrong.

Equal vectors are one vector with a count.  Buckets over ``PART`` vectors are cut into parts, and each pair of parts
is its own group of rows, so no task has to hold a bucket.  A group returns sums and one link per vector, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.common import connected, merge_labels, staged

TABLES, HASHES, WIDTH = 32, 16, 2.0
PART = 2048
SEED = 7


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null or zero, and all its components are finite numbers."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.array(vectors if isinstance(vectors, np.ndarray) else vectors.tolist(), np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def buckets_of(x: np.ndarray) -> np.ndarray:
    """Bucket of each unit vector (row) in each table (column)."""
    rng = np.random.default_rng([SEED, x.shape[1]])
    directions, shift = rng.normal(size=(x.shape[1], TABLES * HASHES)), rng.uniform(0, WIDTH, TABLES * HASHES)
    cell = np.floor((x @ directions + shift) / WIDTH).astype(np.int64).reshape(len(x), TABLES, HASHES)
    return (cell * rng.integers(1, 2**62, HASHES)).sum(2).astype(np.uint64).view(np.int64) >> 31


def _hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for vectors in batches:
        out = pd.Series([None] * len(vectors), dtype=object)
        size = vectors.map(len)
        for n in size.unique():
            at = np.flatnonzero(size == n)
            for part in np.array_split(at, len(at) // 4096 + 1):
                if len(part):
                    out.iloc[part] = list(buckets_of(unit(vectors.iloc[part])))
        yield out


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within each group of ``rows``, which are sorted by group and have vectors of one length.

    Returns for each linked vector the number of vectors it links with and one vector of its class.  A pair that
    meets in several tables counts in the first.
    """
    x, signs = unit(rows["vector"]), np.array(rows["buckets"].tolist())
    group, table = rows["group"].to_numpy(), rows["table"].to_numpy()
    part, mixed = rows["part"].to_numpy(), rows["mixed"].to_numpy()
    copies, n = rows["copies"].to_numpy(), len(rows)
    count, label = np.zeros(n, np.int64), np.arange(n)
    for step in range(1, n):
        i = np.flatnonzero(group[step:] == group[:-step])
        if not len(i):
            break
        i = i[~mixed[i] | (part[i] != part[i + step])]
        i = i[np.einsum("ij,ij->i", x[i], x[i + step]) >= cosine]
        j = i + step
        label = merge_labels(label, i, j)
        met = (signs[i] == signs[j]) & (np.arange(TABLES) < table[i][:, None])
        i, j = i[~met.any(1)], j[~met.any(1)]
        np.add.at(count, i, copies[j])
        np.add.at(count, j, copies[i])
    ids, linked = rows["id"].to_numpy(), (label != np.arange(n)) | (count > 0)
    return pd.DataFrame({"id": ids[linked], "n": count[linked], "other": ids[label[linked]]})


def near_vectors(distinct: DataFrame, cosine: float) -> DataFrame:
    """Sums and links of ``distinct(id, vector, copies)``: ``id, n, other``, several rows for an id."""
    hashed = staged(distinct.withColumn("buckets", F.pandas_udf(_hashed, "array<long>")("vector")))
    entries = hashed.select("id", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    full = entries.groupBy("size", "table", "bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    parts = F.ceil(F.col("held") / PART).cast("int")
    met = entries.join(full, ["size", "table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "id", "size", "table", "part", (F.col("part") != F.col("with")).alias("mixed"),
        F.xxhash64("size", "table", "bucket", F.least("part", "with"), F.greatest("part", "with")).alias("group"))
    # a mixed group holds two parts, and only pairs across them count there
    rows = met.join(hashed.select("id", "vector", "buckets", "copies"), "id")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for part in chain(batches, [None]):
            if part is not None and part["group"].iloc[0] == part["group"].iloc[-1] and (
                    not held or held[-1]["group"].iloc[-1] == part["group"].iloc[0]):
                held.append(part)
                continue
            rows = pd.concat([*held, *([] if part is None else [part])], ignore_index=True) if held or part is not None else None
            if rows is None:
                return
            last = np.zeros(len(rows), bool) if part is None else (rows["group"] == rows["group"].iloc[-1]).to_numpy()
            held = [rows[last]] if last.any() else []
            for _, own in rows[~last].groupby("size"):
                yield _links(own, cosine)

    return rows.repartition("group").sortWithinPartitions("size", "group").mapInPandas(compared, "id long, n long, other long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows at ``cosine`` or more, ``component_id`` is the smallest id reachable over
    links.  Vectors that are null, zero or hold null or non-finite components link with nothing.
    """
    rows = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("vector"))
    distinct = staged(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    links = staged(near_vectors(distinct, cosine))
    sums = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected(links.select("id", "other"), "id", "other").withColumnRenamed("node", "id")
    named = distinct.join(sums, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, linked from a cosine of 0.95."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
