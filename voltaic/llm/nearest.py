"""Nearest vectors by inverted lists and an adaptive scan of their dimensions.

Lists gather the vectors nearest to each of a few centres; a query probes the nearest lists until they hold a given
share of all vectors.  Vectors are rotated at random, so any few dimensions tell about the whole distance.  Each list
is stored by blocks of columns: the scan adds up distances block by block and, after each, drops the candidates whose
partial distance makes it very unlikely that they still end among the nearest.  What remains is ranked by its exact
cosine on the original vectors.

Vectors are dealt into tiles and queries into groups, both of bounded size, and each tile meets each group once.  So
memory is bounded, and a vector is sent once for tens of thousands of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import staged
from voltaic.llm.vectors import unit, usable

SAMPLE = 20_000  # vectors that the centres are fitted on
PER_LIST = 512  # vectors for each centre, up to the most centres
MOST_LISTS = 256
SHARE = 0.85  # of all vectors, in the lists that a query probes
TILE = 2**22  # components of the vectors, and of the queries, that a task holds at once
PART, BATCH = 4096, 512  # vectors of a list and queries in one comparison
COLUMNS = 16
DOUBT = 2.1  # standard errors by which a partial distance has to exceed the limit
ROUNDING = 1e-5  # of partial distances in single precision
SEED = 11


def centres_of(x: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means over unit vectors."""
    rng = np.random.default_rng(SEED)
    centres = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates that may be among the ``k`` nearest of each query: query, vector and squared distance.

    Both tables hold rotated unit vectors.  ``limit`` is the squared distance beyond which a query wants none.  The
    first vectors are measured in full and may lower it.
    """
    size = queries.shape[1]
    first = min(len(vectors), max(256, 4 * k))
    if np.isinf(limit).any():
        whole = 2 - 2 * queries @ vectors[:first].T
        limit = np.minimum(limit, np.partition(whole, min(k, first) - 1, 1)[:, min(k, first) - 1] + 1e-9)
    y, x = queries.astype("f4"), vectors.astype("f4")
    part = np.zeros((len(y), len(x)), "f4")
    q = v = None
    for i in range(0, size, COLUMNS):
        j = min(i + COLUMNS, size)
        if q is None:
            a, c = y[:, i:j], x[:, i:j]
            ones = np.ones((len(a), 1), "f4"), np.ones((len(c), 1), "f4")
            # the squares ride along as two more columns, so one product gives the distances
            part += np.hstack([-2 * a, (a * a).sum(1, keepdims=True), ones[0]]) @ np.hstack([c, ones[1], (c * c).sum(1, keepdims=True)]).T
        else:
            held += ((y[q, i:j] - x[v, i:j]) ** 2).sum(1)
        allowed = (limit * (j / size) * (1 + DOUBT / np.sqrt(j)) ** 2 if j < size else limit) + ROUNDING
        if q is None:
            near = part <= allowed.astype("f4")[:, None]
            if j == size or np.count_nonzero(near) < 0.05 * near.size:
                q, v = np.nonzero(near)
                held = part[q, v]
        else:
            near = held <= allowed[q]
            q, v, held = q[near], v[near], held[near]
    return q, v, ((queries[q] - vectors[v]) ** 2).sum(1)


def best(query: np.ndarray, *order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first ``k`` entries of each query in the given order, and the place of each, from 0."""
    at = np.lexsort((*reversed(order), query))
    new = np.flatnonzero(np.diff(query[at], prepend=-1))
    place = np.arange(len(at)) - np.repeat(new, np.diff(np.append(new, len(at))))
    return at[place < k], place[place < k]


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype("f8").reshape(-1, size)


def _blocks(lists: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each list with slices of at most ``PART`` of its rows; ``lists`` is sorted."""
    edges = np.append(np.flatnonzero(np.diff(lists, prepend=-1)), len(lists))
    for start, end in zip(edges, edges[1:]):
        for i in range(start, end, PART):
            yield lists[start], slice(i, min(i + PART, end))


def _search(data: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """The ``k`` nearest of vectors that all have ``size`` components, several candidates per query."""
    n, asked = data.count(), queries.count()
    lists = min(MOST_LISTS, -(-n // PER_LIST))
    share = min(1.0, 1.5 * SAMPLE / n)  # only the smallest hashes can be in the sample
    likely = data.where(F.xxhash64("vec_id") <= int(-(2**63) + share * (2**64 - 2**12)))
    sample = likely.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    lists = min(lists, len(sample))
    centres = centres_of(unit(sample["vector"]), lists)

    def nearest_list(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series((unit(vectors) @ centres.T).argmax(1))

    data = staged(data.withColumn("list", F.pandas_udf(nearest_list, "int")("vector")))
    held = np.zeros(lists, np.int64)
    for row in data.groupBy("list").count().collect():  # one row per list
        held[row[0]] = row[1]

    # lists lie one after another, cut into tiles of one size; so a long list spans several tiles, a tile several lists
    slots = data.sparkSession.sparkContext.defaultParallelism * 2
    tile = max(1, min(TILE // size, max(PART, -(-n // slots))))
    start = held.cumsum() - held
    tiles, groups = -(-n // tile), -(-asked * size // TILE)
    edges = np.arange(tiles) * tile
    meets = (start[:, None] < edges + tile) & ((start + held)[:, None] > edges) & (held[:, None] > 0)

    def probed(y: np.ndarray) -> np.ndarray:
        """Whether each query (row) probes each list (column)."""
        order = (-(y @ centres.T)).argsort(1)
        before = held[order].cumsum(1) - held[order]
        out = np.zeros(order.shape, bool)
        np.put_along_axis(out, order, before < max(SHARE * n, k + 1), 1)
        return out

    def tiles_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series([np.flatnonzero(t) for t in probed(unit(vectors)).astype("f4") @ meets.astype("f4")])

    turned = rotation(size)

    def compared(found: pa.Table, wanted: pa.Table) -> pa.Table:
        found = found.sort_by("list")
        ids, query_ids = found["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        out = [(query_ids[:0], ids[:0], np.zeros(0))]
        if len(ids) and len(query_ids):
            x, y = _matrix(found["vector"], size), _matrix(wanted["vector"], size)
            ux, blocks = unit(x) @ turned, list(_blocks(found["list"].to_numpy()))
        for i in range(0, len(query_ids) if len(ids) else 0, BATCH):
            own, uy = query_ids[i:i + BATCH], unit(y[i:i + BATCH])
            probes, uy = probed(uy), uy @ turned
            limit = np.full(len(own), np.inf)
            q, v, far = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for number, rows in blocks:
                at = np.flatnonzero(probes[:, number])
                if not len(at):
                    continue
                q1, v1, far1 = scan(uy[at], ux[rows], k + 1, limit[at])
                q1, v1 = at[q1], v1 + rows.start
                other = own[q1] != ids[v1]
                q, v, far = (np.concatenate(pair) for pair in ((q, q1[other]), (v, v1[other]), (far, far1[other])))
                at, place = best(q, np.round(far, 9), ids[v], k=4 * k)
                q, v, far = q[at], v[at], far[at]
                limit[q[place == k - 1]] = far[place == k - 1] + 1e-9
            a, b = x[v], y[i + q]
            score = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
            at, _ = best(q, -score, ids[v], k=k)
            out.append((own[q[at]], ids[v[at]], score[at]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    place = F.lit(start.tolist())[F.col("list")] + F.pmod(F.xxhash64("vec_id"), F.lit(held.tolist())[F.col("list")])
    data = data.withColumn("tile", F.floor(place / tile).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = queries.withColumn("tile", F.explode(F.pandas_udf(tiles_of, "array<int>")("vector"))).withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    # more partitions than tiles, so that few of them hold two
    data, queries = (t.repartition(4 * tiles * groups, "tile", "group") for t in (data, queries))
    return data.groupBy("tile", "group").cogroup(queries.groupBy("tile", "group")).applyInArrow(
        compared, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each query by cosine, ties to smaller ids.

    Both tables have ``vec_id, embedding``.  A query never finds its own id.  Vectors that are null, zero or hold
    null or non-finite components take no part, and only vectors of one length are compared.  A query finds fewer
    than ``k`` only where there are fewer.  Of equal vectors the ``k + 1`` smallest ids are searched: no others can
    be in a result.
    """
    data, asked = (t.where(usable("embedding")).select("vec_id", F.col("embedding").alias("vector")).distinct() for t in (vectors, queries))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    data = staged(data.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth"))
    asked = staged(asked)
    found = data.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for (size,) in asked.select(F.size("vector")).intersect(data.select(F.size("vector"))).collect():  # as a rule one length
        found = found.union(_search(data.where(F.size("vector") == size), asked.where(F.size("vector") == size), size, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
