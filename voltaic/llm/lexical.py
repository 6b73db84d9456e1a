"""Ranked lexical search of many queries over all documents by dense matrix products.

A document's score for an item is a sum over their common terms: the term's weight, which falls with the documents that
hold it, times the term's impact in the document, which grows with its share of the text.  All of it is integer
arithmetic, so equal texts score equally on every machine.

Only terms of the items matter.  They form a compact vocabulary, and a tile of documents becomes a matrix of impacts over
it, multiplied by the matrix of weights of the items.  Double precision adds integers exactly below 2 to the 53, which a
product over one tile of the vocabulary never reaches.  From each tile only the best documents of each item go on, equal
scores by ``doc_id``.

Items are taken in blocks whose size is bounded, each with one pass that counts its terms and one that scores, so
neither the driver nor a task ever holds more than a block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import documents, staged
from voltaic.llm.terms import term_splitter

BLOCK_ITEMS, BLOCK_BYTES = 1024, 4_000_000  # most items of a block, and most text (one longer item is a block)
TILE_DOCS, TILE_TERMS = 1024, 4096
RESULT = "item_id long, rank int, doc_id long, score long"
# Weights stay below 1000 * ln(2 ** 64) < 45,000 and impacts below 1,000,000.
assert TILE_TERMS * 45_000 * 1_000_000 < 2**53


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Items as ``(item_id, terms)``, each term once, in blocks of bounded size."""
    terms, block, size = term_splitter(digits=True), [], 0
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).orderBy("item_id", "text").toLocalIterator():
        text = bytes(row.text or b"")
        if block and (len(block) == BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((row.item_id, sorted(set(terms(text)))))
        size += len(text)
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n, terms, counts``: terms of each document, and how often it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(shared.value)}
        split = term_splitter(digits=True)
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = split(text.as_py())
                held = Counter(filter(number.__contains__, found))
                sizes.append(len(found))
                terms.append([number[t] for t in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<long>")


def best_columns(scores: np.ndarray, ids: np.ndarray, missing: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best entries of each row, highest score first, then smallest id, missing ids last."""
    order = np.lexsort((ids, missing, -scores), axis=-1)[:, :k]
    return tuple(np.take_along_axis(a, order, axis=1) for a in (scores, ids, missing))


def rank_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """The ``k`` best documents of each item of one block."""
    context = docs.sparkSession.sparkContext
    vocabulary = sorted({t for _, terms in block for t in terms})
    counts = staged(term_counts(docs, vocabulary))
    total, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary))
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a block's terms at most
        weight[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    number = {t: i for i, t in enumerate(vocabulary)}
    held = [np.array([number[t] for t in terms], np.int64) for _, terms in block]
    item_ids = [item_id for item_id, _ in block]
    shared = context.broadcast((weight, held))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, held = shared.value
        item = np.repeat(np.arange(len(held)), list(map(len, held)))
        term = np.concatenate(held)
        tiles = []
        for start in range(0, len(weight), TILE_TERMS):
            own = (term >= start) & (term < start + TILE_TERMS)
            tile = np.zeros((min(TILE_TERMS, len(weight) - start), len(held)))
            tile[term[own] - start, item[own]] = weight[term[own]]
            tiles.append(tile)
        best = tuple(np.zeros((len(held), 0), t) for t in (np.int64, np.int64, bool))
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                ids, sizes = part.column(0), part.column(1).to_pylist()
                dense = np.array([10 + 90 * n * total // max(length, 1) for n in sizes], np.int64)
                terms, times = part.column(2), part.column(3).flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                terms = terms.flatten().to_numpy()
                impact = 1_000_000_000 * times // (1000 * times + 8 * dense[doc])
                scores = np.zeros((len(held), part.num_rows), np.int64)
                for number, tile in enumerate(tiles):
                    own = terms // TILE_TERMS == number
                    matrix = np.zeros((part.num_rows, len(tile)))
                    matrix[doc[own], terms[own] - number * TILE_TERMS] = impact[own]
                    scores += (matrix @ tile).T.astype(np.int64)
                shape = scores.shape
                fresh = best_columns(scores, np.broadcast_to(ids.fill_null(0).to_numpy(), shape),
                                     np.broadcast_to(ids.is_null().to_numpy(zero_copy_only=False), shape), k)
                best = best_columns(*(np.concatenate(pair, axis=1) for pair in zip(best, fresh)), k)
        scores, ids, missing = best
        row, column = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array([item_ids[r] for r in row], pa.int64()),
                                          pa.array(ids[row, column], mask=missing[row, column]), pa.array(scores[row, column])],
                                         ["item", "item_id", "doc_id", "score"])

    found = counts.where("size(terms) > 0").mapInArrow(scored, "item int, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that score highest for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score`` for scores above 0.  Null, empty and wordless texts match nothing.  Every row
    counts for itself: repeated documents each take a rank, and items that share an id each have their own ranks.
    Documents without an id come last among equals.  Without items or documents the result is empty.
    """
    found = [staged(rank_block(docs, block, k)) for block in item_blocks(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], RESULT)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
