"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths matters for that, and it has one entry per length whatever the corpus's size.
The configuration linear program over it asks how often to use each way of filling a sequence.  Multiplicative
weights find its prices, one for each length: lengths that are behind get dearer, and a knapsack by dynamic programming
finds the filling worth most.  Rounding turns them into whole sequences, each the best filling at these prices from the
pieces that are left.  The plan, a list of fillings, goes to all executors, where every piece finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import documents, staged

LENGTH = 1024
END_OF_TEXT = 2
ROUNDS, RATE = 25, 0.1  # of the multiplicative weights
SCRAPS = (8, 64)  # tokens of room that are better left free than filled with one more piece: both are tried
SPREAD = 1024  # parts that the pieces of one length are numbered in
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Plan:
    """Places of pieces: the ``key`` of place ``i`` is its length and the first rank that it takes.

    From there on, ``each[i]`` pieces go into every sequence from ``sequence[i]`` on, at ``offset[i]``.
    """

    key: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, _key(length, rank), "right") - 1
        nth = _key(length, rank) - self.key[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (np.asarray(length, np.int64) << 44) + rank


def knapsack(worth: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Most worth of pieces in every room up to ``room``, and the length of one piece of that filling (0: none)."""
    lengths = np.flatnonzero(worth > 0)
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        value[c], last[c] = value[c - 1], last[c - 1]
        fits = lengths[: np.searchsorted(lengths, c, "right")]
        if len(fits):
            sums = value[c - fits] + worth[fits]
            k = sums.argmax()
            if sums[k] > value[c]:
                value[c], last[c] = sums[k], fits[k]
    return value, last


def prices(counts: np.ndarray, room: int, scrap: int, rounds: int = ROUNDS) -> np.ndarray:
    """What a piece of each length should pay of a sequence: near-optimal prices of the configuration program.

    If no filling is worth more than one sequence, all pieces together prove how many sequences any packing needs.
    Multiplicative weights look for the prices that prove most.  In each round the filling worth most at the present
    prices serves every length that is behind, and lengths served more than their share get cheaper.
    """
    length = np.arange(room + 1)
    present = np.flatnonzero(counts)
    start = np.where(counts > 0, np.maximum(length - scrap, length / room), 0.0)
    now, best, proven, done = start, start, 0.0, np.zeros(room + 1)
    for r in range(1, rounds + 1):
        value, last = knapsack(now, room)
        if now @ counts > proven * value[room]:
            best, proven = now, now @ counts / value[room]
        for first in present[::-1]:
            if done[first] < r:
                held = np.bincount(filled(int(first), room, last), minlength=room + 1)
                of = np.flatnonzero(held)
                times = min((r - done[first]) * counts[first] / held[first], ((r + 1 - done[of]) * counts[of] / held[of]).min())
                done[of] += max(times, 0.0) * held[of] / counts[of]
        now = start * np.exp(RATE * (r - done))
    return best


def filled(first: int, room: int, last: np.ndarray) -> list[int]:
    """Lengths of the best filling of ``room`` that holds a piece of length ``first``."""
    lengths, free = [first], room - first
    while last[free]:
        lengths.append(int(last[free]))
        free -= last[free]
    return lengths


def rounded(counts: np.ndarray, room: int, worth: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole sequences at the program's prices: fillings and how often to use each.

    The longest piece left is joined by those pieces left that are worth most, and this filling is used as often as
    they last.
    """
    left, used, last = counts.astype(np.int64), [], np.zeros(0, np.int64)
    while left.any():
        filling, free, length = np.zeros(room + 1, np.int64), room, np.flatnonzero(left)[-1]
        reach = min(room, room - length + room // 16)  # the room beside the longest piece, and some for shorter ones
        if room - length >= len(last):
            _, last = knapsack(np.where(left > 0, worth, 0.0), reach)
        while length:
            filling[length] += 1
            free -= length
            length = last[free]
            if length and filling[length] == left[length]:  # none of these is left
                _, last = knapsack(np.where(left > filling, worth, 0.0), reach)
                length = last[free]
        held = filling > 0
        times = int((left[held] // filling[held]).min())
        used.append((filling, times))
        left -= times * filling
    return used


def solve(counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence and how often to use each, so that all ``counts[length]`` pieces are placed."""
    plans = (rounded(counts, room, prices(counts, room, scrap)) for scrap in SCRAPS)
    return min(plans, key=lambda used: sum(times for _, times in used))


def plan_of(used: list[tuple[np.ndarray, int]]) -> Plan:
    """Lay the pieces of each filling end to end and number the sequences."""
    rank: dict[int, int] = {}
    places, sequence = [], 0
    for filling, times in used:
        offset = 0
        for length in np.flatnonzero(filling):
            each = int(filling[length])
            places.append((int(_key(length, rank.get(length, 0))), each, sequence, offset))
            rank[length] = rank.get(length, 0) + each * times
            offset += each * int(length)
        sequence += times
    return Plan(*np.array(sorted(places), np.int64).reshape(-1, 4).T)


def _encoder(folder: str):
    """The byte-level tokenizer of ``byte_bpe_50k.json``, run from its ranks, which is several times faster."""
    import base64

    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": 50256})


def pieces_of(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut what is longer than ``length``.

    A document's ids end with ``END_OF_TEXT``; a null text counts as empty.  Of a long document all pieces but the
    first are full.  Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(folder)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].array, rows["text"]):
                ids = encoder.encode(text, allowed_special="all", disallowed_special=()) if isinstance(text, str) else []
                ids = np.array([*ids, END_OF_TEXT], "<u4")
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for k, (i, j) in enumerate(zip(edges, edges[1:])):
                    out.append((doc_id, k, i, j - i, zlib.crc32(ids[i:j].tobytes())))
            part = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield part.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``; no sequence holds more than ``length`` tokens."""
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SPREAD)).cast("int")
    pieces = staged(pieces.withColumn("part", part))
    sizes = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(length + 1, np.int64)
    for size, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[size] = n
    plan = plan_of(solve(counts, length))
    shared = spark.sparkContext.broadcast((plan.key, plan.each, plan.sequence, plan.offset))

    def placed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for size, rank in batches:
            sequence, offset = Plan(*shared.value).place(size.to_numpy(), rank.to_numpy())
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = pieces.withColumn("nth", F.row_number().over(own) - 1).join(sizes, ["length", "part"])
    place = F.pandas_udf(placed, "sequence_id long, offset long")(F.col("length"), F.col("ahead") + F.col("nth"))
    return ranked.withColumn("place", place).select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return packed(pieces_of(documents(spark, data_dir)))
