"""SimHash near-duplicates by a hierarchical index in Gray order.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of all shingles.  Two texts are
linked when their fingerprints differ in few bits; groups are the connected texts.

Only distinct fingerprints enter the index.  Its upper nodes are masked bit patterns: with 64 bits cut into
``distance + 4`` blocks, two fingerprints within the distance agree on all but ``distance`` blocks, so they meet
under at least one of the masks that leave so many blocks free.  Spark spreads these nodes.  A node holds at most
2 to the number of free bits fingerprints (4 million of 8 bytes for distance 2), however large a group of near
copies is.  Within a node fingerprints are sorted by Gray rank, which puts those that share leading bits side by
side; runs with equal leading bits are the lower nodes.  The search goes down pairs of nodes, adds up the bits in
which their patterns differ, and drops a pair, with everything below it, once the sum exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.common import connected, documents, quoted, staged, text_slices

BITS = 64
SEED = 42
LEVELS = (8, 16, 24, 32, 40, 48, 56, 64)  # leading bits that the nodes of each level share
PAIRS_AT_ONCE = 2_000_000
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, repeats included, with A-Z lower-cased; of all words if fewer."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return []
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) > words else [parts]
    return list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of ``sizes[i]`` hashes: the bits set in over half of them (none: zero)."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    n = sizes[full]
    first = np.cumsum(n) - n
    pieces = -(-n // 255)  # byte counters hold up to 255 votes
    owner_start = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(owner_start, pieces)
    starts = np.repeat(first, pieces) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), owner_start, axis=0)
        won = (2 * votes > n[:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= won[:, byte] << np.uint64(8 * byte + bit)
    return out


def fingerprint_of(text: Column, words: int) -> Column:
    """64-bit fingerprint of a text column as a signed long; null texts and texts without words have 0."""

    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            texts = column.fillna("").tolist()
            out = [np.zeros(0, np.uint64)]
            for i, j in text_slices(texts):
                each = [np.array(shingle_hashes(t, words), np.uint64) for t in texts[i:j]]
                out.append(majority_bits(np.concatenate(each), np.array([len(h) for h in each])))
            yield pd.Series(np.concatenate(out).view(np.int64))

    return F.pandas_udf(computed, "long")(text)


def masks(distance: int) -> list[int]:
    """Signed masks, each leaving ``distance`` of the ``distance + 4`` blocks of bits free."""
    blocks = distance + 4
    edge = [BITS * k // blocks for k in range(blocks + 1)]
    block = [((1 << edge[k + 1]) - 1) ^ ((1 << edge[k]) - 1) for k in range(blocks)]
    kept = [sum(block) - sum(free) for free in combinations(block, distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in kept]


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _expand(left: np.ndarray, right: np.ndarray, differ: np.ndarray, child: np.ndarray, width: np.ndarray):
    """All pairs of children of the node pairs, each unordered pair once."""
    across = width[left] * width[right]
    pair = np.repeat(np.arange(len(left)), across)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(across) - across, across)
    a, b = child[left[pair]] + k // width[right[pair]], child[right[pair]] + k % width[right[pair]]
    keep = (left[pair] != right[pair]) | (a <= b)
    return a[keep], b[keep], differ[pair[keep]]


def close_pairs(codes: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of codes of one group that differ in 1 to ``distance`` bits; codes are distinct within a group."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    new = np.ones(len(codes), bool)
    new[1:] = group[1:] != group[:-1]
    levels = [np.flatnonzero(new)]  # first code of each node, level by level
    for bits in LEVELS:
        lead = codes >> np.uint64(BITS - bits)
        new[1:] |= lead[1:] != lead[:-1]
        levels.append(np.flatnonzero(new))
    child = [np.searchsorted(levels[k + 1], np.append(levels[k], len(codes))) for k in range(len(LEVELS))]
    roots = np.flatnonzero(np.diff(np.append(levels[0], len(codes))) > 1)
    waiting = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while waiting:
        depth, left, right, differ = waiting.pop()
        if depth == len(LEVELS):
            apart = left != right
            yield codes[left[apart]], codes[right[apart]]
            continue
        width = np.diff(child[depth])
        load = np.cumsum(width[left] * width[right])
        if len(left) > 1 and load[-1] > PAIRS_AT_ONCE:
            cut = min(max(int(np.searchsorted(load, load[-1] / 2)), 1), len(left) - 1)
            waiting += [(depth, left[cut:], right[cut:], differ[cut:]), (depth, left[:cut], right[:cut], differ[:cut])]
            continue
        a, b, differ = _expand(left, right, differ, child[depth][:-1], width)
        own = np.uint64(255) & (codes[levels[depth + 1]] >> np.uint64(BITS - LEVELS[depth]))
        differ = differ + np.bitwise_count(own[a] ^ own[b])
        near = (differ <= distance) & ((a != b) | (np.diff(np.append(levels[depth + 1], len(codes)))[a] > 1))
        if near.any():
            waiting.append((depth + 1, a[near], b[near], differ[near]))


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct longs in ``prints.fp`` that differ in at most ``distance`` bits."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes in batches:
            codes = np.concatenate([np.asarray(c, np.int64) for c in nodes["codes"]] or [np.zeros(0, np.int64)])
            group = np.repeat(np.arange(len(nodes)), nodes["codes"].map(len))
            for a, b in close_pairs(codes.view(np.uint64), group, distance):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    patterns = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks(distance)])).alias("mask", "pattern")
    nodes = (prints.select("fp", patterns).groupBy("mask", "pattern").agg(F.collect_list("fp").alias("codes"))
             .where(F.size("codes") > 1))
    return nodes.select("codes").mapInPandas(searched, "a long, b long").distinct()


def groups_of(rows: DataFrame, distance: int) -> DataFrame:
    """``fp, group, component_id`` for each fingerprint of ``rows(doc_id, fp)``.

    ``group`` is the smallest fingerprint reachable over links, ``component_id`` the smallest id.  Only ``group`` tells
    groups apart: those without ids, or with an id in common, have the same ``component_id``.
    """
    prints = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected(linked_fingerprints(prints, distance)).withColumnsRenamed({"node": "fp", "component": "group"})
    named = prints.join(groups, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return named.join(least, "group").select("fp", "group", "component_id")


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``doc_id, fp, component_id`` of every row of ``docs(doc_id, text)``.

    Fingerprints link at ``distance`` or fewer differing bits.  Null and wordless texts have fingerprint 0 and
    link like any other.  Repeated rows repeat; rows that share an id keep one row each.
    """
    rows = staged(docs.select("doc_id", fingerprint_of(F.col("text"), words).alias("fp")))
    return rows.join(groups_of(rows, distance), "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``."""
    rows = staged(docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              fingerprint_of(F.col("text"), words).alias("fp")))
    ids = rows.select("doc.doc_id", "row", "fp")
    kept = ids.join(groups_of(ids, distance), "fp").groupBy("group").agg(F.min_by("row", F.struct(
        F.col("doc_id").isNull(), "doc_id", "row")).alias("row")).select("row")
    return rows.join(kept, "row").select("doc.*")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, over 3-word shingles and at most 2 differing bits.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    found = near_duplicates(documents(spark, data_dir), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
