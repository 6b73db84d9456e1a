"""SimHash groups equal a brute-force comparison of all fingerprints."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from rows import no_documents, odd_documents, words

from voltaic.llm import simhash


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(parts[i:i + n]) for i in range(len(parts) - n + 1)] or ([" ".join(parts)] if parts else [])
    votes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def plain_groups(rows: list[tuple[int, int]], distance: int) -> dict[int, int]:
    group = {fp: fp for _, fp in rows}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
    return {fp: min((i for i, f in rows if i is not None and group[f] == group[fp]), default=None) for fp in group}


def test_fingerprints_and_groups(spark):
    docs = odd_documents(spark)
    near = [(100 + i, words(50, 400) + " tail" * (i % 4)) for i in range(12)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    want = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    groups = plain_groups(want, 2)
    got = [(r.doc_id, r.fp & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()]
    assert sorted(got, key=str) == sorted(((i, f, groups[f]) for i, f in want), key=str)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_index_finds_every_close_pair(spark, distance):
    rng = np.random.default_rng(distance)
    codes = rng.integers(0, 2**64, 40, dtype=np.uint64)
    for _ in range(3):  # a dense cloud of codes around a few
        codes = np.unique(np.concatenate([codes, codes[:60] ^ (np.uint64(1) << rng.integers(0, 64, len(codes[:60])).astype(np.uint64))]))
    want = {tuple(sorted((int(a), int(b)))) for k, a in enumerate(codes) for b in codes[k + 1:] if (int(a) ^ int(b)).bit_count() <= distance}
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fp long")
    found = simhash.linked_fingerprints(prints, distance).collect()
    assert {tuple(sorted((r.a & (2**64 - 1), r.b & (2**64 - 1)))) for r in found} == want


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    prints = {plain_fingerprint(r.text) for r in docs.collect()}
    groups = set(plain_groups([(fp, fp) for fp in prints], 2).values())
    kept = simhash.one_per_group(docs, 3, 2)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert simhash.one_per_group(no_documents(spark), 3, 2).count() == 0


def test_different_texts_stay_without_an_id_or_with_a_shared_one(spark):
    texts = [(None, words(1, 50)), (None, words(2, 50)), (7, words(3, 50)), (7, words(4, 50))]
    docs = spark.createDataFrame(texts + texts[:1] + texts[2:3], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_per_group(docs, 3, 2).collect()), key=str) == sorted(texts, key=str)
