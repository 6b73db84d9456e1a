"""Lexical search equals the scores worked out term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

from rows import no_documents, odd_documents, save, words

from voltaic.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    total, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c, n in held:
            m = 100 - 90 + 90 * n * total // length
            s = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(terms(text)) if c[t])
            if s:
                scores.append((-s, doc_id is None, doc_id or 0))
        out += [(item_id, r + 1, None if missing else i, -s) for r, (s, missing, i) in enumerate(sorted(scores)[:k])]
    return out


def test_ranks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 4)
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(
        [(100 + i, words(i % 25, 5 + i % 40, 60).replace("w", "É" if i % 3 else "W")) for i in range(90)], "doc_id long, text string"))
    texts = [words(3, 12, 60), words(4, 20, 60).upper(), "É1 É2, é3!", "word", "", None, "nowhere", words(5, 12), "É1 É2, é3!", "W7 w7"]
    items = spark.createDataFrame([(None if i == 7 else min(i, 8), t, "x") for i, t in enumerate(texts)], "item_id long, text string, score string")
    got = [tuple(r) for r in lexical.rank_documents(docs, items).collect()]
    want = plain_search([tuple(r) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert len(want) > 50 and sorted(got, key=str) == sorted(want, key=str)


def test_a_vocabulary_of_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TILE_TERMS", 7)
    monkeypatch.setattr(lexical, "TILE_DOCS", 16)
    docs = [(i, words(i, 30, 50)) for i in range(60)]
    items = [(i, words(100 + i, 15, 50)) for i in range(5)]
    got = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_empty_tables(spark, tmp_path):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    save(items, tmp_path / "a", "benchmark")
    assert lexical.search_benchmark(spark, save(no_documents(spark), tmp_path / "a")).count() == 0
    save(items.limit(0), tmp_path / "b", "benchmark")
    assert lexical.search_benchmark(spark, save(odd_documents(spark), tmp_path / "b")).count() == 0
