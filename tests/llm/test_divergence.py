"""Divergence of sources equals sums over all terms, source by source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import no_documents, odd_documents, save, words

from voltaic.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least=3, top=200):
    counts, df, sources = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        df.update({(lang, t) for t in found})
        counts.update((lang, source, t) for t in found)
    out = []
    for lang in sources:
        kept = [t for (own, t), n in df.items() if own == lang and n >= least]

        def parts(count):
            n = sum(map(count, kept)) + len(kept)
            return {t: 1 + 1000000000 * (count(t) + 1) // n for t in kept}

        by_source = {s: parts(lambda t, s=s: counts[lang, s, t]) for s in sources[lang]}
        overall = parts(lambda t: sum(counts[lang, s, t] for s in sources[lang]))
        for s, p in by_source.items():
            def f(q, t, p=p):
                return (p[t] - q[t]) ** 2 // q[t]

            pair = [(-sum(f(q, t) for t in kept), other.encode()) for other, q in by_source.items() if other != s]
            term = [(-f(overall, t), t.encode()) for t in kept if counts[lang, s, t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item.decode(), -v, r + 1) for r, (v, item) in enumerate(found)]
    return sorted(out)


def made_up(n):
    """Texts over words of letters only, so that digits of the shared word maker become letters."""
    letters = str.maketrans("0123456789", "abcdefghiÉ")
    return [(words(i, i % 37, 5 + i % 90).translate(letters), ["en", "de", None][i % 7 % 3], f"s{i * i % 11 % 6}") for i in range(n)]


@pytest.mark.parametrize("top, batch", [(200, 10_000), (3, 16)])
def test_equals_a_plain_audit(spark, top, batch):
    rows = made_up(300) + [(None, "en", None), ("", "xx", "only"), ("!!", "yy", "a"), ("rare", "yy", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as count", "'x' as term")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = divergence.compare_sources(docs, top=top).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_audit(rows, top=top)
    assert len(want) > 80 and sorted(map(tuple, got)) == want


def test_parts_stay_exact_for_very_frequent_terms():
    counts, total = np.array([0, 7, 10**15 + 3, 8 * 10**15], np.int64), 9 * 10**15 + 1
    assert divergence.share(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    got = divergence.audit_sources(spark, save(docs, tmp_path / "a"))
    assert sorted(map(tuple, got.collect())) == plain_audit([(r.text, r.lang, r.source) for r in docs.collect()])
    assert divergence.audit_sources(spark, save(no_documents(spark), tmp_path / "b")).count() == 0
