"""The mix meets its targets and takes no word too often."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import no_documents, odd_documents, save, words

from voltaic.llm import mixing


def shares(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out again and again until no source is over its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if target[s] > 2 * sizes[s] + 1e-9} - full
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5000, "c": 900, None: 70}, {"a": 10}, {"a": 0, "b": 4}, {"é": 7, "z": 8, "A": 9}])
def test_targets(spark, sizes):
    got = mixing.targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == shares(sizes)


def test_permutation_hits_every_index(spark):
    for size in (1, 2, 7, 1000):
        image = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("k")).alias("i"))
        assert sorted(r.i for r in image.collect()) == list(range(size))


def test_shards_are_full_and_totals_exact(spark):
    sizes = {"a": 40_000, "b": 9_000, "c": 10, None: 700}
    sources = mixing.targets(spark.createDataFrame([*sizes.items()], "source string, source_size long"))
    got = mixing.shard_counts(sources, shard=100).toPandas()
    per_shard = got.groupby("shard").n.sum().sort_index()
    assert (per_shard[:-1] == 100).all() and per_shard.iloc[-1] <= 100
    target = {r.source: r.target for r in sources.collect()}
    for source, own in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert own.n.sum() * own.block.iloc[0] == pytest.approx(target[source], rel=0.02)
        assert own.sort_values("shard").ahead.tolist() == [0, *own.sort_values("shard").n.cumsum()][:-1]
    shares = got[got.source == "a"].n / 100  # each shard holds about the source's share, none exactly planned
    assert shares.std() > 0 and shares[:-1].between(0.3, 1).all()


def test_a_source_below_one_block_meets_its_target(spark, tmp_path):
    docs = [(1, words(1, 10), "b"), (2, words(2, 4000), "a"), (3, words(3, 900), "c")]
    got = mixing.mix_sources(spark, save(spark.createDataFrame(docs, "doc_id long, text string, source string"), tmp_path)).collect()
    assert all(r.taken == pytest.approx(r.target, rel=0.02, abs=1) for r in got)


def test_sources_come_near_their_targets(spark, tmp_path):
    docs = [(i, words(i, 20 + i % 90), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(900)]
    folder = save(spark.createDataFrame(docs, "doc_id long, text string, source string"), tmp_path)
    got = mixing.mix_sources(spark, folder).toPandas()
    assert len(got) == 900 and (got.taken <= 2 * got["size"]).all()
    for (size, target), own in got.groupby(["source_size", "target"]):
        assert own["size"].sum() == size and own.taken.sum() == pytest.approx(target, rel=0.02)
    again = mixing.mix_sources(spark, folder).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))


def test_mixed_documents_hold_the_words_taken(spark, tmp_path):
    docs = odd_documents(spark)
    out = mixing.mixed_documents(docs, block=16)
    assert out.columns == docs.columns
    pool = {w for r in docs.collect() for w in (r.text or "").split()}
    rows = out.collect()
    assert rows and all(set(r.text.split()) <= pool and r.n_chars == len(r.text) for r in rows)
    folder = save(docs, tmp_path)
    taken = mixing.mix_sources(spark, folder).agg(F.sum("size")).first()[0]
    assert sum(len(r.text.split()) for r in rows) == pytest.approx(1.5 * taken, rel=0.02)
    assert mixing.mixed_documents(no_documents(spark)).count() == 0


def test_passages_stand_as_in_the_text(spark):
    gaps = ["\n\n", " ", "  ", " ", "\t"]
    texts = {i: "\n " + "".join(f"d{i}w{k}{gaps[k % 5]}" for k in range(300)) for i in range(12)}
    docs = spark.createDataFrame([(i, t, "abc"[i % 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(docs, block=16).collect()
    assert all(r.text in texts[r.doc_id] for r in rows)
    once = [(r.doc_id, r.text) for r in rows if r.source == "b"]  # gives 1000 of its 1200 words
    taken = [w for _, t in once for w in t.split()]
    assert len(taken) == len(set(taken)) == pytest.approx(1000, abs=16) and len(once) > 4
    assert not any(i == j and s + t in texts[i] for i, s in once for j, t in once)
