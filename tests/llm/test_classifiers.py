"""Language, quality and toxicity models: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import no_documents, odd_documents, save

from voltaic.llm import langid, quality, toxicity
from voltaic.llm.common import fold

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["ße", "lü", "ngo", "ti"]}  # two invented languages


def speech(lang: str, seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and junk texts in two languages; every seventh holds an insult (made up for the test)."""
    docs, labels = [], []
    for i in range(400):
        lang = ("xa", "xb")[i % 2]
        text = speech(lang, i)
        if i % 5 == 0:
            text = " ".join(f"{w}$$$" for w in text.split())
        if i % 7 == 0:
            text += " you stupid clown"
        docs.append((i, text, lang, "s", len(text)))
        labels.append((i, int(i % 5 != 0), int(i % 7 == 0)))
    folder = tmp_path_factory.mktemp("corpus")
    save(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"), folder)
    return save(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), folder, "labels")


def test_held_out_languages(spark, corpus):
    got = langid.detect_languages(spark, corpus).toPandas()
    assert got.held_out.any() and (got.lang_pred == ["xa" if i % 2 == 0 else "xb" for i in got.doc_id]).all()
    assert got.score.between(0.9, 1).all()


def test_held_out_quality(spark, corpus):
    got = quality.score_quality(spark, corpus).toPandas()
    assert got.held_out.any() and (got.predicted == [int(i % 5 != 0) for i in got.doc_id]).all()


def test_held_out_toxicity(spark, corpus):
    got = toxicity.score_toxicity(spark, corpus).toPandas()
    assert got.held_out.any() and (got.toxic == [i % 7 == 0 for i in got.doc_id]).all()
    assert (got[["category_1", "category_2", "category_3"]].max(axis=1) > 0.5).equals(got.toxic)


def test_terms_that_occur_together_form_a_category():
    rng = np.random.default_rng(0)
    kind = rng.integers(0, 3, 300)  # made-up texts: each kind has four terms of its own, of which a text holds some
    x = np.zeros((300, 12))
    for i, k in enumerate(kind):
        x[i, 4 * k + rng.choice(4, 2, replace=False)] = 1
    group = toxicity.term_groups(x, 3)
    assert [len(set(group[i:i + 4])) for i in (0, 4, 8)] == [1, 1, 1] and len(set(group)) == 3


def test_a_later_model_uses_the_earlier_probability():
    rng = np.random.default_rng(1)
    x = (rng.random((900, 6)) < 0.3).astype(float)
    first = (x[:, :5].sum(axis=1) >= 2).astype(float)
    second = np.where(rng.random(900) < 0.95, first, 1 - first)  # the same kind of text, with a few labels turned over
    weights = toxicity.fit_chain(x, np.column_stack([first, second]), np.arange(900) % 3)
    assert len(weights[1]) == len(weights[0]) + 1 and weights[1][-1] > 1
    chain = toxicity.Chain(["a", "toxic"], list("uvwxyz"), weights)
    without = toxicity.Chain(["a", "toxic"], list("uvwxyz"), [weights[0], np.append(weights[1][:-1], 0.0)])
    assert toxicity.chances(["u v"], chain)[0, 1] > toxicity.chances(["u v"], without)[0, 1] + 0.1


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_odd_and_missing_rows(spark, tmp_path, make):
    folder = save(make(spark), tmp_path)
    save(spark.createDataFrame([(5, 1, 0), (None, 0, 1), (99, None, None)], "doc_id long, quality int, toxic int"), folder, "labels")
    n = make(spark).count()
    found = langid.detect_languages(spark, folder).collect()
    assert len(found) == n
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id in (1, 2, 3, 9))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(spark, folder).collect())
    assert all(not r.toxic for r in toxicity.score_toxicity(spark, folder).collect())


def test_folds_follow_the_checksum(spark):
    import zlib

    rows = spark.range(50).select("id", fold("id", 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
