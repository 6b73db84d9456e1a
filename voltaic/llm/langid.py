"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become sequences of lower-cased letters with every run of other characters as one gap; all n-grams of one
to three of these fall in a fixed number of buckets.  Training counts buckets per language over the whole
labelled table and keeps one matrix of log-probabilities (languages x buckets), which is small whatever the
table's size and is broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.common import documents, fold, text_slices

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[l, b]``: log-probability of bucket ``b`` in language ``l``; ``prior``: log share of documents."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray


#: One bit for every code point: whether it is a letter.
_LETTER_BITS = np.packbits(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: bucket and text index of every n-gram with a letter in it."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\0".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])[: len(codes)]
    letter = np.unpackbits(_LETTER_BITS).astype(bool)[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first other character after a letter stands for the gap
    codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint32), owner[keep]
    mixed = np.zeros(len(codes), np.uint32)
    for n in ORDERS:
        end = len(codes) - n + 1
        if end <= 0:
            return
        mixed = (mixed[:end] * np.uint32(0x01000193)) ^ (codes[n - 1:] * np.uint32(0x9E3779B1))
        whole = owner[:end] == owner[n - 1:]
        if n == 1:
            whole = whole & (codes != 32)
        bucket = ((mixed ^ np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) * np.uint32(0xC2B2AE35)) >> np.uint32(18)
        yield bucket[whole], owner[:end][whole]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for rows in batches:
        for language, part in rows.groupby("label"):
            held = total.setdefault(language, np.zeros(BUCKETS, np.int64))
            docs[language] = docs.get(language, 0) + len(part)
            texts = part["text"].tolist()
            for i, j in text_slices(texts):
                for bucket, _ in ngram_buckets(texts[i:j]):
                    held += np.bincount(bucket, minlength=BUCKETS)
    for language, held in total.items():
        at = np.flatnonzero(held)
        yield pd.DataFrame({"label": language, "bucket": np.append(at, -1), "n": np.append(held[at], docs[language])})


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Count n-grams per label over all rows; rows with a null text or label teach nothing."""
    rows = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    counts = (rows.mapInPandas(_count, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most labels x (buckets + 1)
    languages = sorted(counts["label"].unique())
    n = np.zeros((len(languages), BUCKETS + 1))
    n[np.searchsorted(languages, counts["label"]), counts["bucket"]] = counts["n"]
    seen, per_doc = n[:, :-1] + 0.5, n[:, -1]
    log_prob = np.log(seen / seen.sum(1, keepdims=True)) if languages else np.zeros((0, BUCKETS))
    prior = np.log(per_doc / per_doc.sum()) if languages else np.zeros(0)
    return LanguageModel(languages, log_prob, prior)


def predict(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Likeliest language and its posterior probability; ``und`` and 0 for a text without any letter."""
    label, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return label, score
    for i, j in text_slices(texts):
        logs, found = np.zeros((len(model.languages), j - i)), np.zeros(j - i, bool)
        for bucket, owner in ngram_buckets(texts[i:j]):
            first = np.flatnonzero(np.diff(owner, prepend=-1))  # n-grams of a text stand together
            if len(first):
                found[owner[first]] = True
                logs[:, owner[first]] += [np.add.reduceat(row[bucket], first) for row in model.log_prob]
        logs += model.prior[:, None]
        share = np.exp(logs - logs.max(0))
        best = logs.argmax(0)
        score[i:j] = np.where(found, share.max(0) / share.sum(0), 0.0)
        for k in np.flatnonzero(found):
            label[i + k] = model.languages[best[k]]
    return label, score


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct column ``(lang_pred, score)`` of a text column."""
    shared = spark.sparkContext.broadcast((model.languages, model.log_prob, model.prior))

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            label, score = predict(texts.fillna("").tolist(), LanguageModel(*shared.value))
            yield pd.DataFrame({"lang_pred": label, "score": score})

    return F.pandas_udf(scored, "lang_pred string, score double")(text)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    Documents of one fold in four are never learned from; ``held_out`` marks them.  A null text, or one
    without a letter, is ``und`` with score 0.  A repeated row repeats in the result.
    """
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")

