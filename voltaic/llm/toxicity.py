"""Toxicity by a classifier chain.

One logistic model per category, in a fixed order.  Each model sees which telling terms a text holds and the
probabilities of all earlier categories.  While training, those probabilities are out-of-fold predictions, so a
later model learns how far to trust them on texts that the earlier models never saw.

Terms are words and word beginnings, chosen by how much more often they occur in toxic training texts.  A term is
passed over if a beginning of it was chosen that is as rare in clean texts, so an inflected word takes one place.

The labels only say toxic or not.  Categories are learned from the toxic texts themselves: telling terms that occur
together form a group, and a toxic text belongs to the category of every group that it holds a term of.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.common import documents, fold, labelled, staged

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)  # lengths of the word beginnings that count as terms
TERMS = 256
TRAINING_ROWS = 20_000  # bound of the labelled sample that the chain is fitted on
FOLDS = 3
CATEGORIES = 3  # kinds of toxic text that are told apart


@dataclass(frozen=True)
class Chain:
    """``weights[k]``: intercept, one weight per term, then one per category before ``categories[k]``."""

    categories: list[str]
    terms: list[str]
    weights: list[np.ndarray]


def terms_of(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words.union(w[:n] + "*" for w in words for n in STEMS if len(w) >= n)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for L2-penalised logistic regression; the intercept comes first."""
    x = np.hstack([np.ones((len(x), 1), x.dtype), x])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))


def fit_chain(x: np.ndarray, y: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
    """One weight vector per column of ``y``; ``part`` is each row's fold for the out-of-fold predictions."""
    weights = []
    for target in y.T:
        weights.append(fit_logistic(x, target))
        unseen = np.zeros(len(x))
        for k in np.unique(part):
            other = part != k
            unseen[~other] = probability(x[~other], fit_logistic(x[other], target[other])) if other.any() else 0.5
        x = np.hstack([x, unseen[:, None]])
    return weights


def term_groups(x: np.ndarray, groups: int) -> np.ndarray:
    """Group of each term (column) of the toxic texts ``x``, by k-means over which terms occur together.

    The first centre is the most frequent term, each further one the term that is least like all centres so far.
    """
    together = x.T @ x
    together /= np.maximum(np.linalg.norm(together, axis=1, keepdims=True), 1e-12)
    centres = together[[np.argmax(x.sum(axis=0))]]
    while len(centres) < min(groups, len(together)):
        centres = np.vstack([centres, together[np.argmin((together @ centres.T).max(axis=1))]])
    group = np.argmax(together @ centres.T, axis=1)
    for _ in range(50):
        sums = np.stack([together[group == k].sum(axis=0) for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        before, group = group, np.argmax(together @ centres.T, axis=1)
        if (group == before).all():
            break
    return group


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for rows in batches:
        for text, mark in zip(rows["text"], rows["toxic"]):
            (toxic if mark else clean).update(terms_of(text))
    terms = list(toxic.keys() | clean.keys())
    for i in range(0, len(terms), 50_000):
        part = terms[i:i + 50_000]
        yield pd.DataFrame({"term": part, "in_toxic": [toxic[t] for t in part], "in_clean": [clean[t] for t in part]})


def telling_terms(rows: DataFrame, limit: int = TERMS) -> list[str]:
    """Terms in at least 3 toxic texts, by likelihood ratio against an equal share in both kinds of text."""
    size = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    share = size[0] / max(sum(size), 1)
    n = F.col("in_toxic") + F.col("in_clean")
    gain = F.col("in_toxic") * F.log(F.col("in_toxic") / (n * share)) + F.when(
        F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") / (n * (1 - share)))).otherwise(0.0)
    counts = (rows.mapInPandas(_tally, "term string, in_toxic long, in_clean long")
              .groupBy("term").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
              .where((F.col("in_toxic") >= 3) & (F.col("in_toxic") > n * share)))
    clean = F.col("in_clean") / n
    top = counts.orderBy(gain.desc(), F.length("term"), F.desc("term")).limit(16 * limit).select("term", clean).collect()
    chosen: dict[str, float] = {}
    for term, share_clean in top:
        word = term.rstrip("*")
        shorter = [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]
        if len(chosen) < limit and all(chosen.get(t, 2.0) > share_clean for t in shorter):
            chosen[term] = share_clean
    return sorted(chosen)


def matrix(texts: list[str], terms: list[str]) -> np.ndarray:
    """1 where a text (row) holds a term (column)."""
    at = {t: k for k, t in enumerate(terms)}
    x = np.zeros((len(texts), len(terms)))
    for i, text in enumerate(texts):
        x[i, [at[t] for t in terms_of(text) & at.keys()]] = 1
    return x


def train(docs: DataFrame, labels: DataFrame, categories: int = CATEGORIES, limit: int = TRAINING_ROWS) -> Chain:
    """Fit a chain on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``: learned categories, then ``toxic`` itself.

    At most ``limit`` labelled documents are used.  Where no term tells toxic ones apart, as in an empty table, the chain is
    empty and scores 0.  Repeated rows count once.
    """
    rows = staged(labelled(docs, labels, "toxic", limit).withColumnRenamed("label", "toxic"))
    terms = telling_terms(rows)
    names = [*(f"category_{k + 1}" for k in range(categories)), "toxic"]
    if not terms:
        return Chain(names, [], [])

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            held = [np.flatnonzero(r) for r in matrix(part["text"].tolist(), terms)]
            yield pd.DataFrame({"doc_id": part["doc_id"], "held": held, "toxic": part["toxic"]})

    seen = rows.mapInPandas(gathered, "doc_id long, held array<int>, toxic int").toPandas()  # at most limit rows
    seen = seen.sort_values("doc_id", ignore_index=True)
    x = np.zeros((len(seen), len(terms)))
    for i, held in enumerate(seen["held"]):
        x[i, np.asarray(held, int)] = 1
    toxic = seen["toxic"].to_numpy(float)
    group = term_groups(x[toxic == 1], categories)
    marks = [toxic * x[:, group == k].any(axis=1) for k in range(categories)]
    return Chain(names, terms, fit_chain(x, np.column_stack([*marks, toxic]), np.arange(len(x)) % FOLDS))


def chances(texts: list[str], chain: Chain) -> np.ndarray:
    """Probability of each category (column) for each text (row)."""
    if not chain.terms:
        return np.zeros((len(texts), len(chain.categories)))
    x = matrix(texts, chain.terms)
    for w in chain.weights:
        x = np.hstack([x, probability(x, w)[:, None]])
    return x[:, len(chain.terms):]


def toxicity_of(spark: SparkSession, text: Column, chain: Chain) -> Column:
    """Struct column with one probability per category of the chain; a null text counts as empty."""
    shared = spark.sparkContext.broadcast((chain.categories, chain.terms, chain.weights))

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = Chain(*shared.value)
            yield pd.DataFrame(chances(texts.fillna("").tolist(), known), columns=known.categories)

    return F.pandas_udf(scored, ", ".join(f"{c} double" for c in chain.categories))(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, toxic, score`` and one probability per category.

    ``toxic`` is true from a score of 0.5.  Labels of one fold in five are never learned from (``held_out``).
    Null and empty texts get the score of a text without telling terms.
    """
    docs = documents(spark, data_dir)
    chain = train(docs.where(fold("doc_id", 5) != 0), spark.read.parquet(f"{data_dir}/labels.parquet"))
    p = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                    toxicity_of(spark, F.col("text"), chain).alias("p"))
    return p.select("doc_id", "held_out", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("score"),
                    *[F.col(f"p.{c}").alias(c) for c in chain.categories[:-1]])
