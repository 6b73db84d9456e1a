"""Text quality: histogram gradient-boosted trees over document statistics.

Every text is reduced to a fixed set of statistics of its characters, words and lines.  Trees are fitted on
quantile-binned statistics of a bounded labelled sample and flattened into arrays, so that scoring walks all
trees for a whole batch with a few array operations.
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

from voltaic.llm.common import documents, fold, labelled

TRAINING_ROWS = 20_000  # bound of the labelled sample that the trees are fitted on
BINS, DEPTH, TREES, RATE = 64, 4, 120, 0.1
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")
NAMES = ("chars", "words", "word_length", "distinct_words", "top_word", "repeated_next", "repeated_pairs",
         "upper", "digits", "symbols", "symbol_words", "upper_words", "bare_symbols", "lines", "repeated_lines",
         "line_length", "worst_line_symbols", "worst_line_repeats", "worst_line_upper", "junk_lines", "commas")


def statistics(text: str) -> list[float]:
    """The statistics named in ``NAMES``; all shares are 0 for a text without words."""
    words = text.split()
    n, chars = len(words), len(text)
    if not n:
        return [float(np.log1p(chars))] + [0.0] * (len(NAMES) - 1)
    lower = [w.lower() for w in words]
    counts = Counter(lower)
    pairs = Counter(zip(lower, lower[1:]))
    symbol_words = sum(SYMBOLS.search(w) is not None for w in words)
    upper_words = sum(w.isupper() for w in words)
    lines = [x for x in text.split("\n") if x.strip()]
    marks, repeats, capitals, junk = 0.0, 0.0, 0.0, 0
    for x in lines:
        own = x.split()
        m = len(SYMBOLS.findall(x)) / len(own)
        r = 1 - len(set(own)) / len(own) if len(own) > 9 else 0.0
        c = sum(w.isupper() for w in own) / len(own) if len(own) > 4 else 0.0
        marks, repeats, capitals = max(marks, m), max(repeats, r), max(capitals, c)
        junk += len(x) * (m > 0.3 or r > 0.8 or c > 0.5)
    return [
        float(np.log1p(chars)), float(np.log1p(n)), chars / n, len(counts) / n, max(counts.values()) / n,
        sum(a == b for a, b in zip(lower, lower[1:])) / n, 1 - len(pairs) / max(n - 1, 1) if n > 1 else 0.0,
        sum(map(str.isupper, text)) / chars, sum(map(str.isdigit, text)) / chars, len(SYMBOLS.findall(text)) / chars,
        symbol_words / n, upper_words / n, sum(SYMBOLS.match(w) is not None and len(w) < 4 for w in words) / n,
        float(np.log1p(len(lines))), 1 - len(set(lines)) / len(lines), chars / len(lines), marks, repeats, capitals,
        junk / chars, text.count(",") / n,
    ]


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth: ``feature[t, i]`` and ``above[t, i]`` of inner node ``i``, ``leaf[t, j]``.

    From node ``i`` a row goes to ``2 i + 1``, or to ``2 i + 2`` where its feature is over ``above``.
    """

    base: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        at = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = 2 * at + 1 + (x[rows, self.feature[trees, at]] > self.above[trees, at])
        total = self.base + self.leaf[trees, at - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, ridge: float = 5.0) -> Forest:
    """Boost depth-limited trees on the logistic loss; each split comes from one histogram of all open nodes."""
    n, width = x.shape
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)  # (BINS - 1, width)
    binned = np.stack([np.searchsorted(cuts[:, k], x[:, k], "left") for k in range(width)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    feature, above = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf, total = np.zeros((TREES, inner + 1)), np.full(n, base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            slot = (((at - first)[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            sums = [np.bincount(slot, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for v in (slope, curve)]
            g, h = (s[:, :, :-1] for s in sums)
            g_all, h_all = (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            best = gain.reshape(nodes, -1).argmax(1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[t, first:first + nodes] = f
            above[t, first:first + nodes] = np.where(split, cuts[b, f], np.inf)
            at = 2 * at + 1 + (x[np.arange(n), feature[t, at]] > above[t, at])
        end = at - inner
        leaf[t] = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, curve, inner + 1) + ridge)
        total += leaf[t, end]
    return Forest(base, feature, above, leaf)


def _described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([statistics(t) for t in texts.fillna("")], dtype=object)


def statistics_of(text: Column) -> Column:
    """Array column of a text's statistics; a null text counts as empty."""
    return F.pandas_udf(_described, "array<double>")(text)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Forest:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``, at most ``limit`` labelled documents.

    Without any every text scores 0.5.
    """
    sample = labelled(docs, labels, "quality", limit)
    seen = sample.select("doc_id", statistics_of(F.col("text")).alias("x"), "label").toPandas()  # at most limit rows
    if seen.empty:
        inner = 2**DEPTH - 1
        return Forest(0.0, np.zeros((1, inner), np.int64), np.full((1, inner), np.inf), np.zeros((1, inner + 1)))
    seen = seen.sort_values("doc_id", ignore_index=True)
    return fit_forest(np.array(seen["x"].tolist()), seen["label"].to_numpy(float))


def quality_of(spark: SparkSession, text: Column, forest: Forest) -> Column:
    """Score from 0 to 1 of a text column: how likely the text is good."""
    shared = spark.sparkContext.broadcast((forest.base, forest.feature, forest.above, forest.leaf))

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts.fillna("")]).reshape(-1, len(NAMES))
            yield pd.Series(Forest(*shared.value).score(x))

    return F.pandas_udf(scored, "double")(text)


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted`` (1 from the threshold on).

    Labels of one fold in five are never learned from (``held_out``).  Null and empty texts are scored by their
    statistics like any other.
    """
    docs = documents(spark, data_dir)
    forest = train(docs.where(fold("doc_id", 5) != 0), spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = quality_of(spark, F.col("text"), forest)
    return docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
