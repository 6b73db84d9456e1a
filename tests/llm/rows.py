"""Small tables for the tests of this folder; all texts and vectors are made up for them."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


def words(seed: int, n: int, pool: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def odd_documents(spark):
    """Nulls, empty and wordless texts, repeated rows and ids, a long text, and columns that clash with results."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (5, words(5, 30)), (5, words(6, 30)),
            (None, words(7, 12)), (8, words(8, 30_000)), (9, "?!… 123"), (10, words(5, 30)), (11, words(5, 30))]
    return spark.createDataFrame([(i, t, "en" if i else None, [None, "a", "b"][k % 3], len(t or ""), "x", "y")
                                  for k, (i, t) in enumerate(rows)], DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)


def save(df, folder, name: str = "documents") -> str:
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
