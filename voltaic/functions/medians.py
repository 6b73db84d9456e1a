"""Exact medians in bounded memory.

Spark's ``median`` keeps a counter for every distinct value in one task, which a continuous column of a large table
overflows.  Here each round brackets the middle with approximate quantiles, whose error in rank is bounded, and counts
what lies below the bracket.  The bracket shrinks several thousand times a round, and once it holds few rows, or equal
ones only, the middle is read from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # approximate quantiles are off by at most one in so many rows


def exact_medians(df: DataFrame, columns: list[str], at_once: int = 100_000) -> dict[str, float | None]:
    """Median of each column of doubles, nulls left out; null for a column without values.  Reads ``df`` once a step.

    Values count as in Spark's order, so NaN is the largest.  ``at_once`` bounds the rows that one task sorts.
    """
    if not columns:
        return {}
    v = {c: F.col(c).cast("double") for c in columns}
    size = dict(zip(columns, df.agg(*[F.count(v[c]) for c in columns]).first()))
    below = dict.fromkeys(columns, 0)  # values under the bracket
    inside = {c: v[c].isNotNull() for c in columns}
    found: dict[str, float | None] = {c: None for c in columns if not size[c]}
    middle = {c: ((size[c] - 1) // 2, size[c] // 2) for c in columns}
    while wide := [c for c in columns if c not in found and size[c] > at_once]:
        around = {c: [max(0.0, (middle[c][0] - below[c]) / size[c] - 2 / ACCURACY),
                      min(1.0, (middle[c][1] - below[c] + 1) / size[c] + 2 / ACCURACY)] for c in wide}
        edges = dict(zip(wide, df.agg(*[F.percentile_approx(F.when(inside[c], v[c]), around[c], ACCURACY) for c in wide]).first()))
        inside |= {c: v[c].between(*map(F.lit, edges[c])) for c in wide}
        counts = df.agg(*[F.count_if(e) for c in wide for e in (v[c] < F.lit(edges[c][0]), inside[c])]).first()
        for c, under, held in zip(wide, counts[::2], counts[1::2]):
            below[c], size[c] = under, held
            if edges[c][0] == edges[c][1]:
                found[c] = edges[c][0]
    for c in columns:
        if c not in found:
            low, high = (r - below[c] for r in middle[c])
            values = df.where(inside[c]).select(v[c].alias("v")).agg(F.array_sort(F.collect_list("v")).alias("v"))  # at most at_once
            row = values.select(F.col("v")[low], F.col("v")[high]).first()
            found[c] = (row[0] + row[1]) / 2
    return found
