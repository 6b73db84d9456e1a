"""Global row numbers, ranks and n-tiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  Here
the rows are range-sorted across many tasks instead; each task numbers its
rows locally (``monotonically_increasing_id`` encodes the partition in its
upper bits and the position in the lower 33), the per-partition counts (one
row per partition) give each partition its offset, and a rank is the first row
number of its tie group.  The sorted, numbered rows are checkpointed to the
session's reliable checkpoint folder, so the two branches that read them agree
even after an executor loss re-runs part of the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import reliable_checkpoint

_MASK = (1 << 33) - 1


def ntile_of(rn: Column, total: Column, buckets: int) -> Column:
    """SQL ``ntile(buckets)`` from a 1-based row number and the row count.

    The first ``total % buckets`` buckets hold one row more than the rest.
    """
    q = F.floor(total / F.lit(buckets)).cast("bigint")
    rem = (total - q * F.lit(buckets)).cast("bigint")
    big = rem * (q + 1)
    in_big = rn <= big
    return F.when(in_big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rn - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def number_globally(df: DataFrame, order: list[Column], rn_col: str = "_rn") -> DataFrame:
    """Attach a 1-based global row number following ``order`` (a total order)."""
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = reliable_checkpoint(sorted_df)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one row per partition: bounded by the partition count, safe to broadcast
    numbered = sorted_df.withColumn("_pid", pid).join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return numbered.withColumn(rn_col, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_MASK)) + 1).drop(
        "_mid", "_pid", "_off"
    )


def rank_from_numbers(df: DataFrame, tie_cols: list[str], rn_col: str, rank_col: str) -> DataFrame:
    """``rank()``: the first row number among rows equal on ``tie_cols`` (NULLs equal)."""
    renamed = [f"_tie{i}" for i in range(len(tie_cols))]
    firsts = df.groupBy(*[F.col(c).alias(r) for c, r in zip(tie_cols, renamed)]).agg(
        F.min(rn_col).cast("int").alias(rank_col)
    )
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(tie_cols, renamed)]
    return df.join(firsts, cond, "inner").drop(*renamed)
