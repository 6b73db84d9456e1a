"""Long lists served page by page.

The list is sorted and numbered once, when it is published, and stored in blocks of consecutive positions.  A page then
reads only the block or two that hold it, so a late page costs as much as the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltaic.functions.ranking import number_globally
from voltaic.sources import writers

BLOCK = 100_000


def publish_list(rows: DataFrame, key: str, target: str, block: int = BLOCK) -> None:
    """Store ``rows`` in ascending order of the unique ``key``, with their ``position`` from 1."""
    numbered = number_globally(rows, [F.asc(key)], "position")
    blocks = numbered.withColumn("_block", F.floor((F.col("position") - 1) / block).cast("int")).repartition("_block").sortWithinPartitions("position")
    writers.publish_versioned({"rows": blocks}, target, "list", {"rows": ["_block"]},
                              meta={"block": block, "schema": blocks.schema.jsonValue()})


def read_page(spark: SparkSession, target: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """Rows ``(page - 1) * page_size + 1`` to ``page * page_size`` of the published list; none beyond its end."""
    if page < 1 or not 1 <= page_size <= 200:
        raise ValueError("page must be at least 1 and page_size within 1..200")
    held = writers.current_version(spark, target)
    if held is None:
        raise FileNotFoundError(f"no list published under {target}")
    block = held["block"]
    first, last = (page - 1) * page_size + 1, page * page_size
    rows = writers.read_current(spark, target, "rows", StructType.fromJson(held["schema"]))
    found = rows.filter(F.col("_block").between((first - 1) // block, (last - 1) // block) & F.col("position").between(first, last))
    return found.select("position", *[c for c in rows.columns if c not in ("position", "_block")]).orderBy("position")
