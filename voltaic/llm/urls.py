"""Allow and block lists for web addresses: a blocked Bloom filter in front of an exact join.

A rule lists a host and a path in canonical form, such as ``example.com/en/``.  It fits its host and all subdomains
where the address's path starts with the rule's.  So an address has few possible rules: one for each domain above
its host and each listed path length.  The Bloom filter, whose size is fixed, discards almost all of these where
they are; the rest meet the list in a hash join, which removes what the filter let through by mistake.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16  # of 64 bits each: half a megabyte, however long the list
DEFAULT = "allow"  # verdict on an address without a rule

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: str | Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: str) -> Column:
    """Four bits of a block, from other bits of the hash than the block's number."""
    a, b, c, d = (F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}), {s}) & 63 as int))") for s in (20, 28, 36, 44))
    return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)


def bloom_filter(rules: DataFrame) -> DataFrame:
    """``block, bits`` of the listed keys; at most ``FILTER_BLOCKS`` rows."""
    return rules.groupBy(_block("key").alias("block")).agg(F.bit_or(_bits("key")).alias("bits"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host, path`` of ``places``: ``host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``; among rules of one length the longer host wins.  A rule listed with both
    verdicts blocks.  Addresses without a rule have no row.
    """
    listed = (rules.dropna().select(F.concat("host", "path").alias("key"), F.length("host").alias("of_host"), "verdict")
              .groupBy("key", "of_host").agg(F.max("verdict").alias("verdict")))
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).where("n is not null").distinct().collect()]
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
                      lambda p: p.isNotNull())
    possible = places.select("host", "path").distinct().withColumn("domain", F.explode(domains)).withColumn(
        "start", F.explode(starts)).select("host", "path", F.length("domain").alias("of_host"), F.concat("domain", "start").alias("key"))
    passed = possible.withColumn("block", _block("key")).join(F.broadcast(bloom_filter(listed)), "block").where(
        F.col("bits").bitwiseAND(_bits("key")) == _bits("key")).drop("block", "bits")
    exact = passed.join(listed.hint("shuffle_hash"), ["key", "of_host"])
    best = F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "of_host"))
    return exact.groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", F.col("best.key").alias("rule"), "best.verdict")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address: ``page_id, host, path, rule, verdict``.

    ``rule`` is null where none fits, which allows the page.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return pages.join(fitting_rules(pages, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT)).alias("verdict"))
