"""From a raw table of documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir)``.  Its result is written as Parquet and read back as the next
stage's documents, so a stage that fails is all that has to run again.  All stages but the last return the columns
of the documents they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import langid, mixing, packing, simhash, toxicity
from voltaic.llm.common import fold, quoted
from voltaic.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; drop documents in which none is found."""
    model = langid.train(docs.where(fold("doc_id", 4) != 2))
    found = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), langid.language_of(spark, F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang_pred") != langid.UNKNOWN).select(
        *[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    chain = toxicity.train(docs.where(fold("doc_id", 5) != 0), spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), toxicity.toxicity_of(spark, F.col("text"), chain).alias("p"))
    return scored.where(F.col("p.toxic") < 0.5).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, words=3, distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every tokenised piece in the training sequences."""
    return packing.packed(packing.pieces_of(docs))


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; their tables go under the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
