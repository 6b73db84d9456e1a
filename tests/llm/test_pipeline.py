"""The corpus pipeline runs on odd rows and keeps its columns."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from rows import no_documents, odd_documents, save


def test_stages_hand_on_documents(spark, tmp_path):
    folder = save(odd_documents(spark).withColumn("a.b", F.lit(1)), tmp_path)
    save(spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int"), folder, "labels")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)


def test_no_documents_give_no_sequences(spark, tmp_path):
    folder = save(no_documents(spark), tmp_path)
    save(spark.createDataFrame([], "doc_id long, quality int, toxic int"), folder, "labels")
    assert corpus_pipeline.run(spark, folder).count() == 0
