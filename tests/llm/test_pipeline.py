"""The whole pipeline on a small table, and its stages on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_run(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    sums = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("m"))
    assert sums.where("n <> m OR n > 4096").count() == 0 and packed.count() > 100


def test_stages_keep_columns(spark):
    # Invented rows; the last one is empty.
    rows = [(i, f"the words of text {i % 7} and of others " * 4, "en", f"s{i % 2}" if i % 5 else None) for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, None, None, None)], "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("copy", F.lit(1)).withColumn("group_id", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "copy", "group_id"]
