"""From raw documents to packed training sequences.

Each stage gets what the one before kept, writes its result to the shared
folder and is read back from there, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.common import save
from pitwall.llm.exact_dedup import drop_copies
from pitwall.llm.language_id import drop_unidentified
from pitwall.llm.mixing import mix_sources, source_rates
from pitwall.llm.near_dedup import drop_near_copies
from pitwall.llm.packing import pack_documents


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told."""
    return drop_unidentified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of each source until it has its target weight, in random order."""
    return mix_sources(docs, source_rates(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify language", identify_language),
    ("remove copies", remove_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the places of their pieces in the sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
