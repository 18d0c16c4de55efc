"""Exact duplicates by an extendible-hash index of all texts on shared files.

A text's 64-bit fingerprint leads to its bucket: the first bits of the
fingerprint name an entry of the directory, which says how many of them the
bucket goes by.  The directory doubles while a bucket holds too many texts;
buckets that fit stay at their shorter prefix.  A bucket, which is a range of
fingerprints, goes to one task, which chains the texts of each fingerprint,
compares their bytes and writes its part of the index.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import save

#: Most texts in one bucket of the index, and most copies of a text that one task takes.
BUCKET_TEXTS = 4_000
#: Buckets grow with the corpus rather than that the directory outgrows about this many entries, since tasks hold it whole.
DIRECTORY_ENTRIES = 1 << 18


def fold_case(text: Column) -> Column:
    """A-Z in lower case and nothing else; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _bucket(fingerprint: Column, depth: int | Column) -> Column:
    """The first ``depth`` bits of a fingerprint."""
    high = F.shiftrightunsigned(fingerprint, 1)  # 63 bits, so that a shift by 63 gives bucket 0
    return F.call_function("shiftright", high, (F.lit(63) - depth).cast("int"))


def directory(texts: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> tuple[int, DataFrame]:
    """The global depth, and for each of its entries the local depth of the bucket it points to."""
    depth = max(0, math.ceil(math.log2(max(1, texts.count() / bucket_texts))))
    while True:
        entries = texts.groupBy(_bucket(F.col("fingerprint"), depth).alias("entry")).agg(F.count("*").alias("texts"))
        fullest = entries.agg(F.max("texts")).first()[0] or 0
        if fullest <= bucket_texts or depth == 63:
            break
        depth += 1
    fits = [F.when(F.sum("texts").over(Window.partitionBy(F.shiftright("entry", depth - level))) <= bucket_texts, level)
            for level in range(depth)]
    return depth, entries.select("entry", F.coalesce(*fits, F.lit(depth)).alias("local_depth"))


def build_index(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> tuple[DataFrame, DataFrame]:
    """Write the index of the texts of ``docs``, and where each document is found in it.

    The index has one row per different text: local_depth, bucket, part,
    fingerprint, text_sha256, keep_id and group_size.  A text with more copies
    than a bucket holds texts has several parts, so that several tasks share
    it, each with a row that says the same.  The other table has doc_id and the
    index's first five columns.
    """
    rows = docs.select("doc_id", fold_case(F.col("text")).alias("key")).withColumn("fingerprint", F.xxhash64("key"))
    digests = save(rows.select("doc_id", "fingerprint", F.sha2("key", 256).alias("text_sha256")), "text_digests")
    counts = save(digests.groupBy("fingerprint").agg(F.count("*").alias("copies")), "fingerprints")
    total = counts.agg(F.sum("copies")).first()[0] or 0
    bucket_texts = max(bucket_texts, 2 * total // DIRECTORY_ENTRIES)
    depth, entries = directory(counts, bucket_texts)
    entries = save(entries, "directory")
    if 2 ** depth <= 4 * DIRECTORY_ENTRIES:
        entries = F.broadcast(entries)

    # At most total / bucket_texts texts are that frequent.
    frequent = F.broadcast(counts.where(F.col("copies") > bucket_texts).select(
        "fingerprint", F.ceil(F.col("copies") / bucket_texts).cast("int").alias("parts")))

    def place(texts: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
        return (texts.withColumn("entry", _bucket(F.col("fingerprint"), depth)).join(entries, "entry").drop("entry")
                .withColumn("bucket", _bucket(F.col("fingerprint"), F.col("local_depth")))
                .join(frequent, "fingerprint", "left").withColumn("part", part).drop("parts"))

    chains = (place(rows).repartition("local_depth", "bucket", "part")
              .groupBy("local_depth", "bucket", "part", "fingerprint", "key")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    parts = save(chains.withColumn("text_sha256", F.sha2("key", 256)).drop("key"), "text_index")
    # One row per part of a text.
    text = Window.partitionBy("local_depth", "bucket", "fingerprint", "text_sha256")
    index = parts.withColumns({"keep_id": F.max("keep_id").over(text), "group_size": F.sum("group_size").over(text)})
    return index, place(digests)


def find_copies(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Look every document up in the index of all texts.

    Texts are equal when they are identical after lower-casing A-Z only; null
    counts as empty.  Of equal texts the row with the largest doc_id stays.
    Returns per row: doc_id, keep_id, group_size, kept and text_sha256 (of the
    folded text).  Rows that repeat both doc_id and text share their outcome, a
    null doc_id stays only if all its copies have none; other columns are
    ignored.
    """
    index, rows = build_index(docs, bucket_texts)
    return rows.join(index, ["local_depth", "bucket", "part", "fingerprint", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Each different text stays once, also where a doc_id is null or stands for
    several texts.  Of rows that repeat both doc_id and text any one stays.
    """
    found = save(find_copies(docs), "copies")
    dropped = found.where("NOT kept").select("doc_id", "text_sha256").distinct()
    same_text = F.sha2(fold_case(docs["text"]), 256) == dropped["text_sha256"]
    kept = docs.join(dropped.hint("merge"), docs["doc_id"].eqNullSafe(dropped["doc_id"]) & same_text, "left_anti")
    if found.where("kept").groupBy("text_sha256").count().where("count > 1").head(1):
        kept = (kept.select("doc_id", fold_case(F.col("text")).alias("key"), F.struct(*docs.columns).alias("row"))
                .dropDuplicates(["doc_id", "key"]).select("row.*"))
    return kept


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of them stay."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
