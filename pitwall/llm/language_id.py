"""Language identification by compression.

For each language a dictionary of its most frequent words primes a zstandard
compressor.  A text belongs to the language whose compressor makes it
smallest; it is rejected when two languages come too close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.mixing import uniform
from pitwall.llm.tokens import by_bytes
from pitwall.llm.words import split_words

#: The dictionaries are learned from about so many labelled documents of each language.
SAMPLE_DOCS = 600
#: Words of the dictionaries that decide, and of smaller ones that are added while the decision is too narrow.
DICTIONARY_WORDS = (6000, 2000, 700, 250, 80, 25)
LEVEL = 6
#: Texts are compressed in blocks of this size, so that the dictionary matters to all of a long text.
BLOCK_BYTES = 2000
#: Shorter texts are filled up with spaces: zstandard stores what it can't shrink enough as it is, whatever the dictionary.
LEAST_BYTES = 400
#: Smaller dictionaries are added while the best language saves less than this share against the second.
TIE_MARGIN = 0.0005
#: Texts are rejected when it saves less than this.  Of 1,960 labelled texts that weren't learned from, 1 is below;
#: of 189 texts in a language without a dictionary, 182 are.
LEAST_MARGIN = 0.03
UNKNOWN = "und"


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts in lower case with one space for each run of other characters; null becomes empty."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"[^\pL]+", " ")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        words, counts = split_words(letters_only(batch["text"]), " ")
        table = pa.table({"lang": batch["lang"].take(pa.array(np.repeat(np.arange(len(counts)), counts))), "word": words})
        yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "n"]).to_batches()


def learn_dictionaries(docs: DataFrame) -> dict[str, tuple[str, ...]]:
    """Dictionaries by language, from the whole texts of a sample of the rows whose ``lang`` isn't null."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_DOCS / n)))
    sample = labelled.where(uniform("doc_id") < share[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= max(DICTIONARY_WORDS)).orderBy("lang", "rank").collect()
    words: dict[str, list[str]] = {lang: [] for lang in sorted(sizes)}
    for row in frequent:
        words[row["lang"]].append(row["word"])
    # Frequent words come last, where references to them are shortest.
    return {lang: tuple(" ".join(x[:n][::-1]) + " " for n in DICTIONARY_WORDS) for lang, x in words.items()}


def classifier(dictionaries: dict[str, tuple[str, ...]]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the index of their language (-1: no letters) and the margin of the decision."""
    def compressor(words: str) -> zstd.ZstdCompressor:
        content = zstd.ZstdCompressionDict(words.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        return zstd.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)

    stages = [[compressor(x[i]) for x in dictionaries.values()] for i in range(len(DICTIONARY_WORDS))]

    def decide(text: bytes) -> tuple[int, float]:
        text = text.ljust(LEAST_BYTES)
        best, margin, sizes = -1, 0.0, [0] * len(dictionaries)
        for compressors in stages:
            sizes = [size + sum(len(c.compress(text[i:i + BLOCK_BYTES])) for i in range(0, len(text), BLOCK_BYTES))
                     for size, c in zip(sizes, compressors, strict=True)]
            order = sorted(range(len(sizes)), key=sizes.__getitem__)
            best = order[0]
            margin = 1 - sizes[best] / sizes[order[1]] if len(order) > 1 else 1.0
            if margin >= TIE_MARGIN:
                break
        return best, margin

    def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [decide(x) if x.strip() and stages[0] else (-1, 0.0)
                 for x in letters_only(texts).cast(pa.large_binary()).to_pylist()]
        return np.array([x[0] for x in found], np.int64), np.array([x[1] for x in found], np.float64)

    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, tuple[str, ...]]) -> DataFrame:
    """The language of each whole ``text``: doc_id, lang_pred, score and is_rejected.

    The score is the share that the best language saves against the second.
    A text that is null or has no letter is ``und`` with score 0; it is
    rejected, as are texts with a score under ``LEAST_MARGIN``.  Other columns
    are ignored.
    """
    names = pa.array([*dictionaries, UNKNOWN], pa.string())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = classifier(dictionaries)
        for batch in by_bytes(batches, "text"):
            best, margin = classify(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(best % len(names))), pa.array(margin),
                 pa.array(margin < LEAST_MARGIN)], ["doc_id", "lang_pred", "score", "is_rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, is_rejected boolean")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    The dictionaries are learned from the documents themselves; if none has a
    language, all documents stay.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = classifier(dictionaries)
        for batch in by_bytes(batches, "text"):
            yield batch.filter(pa.array(classify(batch["text"])[1] >= LEAST_MARGIN))

    return docs.mapInArrow(keep, docs.schema)



def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_languages(docs, learn_dictionaries(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_rejected")
