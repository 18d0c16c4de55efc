"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.tokens import by_bytes, piece_encoder, read_tokenizer

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of each ``text`` without added special tokens.

    Only lengths leave the tasks.  Texts are batched by bytes and cut at
    places that no token crosses, so a very long text costs no more than many
    short ones.  Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8),
    n_tokens and over_limit (more than ``limit`` tokens).  A null text counts
    as empty; other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in by_bytes(batches, "text"):
            n_tokens = pa.array(encoder.count(batch["text"]), pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, by the word-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
