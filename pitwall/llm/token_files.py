"""Token ids of whole documents in compressed files, written in order and read back in parallel.

A table of token files has one row per segment: some megabytes of text whose
documents follow one another by doc_id.  Each segment has a frequency table
that its blocks share (see ``rans``).  Segments of a shard follow one another,
and shards are ranges of doc_id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import join_small
from pitwall.llm.rans import BLOCK_TOKENS, Block, Decoder, Table, encode_block
from pitwall.llm.tokens import by_bytes, piece_encoder, read_tokenizer
from pitwall.sources.sinks import read_table, write_table

SEGMENTS = pa.schema([
    ("shard", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("table_ids", pa.binary()), ("table_frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([
        ("n_tokens", pa.int64()), ("words", pa.binary()), ("states", pa.binary()),
        ("places", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64()))])))])
_SEGMENTS_DDL = ("shard int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                 "table_ids binary, table_frequencies binary, blocks array<struct<n_tokens: long, "
                 "words: binary, states: binary, places: array<long>, checksums: array<long>>>")


def with_end_ids(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each of the documents whose ids lie end to end."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


def pack_segment(ids: np.ndarray) -> dict:
    """The columns of a segment that hold its ids."""
    table = Table.fit(ids)
    blocks = [encode_block(ids[i:i + BLOCK_TOKENS], table) for i in range(0, len(ids), BLOCK_TOKENS)]
    return {"n_tokens": len(ids), "table_ids": table.ids.tobytes(), "table_frequencies": table.frequencies.tobytes(),
            "blocks": [{"n_tokens": x.n_tokens, "words": x.words.tobytes(), "states": x.states.tobytes(),
                        "places": x.places.tolist(), "checksums": x.checksums.tolist()} for x in blocks]}


def unpack_segment(segment: dict) -> np.ndarray:
    """The ids of a segment."""
    decoder = Decoder(Table(np.frombuffer(segment["table_ids"], np.uint32),
                            np.frombuffer(segment["table_frequencies"], np.uint32)))
    return np.concatenate([np.zeros(0, np.uint32), *(
        decoder.decode(Block(x["n_tokens"], np.frombuffer(x["words"], np.uint32),
                             np.frombuffer(x["states"], np.uint64).reshape(len(x["places"]), -1),
                             np.array(x["places"]), np.array(x["checksums"])))
        for x in segment["blocks"])])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> str:
    """Encode each ``text`` and write the ids in ascending doc_id order; returns the folder.

    A null text counts as empty, a null doc_id comes first, and rows that
    repeat a doc_id are all written.  Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = piece_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in by_bytes(batches, "text"):
            ids, lengths = with_end_ids(*encoder.encode(batch["text"]), end_id)
            yield pa.RecordBatch.from_pylist([pack_segment(ids) | {
                "shard": shard, "tokens_before": before, "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": lengths.tolist()}], SEGMENTS)
            before += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(encode, _SEGMENTS_DDL), "token_files")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, and ids if asked for.

    ids_crc32 is the unsigned checksum of the ids as little-endian 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids, lengths = unpack_segment(segment).astype("<u4", copy=False), np.array(segment["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = {"shard": pa.array([segment["shard"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "start": pa.array(segment["tokens_before"] + ends - lengths),
                        "n_tokens": pa.array(lengths),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)],
                                              pa.int64())}
                if with_ids:
                    data["ids"] = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(data)

    files = read_table(spark, path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # One row per shard: as many as the writing job had tasks.
    shards = shards.select("shard", (F.sum("shard_tokens").over(Window.orderBy("shard"))
                                     - F.col("shard_tokens")).alias("shard_start"))
    rows = files.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"
                            + ", ids array<int>" * with_ids)
    return (join_small(rows, shards, ["shard"])
            .withColumn("start", F.col("start") + F.col("shard_start")).drop("shard", "shard_start"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files, and say what the files hold."""
    path = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)
