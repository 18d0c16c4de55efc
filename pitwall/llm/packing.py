"""Pack documents into training sequences of a fixed number of tokens, with as few sequences as can be found.

Documents are encoded once into pieces of at most the sequence length; then
only piece lengths matter.  Groups of pieces are packed apart by bin
completion.  Sequences that a group leaves partly empty are opened again and
their pieces packed together with those of other groups.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import save
from pitwall.llm.tokens import by_bytes, piece_encoder, read_tokenizer

SEQUENCE_TOKENS = 4096
#: Bytes of text encoded at a time; a worker holds several times as much meanwhile.
ENCODED_BYTES = 4_000_000
#: Pieces packed together in one task, on average.
GROUP_PIECES = 2000
#: Sequences of a group with more unused tokens than this are packed again with those of other groups.
SPARE_TOKENS = 16
#: Fillings compared for one sequence, and sequences tried for each one that the first solution needs.
FILLINGS, TRIES = 24, 4
#: In fewer sequences than these, copies of a document may stay together.
FEW_SEQUENCES = 10

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Lengths:
    """A multiset of lengths that finds the largest one within a limit."""

    def __init__(self, lengths: list[int]) -> None:
        values, counts = np.unique(lengths, return_counts=True)
        self.values, self.counts = values.tolist(), dict(zip(values.tolist(), counts.tolist(), strict=True))

    def take(self, lengths: tuple[int, ...]) -> None:
        for x in lengths:
            self.counts[x] -= 1
            if not self.counts[x]:
                del self.values[bisect_right(self.values, x) - 1]

    def put(self, lengths: tuple[int, ...]) -> None:
        for x in lengths:
            if not self.counts[x]:
                self.values.insert(bisect_right(self.values, x), x)
            self.counts[x] += 1


def _fillings(left: _Lengths, room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings of ``room`` that no other length still fits into, those with the least waste first.

    The first one found takes the largest length that fits each time (best
    fit); others start from smaller lengths.  A filling that fits exactly
    ends the search, as nothing dominates it.
    """
    found: dict[tuple[int, ...], int] = {}
    values, counts = left.values, left.counts
    stack: list[tuple[int, int, tuple[int, ...]]] = [(room, len(values), ())]
    while stack and len(found) < FILLINGS:
        space, top, chosen = stack.pop()
        i = bisect_right(values, space, 0, top) - 1
        while i >= 0 and chosen.count(values[i]) >= counts[values[i]]:
            i -= 1
        if i < 0:
            found[chosen] = space
            if not space:
                break
            continue
        if i and values[i] < space:  # without this length: only smaller ones, which must still come to more in sum
            stack.append((space, i, chosen))
        stack.append((space - values[i], i + 1, (*chosen, values[i])))
    return sorted((waste, chosen) for chosen, waste in found.items())


def complete_bins(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack lengths into few bins: branch and bound over the fillings around the largest length left.

    The first descent always takes the filling with the least waste.  Later
    ones may waste no more than a solution with one bin less could.
    """
    total, left = sum(lengths), _Lengths(lengths)
    least = -(-total // capacity)
    best: list[tuple[int, ...]] = []
    path: list[tuple[tuple[int, ...], int]] = []
    options: list[Iterator[tuple[int, tuple[int, ...]]]] = []
    waste = tries = 0
    while True:
        if not left.values:
            if not best or len(path) < len(best):
                best = [x for x, _ in path]
            if len(best) <= least:
                break
        elif len(options) == len(path):
            largest = left.values[-1]
            left.take((largest,))
            fillings = _fillings(left, capacity - largest)
            left.put((largest,))
            options.append(iter([(w, (largest, *x)) for w, x in fillings]))
        step = next(options[-1], None) if len(options) > len(path) else None
        allowed = (len(best) - 1) * capacity - total if best else None
        if step and (allowed is None or waste + step[0] <= allowed):
            left.take(step[1])
            path.append((step[1], step[0]))
            waste += step[0]
            tries += 1
        else:
            if len(options) > len(path):
                options.pop()
            if not path:
                break
            chosen, lost = path.pop()
            left.put(chosen)
            waste -= lost
        if best and tries > TRIES * len(best):
            break
    return best


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each ``text`` and cut those longer than ``capacity``: doc_id, piece, start, length, ids_crc32."""
    definition = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in by_bytes(batches, "text", ENCODED_BYTES):
            ids, lengths = encoder.encode(batch["text"])
            ids = ids.astype("<u4", copy=False)
            firsts, sizes = np.cumsum(lengths) - lengths, lengths + 1
            n_pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            is_last = piece == n_pieces[doc] - 1
            begin = firsts[doc] + start
            crc = [zlib.crc32(end, zlib.crc32(ids[a:a + n - 1])) if last else zlib.crc32(ids[a:a + n])
                   for a, n, last in zip(begin.tolist(), length.tolist(), is_last.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def _sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each length; they are in ascending order, as are the bins' lengths that stand for them."""
    bins = complete_bins(lengths.tolist(), capacity)
    by_length = np.argsort([x for b in bins for x in b], kind="stable")
    return np.repeat(np.arange(len(bins)), [len(b) for b in bins])[by_length]


def _packer(level: int, final: bool, shortest: int,
            capacity: int) -> Callable[[tuple[int], pd.DataFrame], pd.DataFrame]:
    """Packs one group; sequences with spare room are left open unless it is the final one.

    A piece that not even the shortest of all groups fits beside has its
    sequence for itself, which is never opened again.
    """
    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        # Rows of equal length take their places at random, so that copies of a document part.
        rows["place"] = np.random.default_rng(level).permutation(len(rows))
        rows = rows.sort_values(["length", "place"]).drop(columns="place").reset_index(drop=True)
        length = rows["length"].to_numpy()
        sequence = _sequences(length, capacity)
        # Copies of a document move to places of longer copies in other sequences; the longest get new sequences.  A few
        # sequences hold no others to change with.
        copies = np.flatnonzero(rows[["doc_id", "piece"]].assign(sequence=sequence).duplicated())
        if len(copies) and sequence.max() >= FEW_SEQUENCES:
            most = np.bincount(sequence[copies]).max()
            sequence[copies] = np.append(sequence[copies[most:]],
                                         sequence.max() + 1 + _sequences(length[copies[-most:]], capacity))
        order = np.argsort(sequence, kind="stable")
        sizes = np.bincount(sequence)
        before = np.cumsum(length[order]) - length[order]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
        spare = capacity - np.bincount(sequence, length).astype(np.int64)
        is_open = (spare > SPARE_TOKENS) & ((sizes > 1) | (spare >= shortest))
        rows["sequence_id"], rows["offset"] = (level << 50) + (key[0] << 20) + sequence, offset
        rows["is_open"] = is_open[sequence] & (not final)
        return rows.drop(columns="packing_group")

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt out by their rows, not their doc_ids, so copies of a
    document rarely meet in a sequence.
    Open sequences are packed again until one group holds their pieces, or
    until that takes no fewer sequences; then the pieces stay where they were.
    """
    pieces = save(pieces.withColumn("entry", F.monotonically_increasing_id()), "pieces")
    done, opened, level = None, None, 0
    while True:
        count, shortest = pieces.agg(F.count("*"), F.min("length")).first()
        n_groups = -(-count // GROUP_PIECES)
        final = n_groups <= 1

        grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64("entry", F.lit(level)),
                                                            F.lit(max(1, n_groups))))
        packed = grouped.groupBy("packing_group").applyInPandas(
            _packer(level, final, shortest, capacity), _PIECES + ", entry long, sequence_id long, offset long, is_open boolean")
        if not final:
            packed = save(packed, "packed_pieces")
            # Each sequence has one piece at its start.
            if opened is not None and packed.where("offset = 0").count() >= opened.where("offset = 0").count():
                return done.unionByName(opened).drop("entry")
        closed = packed.where(~F.col("is_open")).drop("is_open")
        done = closed if done is None else done.unionByName(closed)
        if final:
            return done.drop("entry")
        opened = packed.where("is_open").drop("is_open")
        pieces, level = opened.select("doc_id", "piece", "start", "length", "ids_crc32", "entry"), level + 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (ids of the document
    before it), length, ids_crc32, sequence_id and offset (its place in the
    sequence, without gaps).  Only documents longer than ``capacity`` are cut.
    A null text counts as empty and is packed as its end id.  Rows that repeat
    a doc_id are packed each; other columns are ignored.
    """
    return pack_pieces(cut_pieces(docs, tokenizer_path, end_id, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
