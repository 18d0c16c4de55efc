"""Token counts, token files and packing against the tokenizers library on small tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.packing import complete_bins, pack_documents, pack_pieces
from pitwall.llm.rans import Decoder, Table, encode_block
from pitwall.llm.token_counts import count_tokens
from pitwall.llm.token_files import read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, x) for x in ("byte_bpe_50k.json", "word_bpe_49k.json"))

#: Invented texts: null, empty, very long, repeated, with clashing extra columns.
ROWS = [(7, None), (3, ""), (5, "It's one. Two,  three\n four"), (1, "word " * 6000), (2, "same text"), (9, "same text"),
        (4, "É 漢字 <|endoftext|> x"), (8, " " * 50), (6, "a" * 5000)]


def frame(spark, rows):
    rows = [(i, t, "tokens", 1) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def encoded(path):
    whole = Tokenizer.from_file(path)
    return {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in ROWS}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts(spark):
    found = {r.doc_id: r for r in count_tokens(frame(spark, ROWS), WORDS).collect()}
    expected = encoded(WORDS)
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(x) for i, x in expected.items()}
    assert {i: r.n_bytes for i, r in found.items()} == {i: len((t or "").encode()) for i, t in ROWS}
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found.values())
    assert count_tokens(frame(spark, []), WORDS).count() == 0


def test_token_files_round_trip(spark):
    rows = sorted(read_token_files(spark, write_token_files(frame(spark, ROWS), BYTES)).collect(),
                  key=lambda r: r.doc_id)
    expected = encoded(BYTES)
    start = 0
    for row in rows:
        ids = [*expected[row.doc_id], 0]
        assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, crc(ids))
        start += len(ids)
    assert len(rows) == len(ROWS)
    assert read_token_files(spark, write_token_files(frame(spark, []), BYTES)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 4096, 4097, 2_200_000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = Table.fit(ids)
    block = encode_block(ids, table)
    decoder = Decoder(table)
    assert (decoder.decode(block) == ids).all()
    span = 1 << 20
    assert (decoder.decode(block, 1, 2) == ids[span:2 * span]).all() if n > span else True
    if n > span:
        damaged = block.words.copy()
        damaged[3] ^= 1
        block.words = damaged
        with pytest.raises(ValueError, match="damaged"):
            decoder.decode(block)


def test_packing(spark):
    found = pack_documents(frame(spark, [*ROWS, (9, "same text")]), WORDS).collect()
    expected = encoded(WORDS)
    sequences = defaultdict(list)
    for row in found:
        ids = [*expected[row.doc_id], 1]
        assert row.start == row.piece * 4096 and row.length == min(4096, len(ids) - row.start)
        assert row.ids_crc32 == crc(ids[row.start:row.start + row.length])
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) == 2 and len(found) == len(ROWS) + 2
    assert pack_documents(frame(spark, []), WORDS).count() == 0


def test_packing_ends_when_pieces_stay_apart(spark):
    # More pieces than one task packs: 70 fits beside neither, 34 only beside one more, 5 beside all.
    lengths = [70] * 2500 + [34] * 5000 + [5] * 3
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    found = pack_pieces(pieces, 100).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(lengths)))
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert 5000 <= len(sequences) <= 5004  # an odd number of 34s may be left over in each task


def test_copies_lie_in_different_sequences(spark):
    draw = random.Random(8)
    rows = [(i, 0, 0, draw.randint(1, 60), 0) for i in range(1500) for _ in range(1 + i % 3)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    found = pack_pieces(pieces, 100).toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in rows)
    assert found.groupby("sequence_id")["length"].sum().max() <= 100
    assert found.duplicated(["sequence_id", "doc_id"]).sum() <= 5
    assert found["sequence_id"].nunique() <= 1.01 * sum(r[3] for r in rows) / 100


def fewest(lengths, capacity):
    """Fewest bins, by trying every place for each length."""
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + rest[0] <= capacity:
                place(rest[1:], [*bins[:i], bins[i] + rest[0], *bins[i + 1:]])
        place(rest[1:], [*bins, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bins_are_as_few_as_by_brute_force():
    rng = random.Random(3)
    cases = [[rng.randint(1, 20) for _ in range(rng.randint(1, 9))] for _ in range(150)]
    cases += [list(x) for x in combinations_with_replacement((6, 7, 10, 20), 5)]
    extra = 0
    for lengths in cases:
        bins = complete_bins(lengths, 20)
        assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 20
        extra += len(bins) - fewest(lengths, 20)
    assert extra <= 1
