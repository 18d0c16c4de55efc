"""Piecewise encoding equals the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitwall.llm.tokens import PieceEncoder, by_bytes, read_tokenizer

PARTS = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x00", ".", ",", "...", "'s", "'ll", "Word", "word",
         "İx", "İ,", "İ.", "Σας", "é", "́", "é", "漢字", "🙂", "12", "3", "²", "½", "<|endoftext|>", "<|EndOfText|>",
         "<|startoftext|>", "_", "-", "a", "B", "%%%", "it's.", "​", "end.", "x,y", "¿que?"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(6000)]
    texts += ["", None, " ", "a" * 3000, " ".join(["long text."] * 5000)]
    whole = Tokenizer.from_file(path)
    expected = [whole.encode(x or "", add_special_tokens=False).ids for x in texts]
    encoder = PieceEncoder(read_tokenizer(path))
    ids, lengths = encoder.encode(pa.array(texts))
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]
    assert encoder.count(pa.array(texts)).tolist() == lengths.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stops_after_every_letter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    letters = [x for x in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(x)[0] in "LN"]
    texts = [" ".join(f"a{x}{stop} {x}{stop}" for x in letters[i:i + 50] for stop in ".,") for i in range(0, len(letters), 50)]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    ids, lengths = PieceEncoder(read_tokenizer(path)).encode(pa.array(texts))
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_batches_are_cut_by_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 25, "c", "", "d" * 9]})
    parts = list(by_bytes([batch], "text", 10))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(x.num_rows for x in parts) < 6
