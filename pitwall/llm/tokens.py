"""Tokenise whole texts by encoding each distinct word once.

Byte-level and word-level BPE vocabularies never merge across a space that
separates two visible characters, nor between a letter or digit and the full
stop or comma after it, unless normalising the letter adds a mark.  A text may be cut there and its pieces encoded
apart.  Natural text repeats its words, so most pieces are found among those
met before and only new ones reach the tokenizers library.  The pieces met
are forgotten when they outgrow ``MAX_PIECES``, so memory stays bounded
whatever the texts are.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_PIECES = 1_000_000
#: Bytes of text encoded at a time; batches hold as many rows as fit.
BATCH_BYTES = 8_000_000

#: A space that another white-space character or the end follows isn't a safe cut.
_SAFE_CUT = re.compile(r" (?=\S)")
_SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNSAFE = f" ([{_SPACES}]|$)"
def _letters_with_marks() -> str:
    """Letters that end in a combining mark once in lower case and composed; the vocabularies split before that mark."""
    letters = (x for x in map(chr, range(sys.maxunicode + 1)) if x.isalpha())
    return "".join(x for x in letters if unicodedata.category(unicodedata.normalize("NFC", x.lower())[-1])[0] == "M")


#: Opens the special strings of the vocabularies; texts with it are encoded whole.
_SPECIAL = "<|"


def take_runs(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[start:start + length]``, end to end."""
    shift = (starts - (np.cumsum(lengths) - lengths)).astype(np.int32)
    return pool[np.repeat(shift, lengths) + np.arange(int(lengths.sum()), dtype=np.int32)]


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


class PieceEncoder:
    """Encodes texts exactly as the tokenizers library does, without added special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        #: Vocabularies that mark word ends ignore case and white space.
        self.marks_ends = any(x.endswith("</w>") for x in vocabulary)
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_edge[[i for x, i in vocabulary.items()
                      if (x.endswith("</w>") if self.marks_ends else x.startswith("Ġ"))]] = True
        self.stops = np.array([self.tokenizer.encode(x, add_special_tokens=False).ids[0] for x in ".,"], np.uint32)
        self.unsafe_stop = f"[{_letters_with_marks()}][.,]$"
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of texts, each encoded whole by the library."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words made of letters only, encoded as one running text."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = " " + " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.flatnonzero(self.is_edge[ids])
        if len(edges) != len(words):  # a few letters turn into several characters in lower case
            return self._encode_each([" " + x for x in words.to_pylist()])
        bounds = [-1, *edges] if self.marks_ends else [*edges, len(ids)]
        return ids, np.diff(bounds)

    def _learn(self, stems: pa.Array) -> np.ndarray:
        """Enter stems that aren't known yet; returns their rows."""
        plain = pc.match_substring_regex(stems, r"^\pL+$")
        words, others = stems.filter(plain), stems.filter(pc.invert(plain))
        ids, lengths = self._encode_words(words)
        more, sizes = self._encode_each([" " + x if x or not self.marks_ends else "" for x in others.to_pylist()])
        is_word = plain.to_numpy(zero_copy_only=False)
        rows = len(self.known) + np.where(is_word, np.cumsum(is_word) - 1, len(words) + np.cumsum(~is_word) - 1)
        self.known = pa.concat_arrays([self.known, words, others])
        self.lengths = np.concatenate([self.lengths, lengths, sizes])
        self.pool = np.concatenate([self.pool, ids, more])
        return rows

    def _find(self, stems: pa.Array) -> np.ndarray:
        """Rows of distinct stems in the table, entered there where they are new."""
        if len(self.known) > MAX_PIECES:
            self._forget()
        found = pc.index_in(stems, value_set=self.known)
        rows = found.fill_null(-1).to_numpy().astype(np.int64)
        if found.null_count:
            rows[rows < 0] = self._learn(stems.filter(pc.is_null(found)))
        return rows

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of distinct pieces that stand after a space."""
        stopped = pc.and_not(pc.match_substring_regex(pieces, r"[\pL\pN][.,]$"),
                             pc.match_substring_regex(pieces, self.unsafe_stop))
        has_stop = stopped.to_numpy(zero_copy_only=False)
        comma = pc.ends_with(pieces, ",").to_numpy(zero_copy_only=False)
        stems = pc.if_else(stopped, pc.utf8_rtrim(pieces, characters=".,"), pieces)
        stems = (pc.ascii_lower(stems) if self.marks_ends else stems).dictionary_encode()
        rows = self._find(stems.dictionary)[stems.indices.to_numpy()]
        lengths = np.stack([self.lengths[rows], has_stop], axis=1).ravel()
        starts = np.stack([_starts(self.lengths)[rows], len(self.pool) + comma], axis=1).ravel()
        return take_runs(np.concatenate([self.pool, self.stops]), starts, lengths), self.lengths[rows] + has_stop

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Texts as lists of pieces; all but the first of a text stand after a space."""
        words = pc.split_pattern(texts, " ")
        if self.marks_ends:
            return words
        unsafe = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
        if not unsafe.any():
            return words
        again = pa.array([_SAFE_CUT.split(x) for x in texts.filter(pa.array(unsafe)).to_pylist()], words.type)
        order = np.where(unsafe, len(words) + np.cumsum(unsafe) - 1, np.arange(len(words)))
        return pa.concat_arrays([words, again]).take(pa.array(order))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, where each piece's run lies in it, and the number of pieces of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring(texts, _SPECIAL)
        special = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        kept = pc.if_else(whole, "", texts) if len(special) else texts
        words = self._cut(kept)
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        pool, sizes = self._pieces(coded.dictionary)
        starts, lengths = _starts(sizes)[codes], sizes[codes]
        counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        firsts = _starts(counts)
        if not self.marks_ends:
            ids, bare = self._encode_each(coded.dictionary.take(pa.array(codes[firsts])).to_pylist())
            starts[firsts], lengths[firsts] = len(pool) + _starts(bare), bare
            pool = np.concatenate([pool, ids])
        if len(special):
            ids, bare = self._encode_each(texts.take(pa.array(special)).to_pylist())
            starts[firsts[special]], lengths[firsts[special]] = len(pool) + _starts(bare), bare
            pool = np.concatenate([pool, ids])
        return pool, starts, lengths, counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null counts as empty."""
        _, _, lengths, counts = self._look_up(texts)
        return sum_runs(lengths, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        pool, starts, lengths, counts = self._look_up(texts)
        return take_runs(pool, starts, lengths), sum_runs(lengths, counts)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker; later tasks of the worker reuse its table."""
    return PieceEncoder(tokenizer_json)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str,
             most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of ``column``, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        if not len(size):
            continue
        group = (np.cumsum(size, dtype=np.int64) - size) // most
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once where the job is planned and sent to its tasks."""
    with open(path, encoding="utf-8") as handle:
        return handle.read()
