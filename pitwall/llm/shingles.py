"""Hashed word shingles of many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts end to end, and the number of shingles of each text.

    Words are what white space separates, in lower case.  A text of fewer than
    ``words`` words is one shingle, one without words has none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    coded = lists.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64,
                         len(coded.dictionary))
    hashes[np.equal(coded.dictionary.to_numpy(zero_copy_only=False), "")] = 0  # of white space at either end
    values, sizes = hashes[coded.indices.to_numpy()], pc.list_value_length(lists).to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)[values != 0]
    values, sizes = values[values != 0], np.bincount(text, minlength=len(sizes))
    # Short texts are filled up with a word of their own, so that each has a whole shingle.
    missing = np.where((sizes > 0) & (sizes < words), words - sizes, 0)
    values = np.insert(values, np.repeat(np.cumsum(sizes), missing), np.uint64(1))
    sizes = sizes + missing
    n = max(0, len(values) - words + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(words):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + values[i:i + n]
    counts = np.maximum(0, sizes - words + 1)
    starts = np.cumsum(sizes) - sizes
    inside = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    return mix(shingles[inside]), counts


def weighted_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elements of each text's weighted set of shingles, one per unit of weight.

    Returns each unit's text, its shingle, and its number among the units of
    that shingle; units are in ascending order of text and shingle.  Shingles
    keep 40 bits, enough to tell apart those of one text.
    """
    shingles, counts = shingle_hashes(texts)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((text << np.uint64(40)) | (shingles >> np.uint64(24)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    number = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), number
