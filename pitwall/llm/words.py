"""Words of many texts at a time, and lists made of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array, between: str) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and the number of words of each text.

    ``between`` is a pattern for what separates words.  A null text has none.
    """
    lists = pc.split_pattern_regex(texts.cast(pa.large_string()).fill_null(""), between)
    words, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(words, "")  # nothing stands before a separator that opens a text
    return words.filter(filled), np.bincount(text[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))


def make_lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Lists of consecutive values, with the given number of values each."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def number_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths, each element's run and its number in there."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def join_runs(values: pa.Array, counts: np.ndarray, between: str | bytes) -> pa.Array:
    """Consecutive values joined into texts, with the given number of values each."""
    return pc.binary_join(make_lists(values, counts), pa.scalar(between, values.type))
