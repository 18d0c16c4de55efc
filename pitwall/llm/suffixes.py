"""Maximal repeats of short strings: an enhanced suffix array scanned for its common-prefix intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(rows: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``least`` bytes in order: their row, their offset, and the common prefix with the one before.

    ``rows`` holds one string a row, filled up with zeros to the same width.
    """
    counts = np.maximum(0, lengths - least + 1)
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(row):
        return row, offset, np.zeros(0, np.int64)
    width = rows.shape[1]
    padded = np.zeros((len(rows) + 1, 2 * width), np.uint8)
    padded[:-1, :width] = rows
    every = np.ndarray((padded.size - width + 1,), f"S{width}", padded, strides=(1,))
    # The comparison can't tell the end of a string from a zero there; the shorter suffix comes first.
    order = np.argsort(lengths[row] - offset, kind="stable")
    row, offset = row[order], offset[order]
    suffixes = every[row * 2 * width + offset]
    order = np.argsort(suffixes, kind="stable")
    row, offset = row[order], offset[order]
    data = suffixes[order].view(np.uint8).reshape(-1, width)
    differs = data[1:] != data[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    left = lengths[row] - offset
    return row, offset, np.append(0, np.minimum(common, np.minimum(left[1:], left[:-1])))


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Nodes of the common-prefix interval tree that are at least ``least`` deep: first, last, depth.

    One pass with a stack; only places whose common prefix is deep enough are visited.
    """
    stack: list[tuple[int, int]] = []
    deep = np.flatnonzero(common >= least)
    for i, depth in zip(deep.tolist(), common[deep].tolist(), strict=True):
        if stack and i != before + 1:
            while stack:
                found, first = stack.pop()
                yield first, before, found
        first = i - 1
        while stack and stack[-1][0] > depth:
            found, first = stack.pop()
            yield first, i - 1, found
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))
        before = i
    while stack:
        found, first = stack.pop()
        yield first, before, found


def maximal_repeats(rows: np.ndarray, lengths: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Repeats that can't be extended to either side in all their places: length, and rows and offsets of all places."""
    row, offset, common = suffix_array(rows, lengths, least)
    # What stands at the left; the start of a string differs from everything.
    left = np.where(offset > 0, rows[row, np.maximum(offset, 1) - 1].astype(np.int64), -1 - np.arange(len(row)))
    changes = np.cumsum(np.append(0, left[1:] != left[:-1])) if len(left) else left
    for first, last, depth in prefix_intervals(common, least):
        if changes[first] != changes[last]:
            yield depth, row[first:last + 1], offset[first:last + 1]
