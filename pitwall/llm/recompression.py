"""Longest common extensions from a grammar made by recompression.

Block and pair compression take turns: a run of one letter becomes one
letter, then pairs of neighbours do.  Equal stretches shrink to the same
letters but for a little at their ends, so two places are compared letter by
letter only where the levels of the grammar begin or end, never in between.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Sequences of at most so many letters aren't compressed further.
TOP_LETTERS = 32


@dataclass
class _Level:
    """One level's letters, the first letter below each letter of the next level, and the way back.

    ``rest`` is the number of letters up to the end of a block, from each place.
    """

    letters: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    rest: np.ndarray | None

    def skip(self, a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go past what two places share within their block or pair, where wanted and their letters are equal."""
        step = (wanted & (self.letters[a] == self.letters[b])).astype(np.int64)
        if self.rest is not None:
            step *= np.minimum(self.rest[a], self.rest[b])
        return a + step, b + step


class Grammar:
    """A run-length grammar of a sequence of numbers from 0, whose last one occurs nowhere else."""

    def __init__(self, letters: np.ndarray) -> None:
        self.levels: list[_Level] = []
        random = np.random.default_rng(0)
        letters = letters.astype(np.int64)
        while len(letters) > TOP_LETTERS:
            new = np.append(True, letters[1:] != letters[:-1])
            if not new.all():
                first = np.flatnonzero(new)
                sizes = np.diff(np.append(first, len(letters)))
                rest = np.repeat(first + sizes, sizes) - np.arange(len(letters))
                names = letters[first] * (sizes.max() + 1) + sizes
            else:
                is_left = random.integers(0, 2, letters.max() + 1, dtype=np.int8).astype(bool)[letters]
                pairs, others = is_left[:-1] & ~is_left[1:], ~is_left[:-1] & is_left[1:]
                if pairs.sum() < others.sum():
                    pairs = others
                if not pairs.any():
                    continue  # draw again
                first = np.flatnonzero(~np.append(False, pairs))
                second = np.where(np.append(pairs, False), np.append(letters[1:], 0) + 1, 0)
                rest, names = None, letters[first] * (letters.max() + 2) + second[first]
            parent = np.zeros(len(letters), np.int64)
            parent[first[1:]] = 1
            self.levels.append(_Level(letters, first, np.cumsum(parent), rest))
            letters = pd.factorize(names)[0]
        self.top = letters

    def extend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are equal from places ``a`` on and from places ``b`` on; a place isn't compared with itself."""
        start, a, b = a, a.copy(), b.copy()
        differ = np.full(len(a), len(self.levels))  # the level on which each pair of places differs
        active = np.arange(len(a))
        for number, level in enumerate(self.levels):
            x, y = a[active], b[active]
            inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
            x, y = level.skip(x, y, inside)
            same = level.letters[x] == level.letters[y]
            a[active], b[active] = np.where(same, level.parent[x], x), np.where(same, level.parent[y], y)
            differ[active[~same]] = number
            active = active[same]
        while len(active):
            active = active[self.top[a[active]] == self.top[b[active]]]
            a[active] += 1
            b[active] += 1
        for number in range(len(self.levels) - 1, -1, -1):
            level, active = self.levels[number], np.flatnonzero(differ > number)
            x, y = level.first[a[active]], level.first[b[active]]
            a[active], b[active] = level.skip(x, y, np.ones(len(x), bool))
        return a - start
