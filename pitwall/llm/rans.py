"""Static range asymmetric numeral system for arrays of token ids.

One frequency table serves many blocks.  Each block interleaves ``LANES``
coder states, so numpy codes a whole row of ids at a time.  The states are
kept every ``CHECKPOINT_ROWS`` rows together with the place in the stream and
a checksum of the ids up to the next checkpoint; decoding can start at any of
them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 4096
BLOCK_TOKENS = 1 << 21
CHECKPOINT_ROWS = 256
#: Frequencies of a table add up to two to this power.
PRECISION = 18
#: States stay in [LOW, LOW << 32).
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_LOW_WORD = np.uint64((1 << 32) - 1)
_SHIFT = np.uint64(PRECISION)
_SLOT = np.uint64((1 << PRECISION) - 1)


@dataclass
class Table:
    """Ids that occur, ascending, and their frequencies, which add up to ``1 << PRECISION``."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray) -> Table:
        if not len(ids):
            return cls(np.zeros(0, np.uint32), np.zeros(0, np.uint32))
        counts = np.bincount(ids)
        present = np.flatnonzero(counts)
        spare = (1 << PRECISION) - len(present)
        if spare < 0:
            raise ValueError(f"{len(present)} different ids don't fit a table of {1 << PRECISION} slots")
        counts = counts[present].astype(np.float64)
        frequencies = 1 + np.floor(counts * (spare / counts.sum()) * (1 - 1e-12)).astype(np.int64)
        frequencies[np.argmax(counts)] += (1 << PRECISION) - frequencies.sum()
        return cls(present.astype(np.uint32), frequencies.astype(np.uint32))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of the table's entries by id."""
        by_id = np.zeros(int(self.ids[-1]) + 1 if len(self.ids) else 0, np.uint64)
        by_id[self.ids] = values
        return by_id

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies).astype(np.uint64)


@dataclass
class Block:
    """``words``: the coded stream.  By checkpoint: the lanes' states, the place in ``words``, a checksum."""

    n_tokens: int
    words: np.ndarray
    states: np.ndarray
    places: np.ndarray
    checksums: np.ndarray


def encode_block(ids: np.ndarray, table: Table) -> Block:
    frequency = table.spread(table.frequencies)[ids]
    start = table.spread(table.starts())[ids]
    ceiling = frequency << np.uint64(63 - PRECISION)
    spread = np.uint64(1 << PRECISION) - frequency
    state = np.full(LANES, LOW)
    n_rows = -(-len(ids) // LANES)
    emitted, states = [], []
    for row in range(n_rows - 1, -1, -1):
        at = slice(row * LANES, min(len(ids), (row + 1) * LANES))
        x = state[:at.stop - at.start]
        full = np.flatnonzero(x >= ceiling[at])
        over = x[full]
        emitted.append(over.astype(np.uint32))
        x[full] = over >> _WORD
        whole = x // frequency[at]
        # (whole << PRECISION) + x % frequency + start
        whole *= spread[at]
        x += whole
        x += start[at]
        if row % CHECKPOINT_ROWS == 0:
            states.append(state.copy())
    emitted.reverse()
    places = np.cumsum([0, *map(len, emitted)])[:max(n_rows, 1):CHECKPOINT_ROWS][:len(states)]
    span = CHECKPOINT_ROWS * LANES
    checksums = [zlib.crc32(ids[i:i + span].astype("<u4")) for i in range(0, len(ids), span)]
    return Block(len(ids), np.concatenate([np.zeros(0, np.uint32), *emitted]),
                 np.array(states[::-1], np.uint64).reshape(-1, LANES), places, np.array(checksums, np.int64))


class Decoder:
    """Decodes blocks of one table, from the start or from any checkpoint."""

    def __init__(self, table: Table) -> None:
        self.ids = table.ids
        #: Frequency and start of each entry in one number, so that one look-up finds both.
        self.entries = (table.frequencies.astype(np.uint64) << _WORD) | table.starts()
        self.slots = np.repeat(np.arange(len(table.ids), dtype=np.uint16 if len(table.ids) < 1 << 16 else np.uint32),
                               table.frequencies)

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids from checkpoint ``first`` up to checkpoint ``last`` (the end if null); checksums are verified."""
        span = CHECKPOINT_ROWS * LANES
        begin = first * span
        end = block.n_tokens if last is None else min(block.n_tokens, last * span)
        symbols = np.empty(max(0, end - begin), np.uint32)
        if not len(symbols):
            return symbols
        state, place = block.states[first].copy(), int(block.places[first])
        for at in range(0, len(symbols), LANES):
            x = state[:min(LANES, len(symbols) - at)]
            slot = x & _SLOT
            symbol = self.slots[slot.view(np.int64)]
            symbols[at:at + LANES] = symbol
            entry = self.entries[symbol]
            # frequency * (x >> PRECISION) + slot - start
            x >>= _SHIFT
            x *= entry >> _WORD
            x += slot
            x -= entry & _LOW_WORD
            low = np.flatnonzero(x < LOW)
            words = block.words[place:place + len(low)]
            if len(words) < len(low):
                raise ValueError("the stream ends too early: the block is damaged")
            x[low] = (x[low] << _WORD) | words
            place += len(low)
        ids = self.ids[symbols]
        for i in range(0, len(ids), span):
            if zlib.crc32(ids[i:i + span].astype("<u4")) != block.checksums[first + i // span]:
                raise ValueError(f"checksum of checkpoint {first + i // span} doesn't match: the block is damaged")
        return ids
