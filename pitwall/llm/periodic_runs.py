"""Find stretches of a text that repeat the same words over and over.

A stretch with period q has equal words q places apart.  If it is at least
four periods long, one of the places 0, 3q, 6q, ... lies in it together with
the word q places later.  These places are the candidates; a grammar of the
words tells how far each extends to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.recompression import Grammar
from pitwall.llm.tokens import by_bytes
from pitwall.llm.words import join_runs, make_lists, number_runs, split_words

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A run has at least so many periods and so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Bytes of text searched at a time; a grammar takes about 30 times as much memory.  A longer text is searched whole.
BATCH_BYTES = 2_000_000
#: Places compared at a time.
_CANDIDATES = 250_000


def _candidates(letters: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid of each period whose letter comes again one period later, and the periods."""
    periods = np.arange(1, longest // LEAST_PERIODS + 1)
    steps = (LEAST_PERIODS - 1) * periods
    counts = np.maximum(0, -(-(len(letters) - periods) // steps))
    chunk = np.cumsum(counts) // _CANDIDATES
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(chunk)) + 1):
        which, number = number_runs(counts[part])
        period, place = periods[part][which], number * steps[part][which]
        again = letters[place] == letters[place + period]
        yield place[again], period[again]


def word_runs(letters: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in a sequence of numbers: start, end and smallest period, in this order.

    The first and the last number, and others that no run may cross, occur
    once.  No stretch between those is longer than ``longest``.
    """
    forward, backward = Grammar(letters), Grammar(letters[::-1])
    keys, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for place, period in _candidates(letters, longest):
        end = place + period + forward.extend(place, place + period)
        start = place - backward.extend(len(letters) - place, len(letters) - place - period)
        is_run = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        key, first = np.unique((start * len(letters) + end)[is_run], return_index=True)
        keys.append(key)
        periods.append(period[is_run][first])
    # A run has each multiple of its period too; periods come in ascending order, so the smallest is first.
    key, first = np.unique(np.concatenate(keys), return_index=True)
    start, end, period = key // len(letters), key % len(letters), np.concatenate(periods)[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _find(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, counts = split_words(batch["text"], WHITE_SPACE)
    coded = words.dictionary_encode()
    # Each text stands between numbers of its own, which no run can cross.
    text, number = number_runs(counts)
    base = 1 + np.cumsum(counts + 1) - (counts + 1)
    letters = np.arange(len(words) + len(counts) + 1) + len(coded.dictionary)
    letters[base[text] + number] = coded.indices.to_numpy()
    start, end, period = word_runs(letters, int(counts.max()))
    owner = np.searchsorted(base, start, side="right") - 1
    repeated = np.zeros(len(letters) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated)[base[text] + number] == 0
    collapsed = join_runs(words.filter(pa.array(kept)), np.bincount(text[kept], minlength=len(counts)), " ")
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - base[owner], end - start, period)],
                                      ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], make_lists(runs, np.bincount(owner, minlength=len(counts))), collapsed],
        ["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each whole ``text``: doc_id, runs and collapsed.

    A run is a stretch of at least four periods and six words that can't be
    made longer.  ``runs`` has the start (numbered from 0), the length and the
    smallest period of each in words, by start and then period.  ``collapsed``
    is the text with only the first period of each run, its words joined by
    single spaces.  A null text counts as empty and has no runs.  Rows that
    repeat a doc_id are searched each; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            yield _find(batch)

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
