"""Find and remove documents that hold passages of a benchmark.

Documents are read in shards.  Of each shard, the stretches whose neighbouring
words also stand side by side in the benchmark go into a suffix array; nothing
else could match.  Every suffix of the benchmark is looked up there by binary
search, word by word, which gives its longest match and all places of its
first words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import save
from pitwall.llm.tokens import by_bytes
from pitwall.llm.words import make_lists, number_runs, split_words

#: What separates words once A-Z are in lower case: everything in ASCII but digits and letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Bytes of benchmark text that all documents are compared with at a time.
BLOCK_BYTES = 8_000_000
#: Pairs of documents and items listed at a time.
_PAIRS = 2_000_000
_HITS = "array<struct<start: long, stop: long>>"


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # Arrow garbles a slice that is cast to large strings before it is put in lower case.
    return split_words(pc.ascii_lower(texts), NO_WORD)


def suffix_array(letters: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the ``depth`` numbers that follow from there, by doubling what is ranked."""
    rank, known = np.unique(letters, return_inverse=True)[1], 1
    while known < depth and len(rank) and rank.max() + 1 < len(rank):
        following = np.append(rank[known:] + 1, np.zeros(min(known, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def _bisect(values: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray,
            wanted: np.ndarray) -> np.ndarray:
    """Between ``low`` and ``high``, the first suffix whose word at ``depth`` isn't less than the wanted one."""
    low, high = low.copy(), high.copy()
    while (is_open := low < high).any():
        middle = (low + high) // 2
        word = values.take(order.take(middle, mode="clip") + depth, mode="clip")  # closed ranges may point anywhere
        less = is_open & (word < wanted)
        low, high = np.where(less, middle + 1, low), np.where(is_open & ~less, middle, high)
    return low


@dataclass
class Matches:
    """For each suffix of the benchmark its longest match, and the ranges of the suffix array that begin with that and with its window."""

    longest: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Benchmark:
    """Some items of a benchmark, ready to be looked up in shards of documents."""

    def __init__(self, items: pa.Table, window: int = WINDOW_WORDS) -> None:
        self.ids = items["item_id"].combine_chunks()
        words, counts = lower_words(items["text"].combine_chunks())
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        self.item, self.number = number_runs(counts)
        # Items stand apart by a number that no word of a document has.
        self.at = np.arange(len(words)) + self.item
        self.letters = np.full(len(words) + len(counts), -2)
        self.letters[self.at] = coded.indices.to_numpy()
        self.window = np.minimum(window, counts)[self.item]
        self.has_window = self.number + self.window <= counts[self.item]
        self.least, self.most = int(self.window.min(initial=window)), int(counts.max(initial=0))
        pairs = self.letters[:-1] * len(self.letters) + self.letters[1:]
        self.pairs = np.unique(pairs[(self.letters[:-1] >= 0) & (self.letters[1:] >= 0)])

    def stretches(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a suffix array of documents has to hold: numbers of words, with -1 after each stretch, and their places."""
        found = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        if not len(found) or not len(self.letters):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs = found[:-1] * len(self.letters) + found[1:]
        place = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        linked = (found[:-1] >= 0) & (found[1:] >= 0) & (self.pairs[place] == pairs if len(self.pairs) else False)
        ends = np.cumsum(counts)[:-1]
        linked[ends[(ends > 0) & (ends < len(found))] - 1] = False
        start = np.flatnonzero(np.append(True, ~linked))
        size = np.diff(np.append(start, len(found)))
        kept = (size >= self.least) & (found[start] >= 0)
        start, size = start[kept], size[kept]
        stretch, number = number_runs(size + 1)
        at = start[stretch] + number
        return np.where(number < size[stretch], found[np.minimum(at, len(found) - 1)], -1), at

    def look_up(self, letters: np.ndarray, order: np.ndarray) -> Matches:
        """Search every suffix of the items, one word deeper each time, while any matches."""
        n = len(self.at)
        found = Matches(*(np.zeros(n, np.int64) for _ in range(5)))
        low, high, active, depth = np.zeros(n, np.int64), np.full(n, len(order)), np.arange(n), 0
        while len(active):
            wanted = self.letters[self.at[active] + depth]
            first = _bisect(letters, order, depth, low[active], high[active], wanted)
            last = _bisect(letters, order, depth, first, high[active], wanted + 1)
            matches = last > first
            active, depth = active[matches], depth + 1
            low[active], high[active] = first[matches], last[matches]
            found.longest[active], found.first[active], found.last[active] = depth, low[active], high[active]
            whole = active[(self.window[active] == depth) & self.has_window[active]]
            found.low[whole], found.high[whole] = low[whole], high[whole]
        return found

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text, which of all words lie in a window, and pairs of text and item as two columns."""
        words, counts = lower_words(texts)
        letters, at = self.stretches(words, counts)
        order = suffix_array(letters, self.most)
        found = self.look_up(letters, order)
        text = np.repeat(np.arange(len(counts)), counts)
        is_hit = np.zeros(len(words), bool)
        # Equal windows have one range of suffixes; windows of different lengths may begin alike.
        suffix = np.flatnonzero(found.high > found.low)
        ranges, which = np.unique(np.stack([found.low, found.high, self.window])[:, suffix], axis=1, return_inverse=True)
        marks = np.zeros(len(letters) + 1, np.int64)
        run, number = number_runs(ranges[1] - ranges[0])
        begin = order[ranges[0][run] + number]
        np.add.at(marks, begin, 1)
        np.add.at(marks, begin + ranges[2][run], -1)
        is_hit[at[np.cumsum(marks)[:-1] > 0]] = True
        # Texts of each range, joined with the range's items.
        pairs = np.unique(run * max(1, len(counts)) + text[at[begin]])
        run, text = pairs // max(1, len(counts)), pairs % max(1, len(counts))
        by_range = np.argsort(which.ravel(), kind="stable")
        items, n_items = self.item[suffix][by_range], np.bincount(which.ravel(), minlength=ranges.shape[1])
        first, sizes = (np.cumsum(n_items) - n_items)[run], n_items[run]
        listed = [np.zeros(0, np.int64)]
        for part in np.split(np.arange(len(run)), np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS)) + 1):
            pair, number = number_runs(sizes[part])
            listed.append(np.unique(text[part][pair] * len(self.ids) + items[first[part][pair] + number]))
        listed = np.unique(np.concatenate(listed))
        return counts, is_hit, np.stack([listed // max(1, len(self.ids)), listed % max(1, len(self.ids))])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The different items of a benchmark in blocks of about ``BLOCK_BYTES``, so that one fits into any task."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    for number in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()


def _marker(benchmark: Benchmark) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits and items of one block to those of the blocks before."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            counts, is_hit, (text, item) = benchmark.search(batch["text"])
            start = np.cumsum(counts) - counts
            for i, earlier in enumerate(batch["hits"].to_pylist()):
                for run in earlier:
                    is_hit[start[i] + run["start"]:start[i] + run["stop"]] = True
            # Stretches of hit words, cut where a text ends.
            edge = np.diff(np.concatenate([[False], is_hit, [False]]).astype(np.int8))
            inner = start[(start > 0) & (start < len(is_hit))]
            inner = np.unique(inner[is_hit[inner] & is_hit[inner - 1]])
            begins = np.sort(np.append(np.flatnonzero(edge == 1), inner))
            stops = np.sort(np.append(np.flatnonzero(edge == -1), inner))
            owner = np.repeat(np.arange(len(counts)), counts)[begins]
            hits = pa.StructArray.from_arrays([pa.array(begins - start[owner]), pa.array(stops - start[owner])], ["start", "stop"])
            names = np.split(benchmark.ids.take(pa.array(item)).to_numpy(zero_copy_only=False),
                             np.searchsorted(text, np.arange(1, len(counts))))
            items = [sorted({*before, *(x for x in found if x is not None)})
                     for before, found in zip(batch["items"].to_pylist(), names, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()),
                 make_lists(hits, np.bincount(owner, minlength=len(counts))), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"])

    return mark


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Look for passages of a benchmark in each whole ``text``: doc_id, n_words, hits and items.

    Words are runs of letters and digits, whatever the case of A-Z.  ``hits``
    are the stretches of words (numbered from 0) that lie in ``window``
    consecutive words of an item, or in a whole item that is shorter; ``items``
    are the different item_ids found, sorted as strings.  A null text has no
    words, and an item without an item_id marks words but isn't listed.  Rows
    that repeat a doc_id are searched each; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.array().cast(_HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    for number, block in enumerate(benchmark_blocks(benchmark)):
        if number:
            rows = save(rows, "searched_documents")  # so that no task holds two blocks
        rows = rows.mapInArrow(_marker(Benchmark(block, window)),
                               f"doc_id long, text string, n_words long, hits {_HITS}, items array<string>")
    return rows.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""
    for number, block in enumerate(benchmark_blocks(benchmark)):
        found = Benchmark(block, window)

        def keep(batches: Iterator[pa.RecordBatch], found: Benchmark = found) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, "text"):
                counts, is_hit, _ = found.search(batch["text"])
                text = np.repeat(np.arange(len(counts)), counts)
                yield batch.filter(pa.array(np.bincount(text[is_hit], minlength=len(counts)) == 0))

        docs = (save(docs, "searched_documents") if number else docs).mapInArrow(keep, docs.schema)
    return docs


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The longest verbatim passage of each item that some document has: item_id, item_start, doc_id, n_words, passage.

    Passages shorter than a window aren't looked for.  Of equally long ones,
    the first in the item and the smallest doc_id count.
    """
    schema = pa.schema([("item_id", pa.string()), ("item_start", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("passage", pa.string())])
    matches = None
    for block in benchmark_blocks(benchmark):
        found = Benchmark(block, window)

        def match(batches: Iterator[pa.RecordBatch], found: Benchmark = found) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, "text"):
                words, counts = lower_words(batch["text"])
                letters, at = found.stretches(words, counts)
                order, owner = suffix_array(letters, found.most), np.repeat(np.arange(len(counts)), counts)
                doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                matched = found.look_up(letters, order)
                suffix = np.flatnonzero(matched.longest >= found.window)
                suffix = suffix[np.lexsort((found.number[suffix], -matched.longest[suffix], found.item[suffix]))]
                suffix = suffix[np.append(True, np.diff(found.item[suffix]) != 0)[:len(suffix)]]
                rows = []
                for x in suffix.tolist():  # one for each item that the batch has
                    places = at[order[matched.first[x]:matched.last[x]]]
                    place, size = places[np.argmin(doc_ids[owner[places]])], int(matched.longest[x])
                    rows.append({"item_id": found.ids[found.item[x]], "item_start": found.number[x],
                                 "doc_id": batch["doc_id"][owner[place]], "n_words": size,
                                 "passage": " ".join(words[place:place + size].to_pylist())})
                yield pa.RecordBatch.from_pylist(rows, schema)

        part = docs.select("doc_id", "text").mapInArrow(
            match, "item_id string, item_start long, doc_id long, n_words long, passage string")
        matches = part if matches is None else matches.unionByName(part)
    best = F.min_by(F.struct("item_start", "doc_id", "n_words", "passage"), F.struct(-F.col("n_words"), "item_start", "doc_id"))
    return matches.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
