"""Remove passages that an earlier document already has.

Every window of ``PASSAGE_BYTES`` bytes has an anchor: the piece of
``ANCHOR_BYTES`` bytes in it with the smallest hash.  Equal windows have equal
anchors, so passages are compared only where documents share anchors.
Neighbouring windows of one anchor form a context.  Contexts of one anchor
meet in one task, which finds all their repeats from a suffix array.  An anchor
of very many documents is crowded: its windows are contexts of their own, dealt
out by what they hold, so that no task gets all of them.

Documents are kept in chunks of some megabytes.  A chunk sends each different
hash or context once, so a passage that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import save
from pitwall.llm.shingles import mix
from pitwall.llm.suffixes import maximal_repeats
from pitwall.llm.tokens import by_bytes, sum_runs
from pitwall.llm.words import number_runs

PASSAGE_BYTES, ANCHOR_BYTES = 50, 20
#: Most windows of one context, and its most bytes.
WINDOWS = PASSAGE_BYTES - ANCHOR_BYTES + 1
CONTEXT_BYTES = WINDOWS + PASSAGE_BYTES - 1
#: Bytes of text in a chunk, and for each task that compares contexts.
CHUNK_BYTES, TASK_BYTES = 2_000_000, 16_000_000
#: An anchor is crowded when more documents than these have it.
CROWD = 20_000
#: Marks a context that several documents of its chunk have.
_SEVERAL = 128
_NO_DOC = np.iinfo(np.int64).max
_CHUNK = "chunk long, doc_ids array<long>, lengths array<long>, text binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    zipper = zstd.ZstdCompressor(level=1)
    for batch in by_bytes(batches, "text", CHUNK_BYTES):
        texts = [x or b"" for x in batch["text"].cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_pylist([{
            "chunk": number, "doc_ids": batch["doc_id"].to_pylist(), "lengths": [len(x) for x in texts],
            "text": zipper.compress(b"".join(texts))}], pa.schema([
                ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("text", pa.binary())]))
        number += 1


def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR_BYTES`` bytes from each place."""
    word = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).astype(np.uint64)
    n = len(text) - ANCHOR_BYTES + 1
    found = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found += word[8:8 + n]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    found += word[ANCHOR_BYTES - 8:ANCHOR_BYTES - 8 + n]
    found *= np.uint64(0x94D049BB133111EB)
    found ^= found >> np.uint64(31)
    return found


def find_contexts(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of documents that lie end to end: first window, number of windows, anchor hash, document."""
    ends = np.cumsum(lengths)
    results = []
    for begin in range(0, len(text) - PASSAGE_BYTES + 1, CHUNK_BYTES):
        part = text[begin:begin + CHUNK_BYTES + PASSAGE_BYTES - 1]
        hashes = _hashes(part)
        # The place in the low bits makes the smallest value tell where it is.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= WINDOWS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = WINDOWS - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor))
        results.append((first + begin, last + begin, hashes[anchor[first]]))
    if not results:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    first, last, hashes = (np.concatenate(x) for x in zip(*results, strict=True))
    # The anchor lies in one document or across a border; windows that cross a border don't count.
    doc = np.searchsorted(ends, first, side="right")
    whole = last - 1 + PASSAGE_BYTES <= ends[np.minimum(doc, len(ends) - 1)]
    if not whole.all():
        odd = np.flatnonzero(~whole)
        window = np.repeat(first[odd], last[odd] - first[odd])
        window += np.arange(len(window)) - np.repeat(np.cumsum(last[odd] - first[odd]) - (last[odd] - first[odd]),
                                                     last[odd] - first[odd])
        source = np.repeat(odd, last[odd] - first[odd])
        owner = np.searchsorted(ends, window, side="right")
        inside = window + PASSAGE_BYTES <= ends[np.minimum(owner, len(ends) - 1)]
        window, source, owner = window[inside], source[inside], owner[inside]
        cut = np.flatnonzero(np.append(True, (np.diff(window) != 1) | (np.diff(source) != 0) | (np.diff(owner) != 0))
                             [:len(window)])
        stop = np.append(cut[1:], len(window))[:len(cut)]
        first = np.concatenate([first[whole], window[cut]])
        last = np.concatenate([last[whole], window[cut] + (stop - cut)])
        hashes = np.concatenate([hashes[whole], hashes[source[cut]]])
        doc = np.concatenate([doc[whole], owner[cut]])
    return first, last - first, hashes, doc


def _anchor_id(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """The task and the key of each anchor in one number."""
    return _key(hashes).astype(np.uint64) | (_task(hashes, tasks).astype(np.uint64) << np.uint64(32))


def _part_crowds(first: np.ndarray, windows: np.ndarray, doc: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts with those of crowded anchors cut into their windows: first, windows, doc, and whether a context was cut."""
    many = np.flatnonzero(crowded)
    which, number = number_runs(windows[many])
    rest = np.flatnonzero(~crowded)
    return (np.concatenate([first[rest], first[many][which] + number]), np.concatenate([windows[rest], np.ones(len(which), np.int64)]),
            np.concatenate([doc[rest], doc[many][which]]), np.arange(len(rest) + len(which)) >= len(rest))


def _context_bytes(text: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of contexts, filled up with zeros, and a hash of each."""
    padded = np.append(text, np.zeros(CONTEXT_BYTES, np.uint8))
    rows = np.ndarray((len(text) + 1,), f"V{CONTEXT_BYTES}", padded, strides=(1,))[first]
    rows = rows.view(np.uint8).reshape(-1, CONTEXT_BYTES)
    rows[np.arange(CONTEXT_BYTES)[None, :] >= (windows + PASSAGE_BYTES - 1)[:, None]] = 0
    return rows, _content(rows, windows)


def _content(rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A hash of each context."""
    found = windows.astype(np.uint64)
    for word in rows.view("<u8").T:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + word)
    return found


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, lengths and doc_ids of a chunk; a missing doc_id comes before all others."""
    text = np.frombuffer(zstd.ZstdDecompressor().decompress(row["text"]), np.uint8)
    ids = np.array([np.iinfo(np.int64).min if x is None else x for x in row["doc_ids"]], np.int64)
    return text, np.array(row["lengths"], np.int64), ids


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _split(values: np.ndarray, task: np.ndarray, tasks: int) -> list[np.ndarray]:
    """Places of the values of each task."""
    order = np.argsort(task, kind="stable")
    return np.split(order, np.searchsorted(task[order], np.arange(1, tasks)))


def _task(hashes: np.ndarray, tasks: int) -> np.ndarray:
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)


def _key(hashes: np.ndarray) -> np.ndarray:
    """Half a hash, which tells anchors of one task apart well enough to choose what is compared."""
    return mix(hashes).astype(np.uint32)


def _anchors(tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different anchors of each chunk by task, with the number of documents that have each (255 at most)."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text, lengths, _ = _open(row)
            _, _, hashes, doc = find_contexts(text, lengths)
            order = np.argsort(hashes, kind="stable")
            hashes, doc = hashes[order], doc[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            new_doc = new | np.append(True, doc[1:] != doc[:-1])[:len(hashes)]
            start = np.flatnonzero(new)
            docs = np.minimum(np.add.reduceat(new_doc, start, dtype=np.int64) if len(start) else start, 255).astype(np.uint8)
            hashes = hashes[start]
            parts = _split(hashes, _task(hashes, tasks), tasks)
            keys = [_key(hashes[x]) for x in parts]
            order = [np.argsort(x, kind="stable") for x in keys]
            yield pa.RecordBatch.from_pydict({
                "task": pa.array(range(tasks), pa.int32()), "chunk": pa.array([row["chunk"]] * tasks, pa.int64()),
                "keys": pa.array([x[o].tobytes() for x, o in zip(keys, order, strict=True)], pa.binary()),
                "docs": pa.array([docs[x][o].tobytes() for x, o in zip(parts, order, strict=True)], pa.binary())})

    return anchors


def _shared_anchors(crowd: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Of each chunk's anchors, those that stand in several documents; and once, those that stand in very many."""
    def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(x, np.uint32) for x in rows["keys"]]
        every, docs = np.concatenate(keys), np.concatenate([np.frombuffer(x, np.uint8) for x in rows["docs"]])
        order = np.argsort(every, kind="stable")
        every, docs = every[order], docs[order]
        start = np.flatnonzero(np.append(True, every[1:] != every[:-1])[:len(every)])
        docs = np.add.reduceat(docs, start, dtype=np.int64) if len(start) else start
        shared = np.append(every[start][docs > 1], np.uint32(0xFFFFFFFF))  # so that every key has a place
        kept = [np.unique(x[shared[np.searchsorted(shared[:-1], x)] == x]).tobytes() for x in keys]
        crowded = every[start][docs > crowd].astype(np.uint64) | np.uint64(int(rows["task"].iloc[0]) << 32)
        return pd.DataFrame({
            "chunk": rows["chunk"], "part": [{"task": int(t), "keys": k} for t, k in zip(rows["task"], kept, strict=True)],
            "crowded": [crowded.tolist()] + [[]] * (len(rows) - 1)})

    return shared_anchors


def _contexts(tasks: int, crowds: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different contexts of each chunk's shared anchors by task, each with the first of its documents."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zipper = zstd.ZstdCompressor(level=3)
        for row in _rows(batches):
            text, lengths, ids = _open(row)
            first, windows, hashes, doc = find_contexts(text, lengths)
            wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
                np.frombuffer(x["keys"], np.uint32).astype(np.uint64) | np.uint64(x["task"] << 32) for x in row["parts"])]))
            mine = _anchor_id(hashes, tasks)
            place = np.minimum(np.searchsorted(wanted, mine), max(0, len(wanted) - 1))
            kept = np.flatnonzero(wanted[place] == mine) if len(wanted) else np.zeros(0, np.int64)
            crowded = np.isin(mine[kept], crowds)
            hashes = hashes[kept][~crowded]
            first, windows, doc, is_cut = _part_crowds(first[kept], windows[kept], doc[kept], crowded)
            data, content = _context_bytes(text, first, windows)
            hashes = np.concatenate([hashes, mix(content[is_cut])])  # equal windows go to one task
            task, owner = _task(hashes, tasks), ids[doc]
            order = np.lexsort((owner, content))
            new = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
            start = np.flatnonzero(new)
            chosen = order[start]
            last = order[np.append(start[1:], len(order))[:len(start)] - 1]
            for number, x in enumerate(_split(chosen, task[chosen], tasks)):
                if len(x):
                    one = chosen[x]
                    several = owner[one] != owner[last[x]]
                    yield pa.RecordBatch.from_pydict({
                        "task": pa.array([number], pa.int32()), "chunk": pa.array([row["chunk"]], pa.int64()),
                        "anchors": [_key(hashes[one]).tobytes()],
                        "windows": [(windows[one] | several * _SEVERAL).astype(np.uint8).tobytes()],
                        "first_docs": [zipper.compress(owner[one].tobytes())],
                        "data": [zipper.compress(data[one].tobytes())]})

    return contexts


def _first_docs(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk the windows of its contexts that an earlier document has, with the first such document."""
    unzip = zstd.ZstdDecompressor().decompress
    marks = [np.frombuffer(x, np.uint8) for x in rows["windows"]]
    sizes = [len(x) for x in marks]
    several, windows = np.concatenate(marks) >= _SEVERAL, np.concatenate(marks) % _SEVERAL
    doc = np.concatenate([np.frombuffer(unzip(x), np.int64) for x in rows["first_docs"]])
    data = np.concatenate([np.frombuffer(unzip(x), np.uint8).reshape(-1, CONTEXT_BYTES) for x in rows["data"]])
    content = _content(data, windows)
    _, sample, kind = np.unique(content, return_index=True, return_inverse=True)
    first = np.full(len(sample), _NO_DOC)
    np.minimum.at(first, kind, doc)
    # Equal contexts count as one; different ones of an anchor may share a part.
    anchor = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["anchors"]])[sample]
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    mixed = order[np.append(same, False) | np.append(False, same)] if len(order) > 1 else order[:0]
    best = np.repeat(first[:, None], WINDOWS, axis=1)
    slab_ends = np.append(np.flatnonzero(np.diff(anchor[mixed]) != 0) + 1, len(mixed)) if len(mixed) else []
    begin = 0
    for end in slab_ends:
        if end - begin < 20_000 and end != len(mixed):
            continue  # several anchors at a time, each whole
        part = mixed[begin:end]
        begin = end
        for depth, row, offset in maximal_repeats(data[sample[part]], windows[sample[part]].astype(np.int64)
                                                  + PASSAGE_BYTES - 1, PASSAGE_BYTES):
            member = part[row]
            at = (member * WINDOWS + offset)[:, None] + np.arange(depth - PASSAGE_BYTES + 1)
            best.ravel()[at] = np.minimum(best.ravel()[at], first[member].min())
    found = best[kind]
    counted = np.arange(WINDOWS)[None, :] < windows[:, None]
    repeated = counted & (several[:, None] | (found < doc[:, None]))
    # Runs of windows with one first document.
    begins = repeated & ~np.pad(repeated[:, :-1] & (found[:, 1:] == found[:, :-1]), ((0, 0), (1, 0)))
    stops = repeated & ~np.pad(repeated[:, 1:] & (found[:, 1:] == found[:, :-1]), ((0, 0), (0, 1)))
    context, start = np.nonzero(begins)
    stop = np.nonzero(stops)[1] + 1
    edges = np.searchsorted(context, np.append(0, np.cumsum(sizes)))
    cut = list(zip(edges[:-1], edges[1:], strict=True))
    return pd.DataFrame({"chunk": rows["chunk"].to_numpy(), "part": [{
        "contents": content[context[a:b]].tobytes(), "starts": start[a:b].astype(np.uint8).tobytes(),
        "stops": stop[a:b].astype(np.uint8).tobytes(), "docs": found[context[a:b], start[a:b]].tobytes()} for a, b in cut]})


def _cut_out(tasks: int, crowds: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Removes from each document of a chunk what earlier documents have."""
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text, lengths, ids = _open(row)
            parts = row["parts"] or []
            content, start, stop, earlier = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x[name], kind) for x in parts)])
                                             for name, kind in (("contents", np.uint64), ("starts", np.uint8),
                                                                ("stops", np.uint8), ("docs", np.int64)))
            order = np.argsort(content, kind="stable")
            content = content[order]
            removed = np.zeros(len(text) + 1, np.int64)
            if len(content):
                first, windows, hashes, doc = find_contexts(text, lengths)
                first, windows, doc, _ = _part_crowds(first, windows, doc, np.isin(_anchor_id(hashes, tasks), crowds))
                for i in range(0, len(first), 100_000):
                    at = slice(i, i + 100_000)
                    mine = _context_bytes(text, first[at], windows[at])[1]
                    low, high = np.searchsorted(content, mine), np.searchsorted(content, mine, side="right")
                    context = np.repeat(np.arange(len(mine)), high - low)
                    run = order[np.arange(len(context)) - np.repeat(np.cumsum(high - low) - high, high - low)]
                    later = ids[doc[at][context]] > earlier[run]
                    base = first[at][context][later]
                    np.add.at(removed, base + start[run][later], 1)
                    np.add.at(removed, base + stop[run][later] + PASSAGE_BYTES - 1, -1)
            is_removed = np.cumsum(removed)[:-1] > 0
            ends = np.cumsum(lengths)
            edge = np.append(True, is_removed[1:] != is_removed[:-1])[:len(text)]
            edge[(ends - lengths)[(ends - lengths) < len(text)]] = True
            starts = np.flatnonzero(edge)
            stops = np.append(starts[1:], len(text))[:len(starts)]
            starts, stops = starts[is_removed[starts]], stops[is_removed[starts]]
            n_spans = np.searchsorted(starts, ends) - np.searchsorted(starts, ends - lengths)
            origin = np.repeat(ends - lengths, n_spans)
            spans = pa.StructArray.from_arrays([pa.array(starts - origin), pa.array(stops - origin)], ["start", "stop"])
            kept = text[~is_removed].tobytes()
            kept_ends = np.append(0, np.cumsum(lengths - sum_runs(is_removed, lengths))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(lengths),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(n_spans)).astype(np.int32), spans),
                 pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(kept_ends), pa.py_buffer(kept)])],
                ["doc_id", "n_bytes", "removed", "kept"])

    return cut_out


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Remove each byte of a ``text`` that lies in 50 bytes which a document with a smaller doc_id has too.

    Returns per row: doc_id, n_bytes, removed (the removed runs as start and
    stop in UTF-8 bytes) and kept (the other bytes, which may cut a
    character).  Passages are judged on the input, not on what is left.  A
    null text counts as empty, and a null doc_id as smaller than any other;
    rows that repeat a doc_id take nothing from one another.  Other columns
    are ignored.
    """
    chunks = save(docs.select("doc_id", "text").mapInArrow(_pack, _CHUNK), "text_chunks")
    total = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_BYTES)
    anchors = chunks.mapInArrow(_anchors(tasks), "task int, chunk long, keys binary, docs binary")
    shared = save(anchors.groupBy("task").applyInPandas(
        _shared_anchors(crowd), "chunk long, part struct<task: int, keys: binary>, crowded array<long>"), "shared_anchors")
    # Each of them has more than ``crowd`` documents, so there are few.
    crowds = np.array([r[0] for r in shared.select(F.explode("crowded")).collect()], np.uint64)
    shared = shared.groupBy("chunk").agg(F.collect_list("part").alias("parts"))  # no more than the chunk's own anchors
    contexts = chunks.join(shared.hint("merge"), "chunk").mapInArrow(_contexts(tasks, crowds), (
        "task int, chunk long, anchors binary, windows binary, first_docs binary, data binary"))
    repeats = contexts.groupBy("task").applyInPandas(
        _first_docs, "chunk long, part struct<contents: binary, starts: binary, stops: binary, docs: binary>")
    repeats = save(repeats, "repeats").groupBy("chunk").agg(F.collect_list("part").alias("parts"))
    return chunks.join(repeats.hint("merge"), "chunk", "left").mapInArrow(
        _cut_out(tasks, crowds), "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
