"""Repeated passages against a search of every 50-byte string."""

from __future__ import annotations

import os
import random

import numpy as np

from pitwall.llm.repeated_passages import _context_bytes, _part_crowds, _task, find_contexts, remove_repeats
from pitwall.llm.shingles import mix
from pitwall.llm.suffixes import maximal_repeats


def brute_force(rows):
    """Removed runs and kept bytes of each document."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            window = data[k:k + 50]
            first[window] = min(i, first.get(window, i))
    result = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(gone) + b"\0", np.int8)))
        result[i] = [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(b for b, g in zip(data, gone) if not g)
    return result


def check(spark, rows, **settings):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    expected = brute_force(rows)
    found = remove_repeats(docs, **settings).collect()
    assert len(found) == len(rows)
    for row in found:
        assert ([(x.start, x.stop) for x in row.removed], bytes(row.kept)) == expected[row.doc_id], row.doc_id
        assert row.n_bytes == len((dict(rows)[row.doc_id] or "").encode())


def test_invented_documents(spark):
    rng = random.Random(8)

    def noise(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [noise(rng.randint(44, 130)) for _ in range(12)]
    rows = [(i, "".join(rng.choice([noise(rng.randint(0, 90)), rng.choice(passages), rng.choice(passages)[9:]])
                        for _ in range(rng.randint(0, 8)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a" * 49), (203, "a" * 50), (204, "a" * 300), (205, "ab" * 100), (206, "a" * 51),
             (207, passages[0]), (208, passages[0]), (209, "\0" * 60), (210, "\0" * 70), (211, noise(200_000))]
    rng.shuffle(rows)
    check(spark, rows)
    check(spark, rows, crowd=5)  # of passages that more documents share, each window is compared by itself
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0


def test_texts_with_zeros(spark):
    rng = random.Random(12)
    for _ in range(3):
        parts = ["".join(rng.choice(["\0", "\0", "\0\0\0", "a", "b"]) for _ in range(rng.randint(20, 60))) for _ in range(6)]
        check(spark, [(i, "".join(rng.choice([*parts, "\0" * rng.randint(1, 60), "a"]) for _ in range(rng.randint(0, 6))))
                      for i in range(500)])


def test_crowded_anchors_are_spread(spark):
    # One passage between different texts, in every document.
    rng = np.random.default_rng(1)
    passage = "the same sentence of some length stands in all of these documents"
    texts = ["".join(map(chr, rng.integers(97, 123, 60))) + passage + "".join(map(chr, rng.integers(97, 123, 60))) for _ in range(3000)]
    text = np.frombuffer("".join(texts).encode(), np.uint8)
    first, windows, hashes, doc = find_contexts(text, np.array([len(x) for x in texts]))
    anchors, counts = np.unique(hashes, return_counts=True)
    common = np.isin(hashes, anchors[counts > 1000])
    assert common.sum() >= 3000 and windows[common].max() > 1
    parted, sizes, _, is_cut = _part_crowds(first, windows, doc, common)
    assert sizes[is_cut].max() == 1 and sizes.sum() == windows.sum() and len(np.unique(parted)) == len(parted)
    content = _context_bytes(text, parted[is_cut], sizes[is_cut])[1]
    assert np.bincount(_task(mix(content), 8)).max() < 0.3 * is_cut.sum()
    check(spark, list(enumerate(texts)), crowd=1000)


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check(spark, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_maximal_repeats_have_all_places():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 14))).encode() for _ in range(12)]
    rows = np.array([list(x.ljust(14, b"\0")) for x in texts], np.uint8)
    found = {}
    for length, row, offset in maximal_repeats(rows, np.array([len(x) for x in texts]), 3):
        found[texts[row[0]][offset[0]:offset[0] + length]] = sorted(zip(row.tolist(), offset.tolist(), strict=True))
    places = {}
    for i, x in enumerate(texts):
        for a in range(len(x)):
            for b in range(a + 3, len(x) + 1):
                places.setdefault(x[a:b], []).append((i, a))

    def is_maximal(text, where):
        left = {texts[i][a - 1:a] if a else (i, a) for i, a in where}
        right = {texts[i][a + len(text):a + len(text) + 1] or (i, a) for i, a in where}
        return len(where) > 1 and len(left) > 1 and len(right) > 1

    assert found == {x: where for x, where in places.items() if is_maximal(x, where)}
