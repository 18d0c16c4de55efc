"""Runs of repeated words against a search of all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from pitwall.llm.periodic_runs import find_runs
from pitwall.llm.recompression import Grammar


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    repeated = {i for start, period, end in runs for i in range(start + period, end)}
    return [(start, end - start, period) for start, period, end in runs], " ".join(
        x for i, x in enumerate(words) if i not in repeated)


def test_equals_search_of_all_periods(spark):
    draw = random.Random(3)
    texts = [None, "", " \n ", "one", "a a a a a", " a a a a a a", "a\x00 é a\x00 é a\x00 é a\x00\té", "b " * 40_000]
    for _ in range(400):
        unit = [draw.choice("ab") for _ in range(draw.randint(1, 9))]
        words = [draw.choice("abc") for _ in range(draw.randint(0, 40))] + unit * draw.randint(1, 7)
        words += [draw.choice("ab") for _ in range(draw.randint(0, 60))]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, texts[9], 1), (9, texts[9], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    known = {text: expected(text) for text in texts if text is None or len(text) < 1000}
    known[texts[7]] = [(0, 40_000, 1)], "b"
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(((i, *known[text]) for i, text, _ in rows), key=str)


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_extensions_equal_plain_comparison():
    random_letters = np.random.default_rng(5)
    for kinds in (1, 2, 5):
        letters = np.append(np.resize(random_letters.integers(0, kinds, 700), 2000), kinds)
        a, b = random_letters.integers(0, len(letters), (2, 300))
        a, b = a[a != b], b[a != b]
        plain = [next(i for i in range(len(letters)) if letters[x + i] != letters[y + i]) for x, y in zip(a, b)]
        assert Grammar(letters).extend(a, b).tolist() == plain
