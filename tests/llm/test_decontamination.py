"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm import decontamination
from pitwall.llm.decontamination import drop_contaminated, find_passages, longest_matches

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for place in range(len(words) - size + 1):
                if words[place:place + size] == item[i:i + size]:
                    hit.update(range(place, place + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(4)

    def text(n, kinds="abcde"):
        return draw.choice([" ", ", "]).join(draw.choice(kinds) for _ in range(n))

    items = [(i, text(draw.randint(11, 40), "abcdefgh")) for i in range(30)]
    items += [(100, "Élan VITAL"), (9, "seldom"), (101, None), (102, "..."), (None, text(15)), (3, items[4][1]), (5, items[5][1])]
    items += [(200 + i, "the same ten words open each of all these items here " + text(3)) for i in range(5)]
    rows = [(0, None), (1, ""), (2, "?!"), (3, "a élan. vital b"), (4, "Élan"), (5, "SELDOM"), (5, "seldom seldom"), (None, items[0][1])]
    for i in range(10, 150):
        part = draw.choice(items)[1] or ""
        rows.append((i, f"{text(draw.randint(0, 30))} {part[draw.randint(0, 12):]}-{part.upper()} {text(draw.randint(0, 9))}"))
    rows.append((500, "a " * 50_000 + items[1][1]))
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, items int")
    return rows, items, docs, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_equals_search_for_every_window(spark, tables, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows, items, docs, benchmark = tables
    found = [(r.doc_id, r.n_words, [i for x in r.hits for i in range(x.start, x.stop)], r["items"])
             for r in find_passages(docs, benchmark).collect()]
    wanted = [(i, *expected(text, items)) for i, text in rows if i != 500]
    assert sorted((x for x in found if x[0] != 500), key=str) == sorted(wanted, key=str)
    assert [x[1] > 50_000 and "1" in x[3] for x in found if x[0] == 500] == [True]
    clean = {(i, n) for i, n, hit, _ in wanted if not hit}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {(r.doc_id, len(words_of(r.text))) for r in kept.collect()} == clean


def test_finds_passages_in_every_part_of_a_large_batch(spark, tables):
    _, items, _, benchmark = tables
    passage = items[1][1]
    size = len(words_of(passage))
    rows = [(i, "Filler, " * 100_000 + passage) for i in range(25)]  # 20 MB, more than is searched at a time
    found = find_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), benchmark.where("item_id = 1"))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.hits], r["items"]) for r in found.collect()) == [
        (i, 100_000 + size, [(100_000, 100_000 + size)], ["1"]) for i, _ in rows]


def test_longest_matches(spark, tables):
    _, items, _, benchmark = tables
    item = words_of(items[2][1])
    rows = [(7, "x " + " ".join(item[1:])), (6, "y " + " ".join(item[1:]) + " z"), (5, " ".join(item[:10]))]
    found = longest_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.where("item_id = 2")).collect()
    assert [tuple(r) for r in found] == [("2", 1, 6, len(item) - 1, " ".join(item[1:]))]


def test_empty_tables(spark, tables):
    _, _, docs, benchmark = tables
    assert find_passages(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert all(r.hits == [] and r["items"] == [] for r in find_passages(docs, benchmark.limit(0)).collect())
