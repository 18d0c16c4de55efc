"""Near duplicates and components against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from pitwall.llm.components import connected_components
from pitwall.llm.near_dedup import drop_near_copies, find_near_copies, signatures

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def invented(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return words


def similarity(x, y):
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (x.lower().split(), y.lower().split()))
    return sum((x & y).values()) / sum((x | y).values())


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    return group


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(200, 260)] + [(61, 60), (60, 61), (7, 7), (None, 3)]
    links += [(RNG.randrange(300, 400), RNG.randrange(300, 400)) for _ in range(70)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == smallest_reachable({n for x in real for n in x}, real)


def test_signatures_estimate_similarity():
    base = invented(300)
    texts = [" ".join(base), " ".join(edited(base, 6)), " ".join(base * 2), "one", "", None, "w " * 500]
    found = signatures(pa.array(texts * 2))
    assert (found[:7] == found[7:]).all() and not found[4:6].any() and (found[[0, 1, 2, 3, 6]] != 0).all()
    for i, j in ((0, 1), (0, 2)):
        assert abs((found[i] == found[j]).mean() - similarity(texts[i], texts[j])) < 0.2


def test_groups_against_brute_force(spark):
    texts = []
    for _ in range(25):
        base = invented(RNG.randint(60, 400))
        texts += [" ".join(edited(base, k)) for k in (0, 1, 1, 2, 40)]
    texts += ["Same words here", "same  words here", "a", "A", "", None, " ", "w " * 30_000, "w " * 30_000, invented(1)[0]]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id int, key string")
    real = [i for i, t in enumerate(texts) if (t or "").strip()]
    links = [(i, j) for i in real for j in real if i < j and similarity(texts[i], texts[j]) >= 0.8]
    expected = smallest_reachable(range(len(texts)), links)
    found = {r.doc_id: r.group_id for r in find_near_copies(docs).collect()}
    wrong = [i for i in expected if found[i] != expected[i]]
    assert len(found) == len(texts) and not wrong
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert drop_near_copies(docs.limit(0)).count() == 0
    assert np.all([expected[i] == i for i in range(len(texts)) if i not in real])


def test_pairs_inside_a_family_of_texts(spark):
    # All texts follow one template and are too different to be copies, but for pairs of them.
    base, places = invented(500), list(range(500))
    texts = []
    for _ in range(150):
        RNG.shuffle(places)
        own = list(base)
        for i in places[:4]:
            own[i] = RNG.choice(WORDS)
        for changed in (places[4:8], places[8:12]):
            text = list(own)
            for i in changed:
                text[i] = RNG.choice(WORDS)
            texts.append(" ".join(text))
    RNG.shuffle(texts)
    texts += texts[:20]
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = []
    for i, x in enumerate(shingles):
        for j in range(i):
            shared = len(x & shingles[j])
            if shared >= 0.8 * (len(x) + len(shingles[j]) - shared):
                links.append((i, j))
    expected = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in find_near_copies(docs).collect()}
    assert len(set(expected.values())) > 100 and found == expected
