"""Vector links against all pairs in numpy."""

from __future__ import annotations

import numpy as np

from pitwall.llm import similar_vectors
from pitwall.llm.similar_vectors import link_vectors


def brute_force(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    return links


def test_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 32))
    x = np.concatenate([centres, centres[:60] + 0.3 * rng.standard_normal((60, 32)),
                        centres[0] + 0.1 * rng.standard_normal((200, 32)), np.repeat(centres[1:2], 30, axis=0)])
    x = x.astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(len(x) + i, v, "b") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string")
    found = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert len(found) == len(rows)
    links = brute_force(x)
    counts = np.array([found[i].n_links for i in range(len(x))])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.99 * links.sum()
    groups = np.arange(len(x))
    for _ in range(20):
        groups = np.minimum(groups, np.where(links, groups[None, :], len(x)).min(axis=1))
    assert np.mean([found[i].component_id == groups[i] for i in range(len(x))]) > 0.99
    assert all(found[len(x) + i].n_links == 0 and found[len(x) + i].kept for i in range(len(odd)))
    assert link_vectors(vectors.limit(0)).count() == 0
