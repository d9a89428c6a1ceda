"""Vector links against all cosines."""

import math

import numpy as np
import pytest

from tiffin.llm import vectors


def expected(rows):
    """Links and smallest reachable id by id, from all pairs."""
    usable = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = {k: [j for j, y in usable.items() if len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.95]
              for k, x in usable.items()}
    least = {k: k for k, _ in rows}
    while (lower := {k: min(least[j] for j in linked.get(k, [k])) for k in least}) != least:
        least = lower
    return {k: (len(linked.get(k, [k])) - 1, least[k], least[k] == k) for k in least}


@pytest.mark.parametrize("block", [60, 1 << 13])
def test_links_match_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    random = np.random.default_rng(5)
    spots = random.normal(size=(12, 24))
    spots /= np.linalg.norm(spots, axis=1)[:, None]
    # Made-up vectors: a dense group, spots with wide and narrow spread, and noise.
    near = spots[random.integers(0, 12, 500)] + random.normal(size=(500, 24)) * random.choice([0.01, 0.04, 0.05], (500, 1))
    dense = spots[0] + random.normal(size=(300, 24)) * 0.01
    rows = [(k, v.tolist()) for k, v in enumerate([*near, *dense, *random.normal(size=(200, 24))])]
    found = vectors.link_vectors(table("vec_id long, embedding array<double>, label int, node int, vector int",
                                       [(*row, 1, 2, 3) for row in rows]))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == expected(rows)


def test_odd_vectors(table):
    # Made-up rows: equal, scaled, opposite, empty, unusable and shorter vectors, huge and tiny numbers.
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 4.0]), (4, [-1.0, -2.0]), (5, []), (6, None), (7, [0.0, 0.0]), (8, [1.0, None]),
            (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, [1.0]), (12, [1e-200, 2e-200]), (13, [1e200, 2e200]), (14, [0.0, -0.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(table("vec_id long, embedding array<double>", rows)).collect()}
    same = {1, 2, 3, 12, 13}
    assert found == {k: (4, 1) if k in same else (0, k) for k, _ in rows}


def test_repeated_and_null_ids_and_no_rows(table):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [0.0, 1.0]), (None, None)]
    found = sorted((tuple(r) for r in vectors.link_vectors(table(schema, rows)).collect()), key=repr)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (None, 0, None, True)], key=repr)
    assert vectors.link_vectors(table(schema, [])).collect() == []
    assert vectors.link_vectors(table(schema, [(3, None)])).collect() == [(3, 0, 3, True)]
