"""Links between similar vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketlake.llm.vector_links import similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def _near(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    """A random vector at a given cosine from a unit vector."""
    other = rng.normal(size=len(vector))
    other -= other @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def _vectors(dims: int) -> list[tuple]:
    """Made-up vectors: pairs around the least cosine, a tight group, a loose one and a chain."""
    rng = np.random.default_rng(dims)
    unit = lambda: (x := rng.normal(size=dims)) / np.linalg.norm(x)
    found = []
    for _ in range(60):
        first = unit()
        found += [first, _near(rng, first, rng.choice([0.925, 0.935, 0.95, 0.99]))]
    centre = unit()
    found += [_near(rng, centre, 0.995) for _ in range(150)]
    centre = unit()
    found += [_near(rng, centre, 0.965) for _ in range(80)]
    found.append(unit())
    for _ in range(8):
        found.append(_near(rng, found[-1] / np.linalg.norm(found[-1]), 0.94))
    found += [found[0]] * 3 + [found[5] * 1e-150, found[6] * 7.5]
    rows = [(f * rng.choice([1.0, 3.0]), int(rng.integers(1, 3)) if rng.random() < 0.1 else 1)
            for f in found]
    return [(int(i), v.tolist(), label) for i, (v, label) in
            zip(rng.permutation(len(rows)) * 7, rows, strict=True)]


def _expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([r[1] for r in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(linked, component, ids.max() + 1).min(axis=1))
        if (lower == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component, strict=True)}
        component = lower


@pytest.mark.parametrize("dims", [3, 64])
def test_links_equal_all_pairs(spark, dims):
    rows = _vectors(dims)
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    expected = _expected(rows)
    assert found.keys() == expected.keys()
    assert all(found[i].n_links <= n for i, (n, _) in expected.items())
    missed = sum(n - found[i].n_links for i, (n, _) in expected.items())
    assert missed <= 0.01 * sum(n for n, _ in expected.values())
    same = sum(found[i].component_id == c and found[i].kept == (i == c) for i, (_, c) in expected.items())
    assert same >= 0.99 * len(rows)


def test_odd_vectors_link_with_nothing(spark):
    one, none = [1.0, 0.0, 2.0], float("nan")
    rows = [(1, one, 1), (2, one, 1), (2, one, 1), (3, one, None), (None, one, 1), (4, None, 1), (5, [], 1),
            (6, [0.0] * 3, 1), (7, [1.0, None, 2.0], 1), (8, [1.0, none, 2.0], 1),
            (9, [float("inf"), 0.0, 2.0], 1), (10, [1.0, 0.0, 2.0, 0.0], 1), (11, one, 2)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found.collect()) == [
        (0, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False),
        *[(i, 0, i, True) for i in range(3, 12)]]
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
