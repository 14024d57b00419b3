"""Near-duplicate vectors against comparing all of them."""

import numpy as np

from geovisits.llm import cosine

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def _expected(ids, matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = ids.copy()
    while True:
        lower = np.where(near, label[None, :], ids.max()).min(axis=1)
        if np.array_equal(lower, label):
            return near.sum(axis=1) - 1, label
        label = lower


def test_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 16))
    noise = rng.uniform(0, 0.06, 900)[:, None] * rng.standard_normal((900, 16))
    matrix = np.vstack([centres[rng.integers(0, 150, 900)] + noise, centres[:3].repeat(100, axis=0), centres[:5] * 3])
    matrix = matrix.astype(np.float32).astype(float)
    ids = rng.permutation(len(matrix)).astype(np.int64)
    rows = [(int(i), v.tolist(), "") for i, v in zip(ids, matrix)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(5000 + i, v, "") for i, v in enumerate(odd)] + [(None, rows[0][1], "")]
    got = {r.vec_id: r for r in cosine.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    links, components = _expected(ids, matrix)
    found = np.array([got[i].n_links for i in ids.tolist()])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([got[i].component_id == c for i, c in zip(ids.tolist(), components.tolist())]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(5000, 5006))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(2)
    a = rng.standard_normal((1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal((1500, 32))
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * side
    rows = [(i, v.tolist(), "") for i, v in enumerate(np.vstack([a, b]))]
    got = cosine.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert got.where("vec_id >= 1500 and component_id = vec_id - 1500").count() >= 0.98 * 1500


def test_no_vectors(spark):
    assert cosine.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
