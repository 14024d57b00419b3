"""Vector compression: trees against direct comparison, whole runs against a plain version, odd rows."""

import hashlib
import math

import numpy as np
import pytest

from geovisits.llm import part_codes


def _nearest(points, book):
    return ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("spread", [3, 40, 2000])
def test_trees_give_what_direct_comparison_gives(spread):
    rng = np.random.default_rng(spread)
    vectors = np.concatenate([rng.integers(-spread, spread, (3000, 4)), np.full((500, 4), 7)])
    book = rng.integers(-spread, spread, (64, 4))
    book[9] = book[40]  # equal entries: the first one wins
    tree = part_codes.build_tree(vectors)
    nearest = _nearest(vectors, book)
    assert (part_codes.nearest_entries(tree, book)[tree.point_of] == nearest).all()
    expected = np.zeros((64, 5), np.int64)
    np.add.at(expected, nearest, np.hstack([vectors, np.ones((len(vectors), 1), np.int64)]))
    assert (part_codes.owned_totals(tree, book) == expected).all()


def test_balls_hold_their_points_and_sums():
    vectors = np.random.default_rng(1).integers(-50, 50, (2000, 4))
    tree = part_codes.build_tree(vectors)
    assert tree.count[0] == 2000 and len(tree.radius) > 20
    for ball in range(len(tree.radius)):
        own = slice(tree.start[ball], tree.end[ball])
        assert (tree.total[ball] == (tree.points[own] * tree.weight[own, None]).sum(axis=0)).all()
        away = np.sqrt(((tree.points[own] - tree.center[ball]) ** 2).sum(axis=1))
        assert away.max() <= tree.radius[ball] + 1e-6


def _plain(rows, parts, entries, rounds):
    """The same compression, each part compared with each entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    matrix = np.array([[math.floor(256 * np.float64(np.float32(x))) for x in r[1]] for r in kept])
    pieces = np.split(matrix, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            nearest = _nearest(piece, book)
            for e in set(nearest.tolist()):
                own = piece[nearest == e]
                book[e] = own.sum(axis=0) // len(own)
    codes = np.stack([_nearest(p, b) for p, b in zip(pieces, books)], axis=1)
    error = sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(pieces, books, codes.T))
    text = ",".join(str(x) for b in books for x in b.ravel())
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {(r[0], r[2], bytes(c.tolist()).hex(), int(e), digest) for r, c, e in zip(kept, codes, error)}


def test_compression_equals_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 8)], i % 3 or None, "x") for i in range(400)]
    rows += [(1000 + i, rows[3][1], 7, "copy") for i in range(150)]
    rows += [(-1, None, 1, "x"), (-2, [0.1] * 7 + [None], 1, "x"), (-3, [math.nan] * 8, 1, "x"), (-4, [math.inf] * 8, 1, "x")]
    schema = "vec_id long, embedding array<float>, label int, code string"
    table = spark.createDataFrame(rows, schema).repartition(5)
    got = part_codes.compress_vectors(table, ["label"], parts=4, entries=16)
    assert {tuple(r) for r in got.collect()} == _plain(rows, 4, 16, 2)


def test_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None), (2, [None])]):
        assert part_codes.compress_vectors(spark.createDataFrame(rows, schema)).collect() == []


def test_fewer_vectors_than_entries_are_kept_exactly(spark):
    rows = [(i, [i / 4, -i / 8, 0.0]) for i in range(5)]
    got = part_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2)
    assert {r.error for r in got.collect()} == {0}
