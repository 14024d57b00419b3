"""Compressing vectors to one code per part, with codebooks learned from all vectors.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its position's codebook. Codebooks start from the first
vectors and are refined in rounds: every part is assigned to its nearest
entry, and every entry moves to the mean of its parts.

Most parts are never compared with an entry one by one. Tasks put the parts
of a few thousand vectors into metric trees by the anchors hierarchy: from
the middle out, points gather around anchors far from each other, the
anchors' balls are joined pairwise up to the root, and large ones are
divided further in the same way. Every ball keeps the sum and number of its
points. In a round, a ball takes over its parent's list of entries and drops
those too far away to be nearest to any of its points. Once a single entry
is left, the whole ball goes to it, by its sum and number alone. The trees
are built once, stored, and used in every round.

All numbers are integers, so the result doesn't depend on how vectors are
dealt out to tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geovisits.session import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
TREE_ROWS = 4096
LEAF_POINTS = 64
# Distances are rounded in their last digits; a ball drops an entry only if it is farther by more than this.
SLACK = 1e-6


@dataclass(frozen=True)
class BallTree:
    """Distinct parts in tree order and the balls over them, parents first.

    Ball ``i`` holds the points from ``start[i]`` to ``end[i]``. Its children
    are ``child[i]``, or -1 for a leaf. ``weight`` tells how many vectors
    have a point, ``point_of`` which point a vector has.
    """

    points: np.ndarray
    weight: np.ndarray
    point_of: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    count: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    keep: Sequence[str] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> DataFrame:
    """``vec_id``, the columns ``keep``, ``code``, ``error`` and ``codebooks_sha256`` of every usable vector.

    A component x counts as the integer ``floor(scale * x)``. ``code`` has two
    hex digits per part, ``error`` is the squared distance between the vector
    and what its code stands for, and ``codebooks_sha256`` identifies the
    codebooks. Parts go to the nearest entry, ties to the one with the lower
    number. Codebooks start with the ``entries`` vectors of smallest
    ``vec_id`` (all, if fewer); an entry without parts stays as it is.

    Null vectors and vectors with a null or non-finite component are left
    out, and no usable vector gives an empty result. Vectors that are shorter
    than the longest one, or whose length isn't a multiple of ``parts``, end
    in zeros. Rows that repeat a ``vec_id`` are vectors of their own. Exact
    while squared distances stay below 2**53.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"entries must be from 1 to 256 for two hex digits, got {entries}")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = vectors.where(_usable(F.col("embedding"))).select("vec_id", *keep, whole.alias("_vector"))
    width = usable.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = max(1, -(-width // parts)) * parts
    first = usable.select("vec_id", "_vector").orderBy(F.asc_nulls_last("vec_id"), "_vector").limit(entries).collect()
    books = np.zeros((parts, len(first), width // parts), np.int64)
    for entry, row in enumerate(first):
        books[:, entry] = np.array([*row["_vector"], *[0] * (width - len(row["_vector"]))]).reshape(parts, -1)
    forest = cut_lineage(_plant(usable, parts, width))
    for _ in range(rounds):
        books = _refine(forest, books)
    return _encode(forest, books)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite


def _plant(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per few thousand vectors: their other columns and a tree for each part."""
    names = [c for c in vectors.columns if c != "_vector"]
    fields = ", ".join(f"`{c}`: {vectors.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TREE_ROWS):
                batch = whole.slice(at, TREE_ROWS)
                matrix = np.zeros((batch.num_rows, width), np.int64)
                for row, vector in zip(matrix, batch.column("_vector"), strict=True):
                    row[: len(vector)] = vector.values.to_numpy()
                trees = [build_tree(part) for part in np.split(matrix, parts, axis=1)]
                members = pa.StructArray.from_arrays([batch.column(c) for c in names], names)
                members = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)
                yield pa.RecordBatch.from_arrays([members, pa.array([pickle.dumps(trees)])], ["members", "trees"])

    return vectors.mapInArrow(run, f"members array<struct<{fields}>>, trees binary")


def _refine(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round. Tasks add up their own trees; the driver gets one number per entry and component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    sums[part] += owned_totals(tree, books[part])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "n"])

    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for slot, n in forest.select("trees").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        sums.flat[slot] = n
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def _encode(forest: DataFrame, books: np.ndarray) -> DataFrame:
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, trees in zip(batch.column("members"), batch.column("trees"), strict=True):
                codes = np.zeros((len(members), len(books)), np.uint8)
                error = np.zeros(len(members), np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    entry = nearest_entries(tree, books[part])
                    away = ((tree.points - books[part][entry]) ** 2).sum(axis=1)
                    codes[:, part] = entry[tree.point_of]
                    error += away[tree.point_of]
                text = codes.tobytes().hex()
                digits = 2 * len(books)
                code = [text[i : i + digits] for i in range(0, len(text), digits)]
                rows = members.values
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(code), pa.array(error)], [*names, "code", "error"])

    kept = forest.schema["members"].dataType.elementType
    names = kept.names
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return forest.mapInArrow(run, f"{fields}, code string, error long").withColumn("codebooks_sha256", F.lit(digest))


def build_tree(vectors: np.ndarray) -> BallTree:
    """The anchors hierarchy over the rows of ``vectors``."""
    points, point_of, weight = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
    order: list[np.ndarray] = []
    balls: list[tuple] = []

    def lay_out(ball: tuple) -> int:
        center, radius, total, count, below = ball
        place, start = len(balls), sum(map(len, order))
        balls.append(())
        if isinstance(below, tuple):
            children = [lay_out(b) for b in below]
        else:
            children = [-1, -1]
            order.append(below)
        balls[place] = (center, radius, total, count, start, sum(map(len, order)), children)
        return place

    lay_out(_gather(points, weight, np.arange(len(points))))
    places = np.concatenate(order)
    rank = np.empty(len(places), np.int64)
    rank[places] = np.arange(len(places))
    columns = [np.array(column) for column in zip(*balls, strict=True)]
    return BallTree(points[places], weight[places], rank[point_of.ravel()], *columns)


def _gather(points: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple:
    """A ball over some points: ``(center, radius, sum, count, below)``; below are two balls or the points' rows."""
    own = points[rows]
    away = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    if len(rows) <= LEAF_POINTS or not away.any():
        count = int(weight[rows].sum())
        total = (own * weight[rows, None]).sum(axis=0)
        center = total / count
        return center, np.sqrt(((own - center) ** 2).sum(axis=1)).max(), total, count, rows
    anchors, owner = [0], np.zeros(len(rows), np.int64)
    for new in range(1, int(np.ceil(np.sqrt(len(rows))))):
        far = int(away.argmax())
        if away[far] == 0:
            break
        # A point nearer to its anchor than half the way to the new one can't change over.
        gaps = np.sqrt(((own[anchors] - own[far]) ** 2).sum(axis=1))
        near = np.flatnonzero(away > gaps[owner] / 2)
        there = np.sqrt(((own[near] - own[far]) ** 2).sum(axis=1))
        moved = near[there < away[near]]
        away[moved] = there[there < away[near]]
        owner[moved] = new
        anchors.append(far)
    return _join_balls([_gather(points, weight, rows[owner == i]) for i in range(len(anchors))])


def _join_balls(balls: list[tuple]) -> tuple:
    """Join the two balls that fit the smallest common ball until one is left."""
    centers = np.array([b[0] for b in balls])
    radii = np.array([b[1] for b in balls])
    size = np.sqrt(((centers[:, None] - centers) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        one, other = balls[a], balls[b]
        total, count = one[2] + other[2], one[3] + other[3]
        center = total / count
        radius = max(np.sqrt(((center - ball[0]) ** 2).sum()) + ball[1] for ball in (one, other))
        balls[a] = (center, radius, total, count, (one, other))
        centers[a], radii[a] = center, radius
        gone = np.isinf(size[a])
        size[a] = size[:, a] = np.where(gone, np.inf, np.sqrt(((centers - center) ** 2).sum(axis=1)) + radii + radius)
        size[a, a] = np.inf
        size[b] = size[:, b] = np.inf
        last = a
    return balls[last]


def _owners(tree: BallTree, book: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
    """``(ball, entry)`` for balls that belong to one entry and ``(leaf, entries of its points)`` for the others."""
    # An entry that repeats an earlier one never wins a tie.
    may = np.zeros(len(book), bool)
    may[np.unique(book, axis=0, return_index=True)[1]] = True
    balls, lists = np.array([0]), may[None]
    while len(balls):
        away = np.sqrt(((tree.center[balls, None] - book) ** 2).sum(axis=2))
        away[~lists] = np.inf
        lists = away <= (away.min(axis=1) + 2 * tree.radius[balls] + SLACK)[:, None]
        lists &= np.isfinite(away)
        owned = lists.sum(axis=1) == 1
        yield from zip(balls[owned].tolist(), lists[owned].argmax(axis=1).tolist(), strict=True)
        leaf = ~owned & (tree.child[balls, 0] < 0)
        for ball, candidates in zip(balls[leaf].tolist(), lists[leaf], strict=True):
            left = np.flatnonzero(candidates)
            own = tree.points[tree.start[ball] : tree.end[ball]]
            yield ball, left[((own[:, None] - book[left]) ** 2).sum(axis=2).argmin(axis=1)]
        inner = ~owned & ~leaf
        balls, lists = tree.child[balls[inner]].ravel(), np.repeat(lists[inner], 2, axis=0)


def owned_totals(tree: BallTree, book: np.ndarray) -> np.ndarray:
    """For every entry the sum of the parts nearest to it, and behind it their number."""
    totals = np.zeros((len(book), book.shape[1] + 1), np.int64)
    for ball, entry in _owners(tree, book):
        if isinstance(entry, int):
            totals[entry, :-1] += tree.total[ball]
            totals[entry, -1] += tree.count[ball]
        else:
            own = slice(tree.start[ball], tree.end[ball])
            weight = tree.weight[own, None]
            np.add.at(totals, entry, np.hstack([tree.points[own] * weight, weight]))
    return totals


def nearest_entries(tree: BallTree, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each of the tree's points."""
    nearest = np.empty(len(tree.points), np.int64)
    for ball, entry in _owners(tree, book):
        nearest[tree.start[ball] : tree.end[ball]] = entry
    return nearest
