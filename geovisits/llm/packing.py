"""Packing documents into training sequences of a fixed length.

Which documents share a sequence is planned on the histogram of piece
lengths, whose size doesn't depend on the number of documents. All patterns
of up to three lengths that fill a sequence exactly are candidates. How
often each is used is fitted to the histogram by non-negative least
squares, then rounded to what is there. What the rounding leaves over is
packed best-fit, longest pieces first, also on the histogram. Pieces then
look up their place by their length and their number among the pieces of
that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.running import total_before
from geovisits.llm.tokens import encode_documents, ids_crc32, share_tokenizer
from geovisits.session import cut_lineage

SEQUENCE_TOKENS = 1024
FIT_STEPS = 300
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class PackingPlan:
    """Where pieces go: one entry per slot of a pattern, sorted by ``length`` and ``first``.

    The entry takes the pieces of ``length`` numbered from ``first`` on and
    puts them into the sequences from ``sequence`` on, one each, at ``offset``.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def pack_documents(
    documents: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Every document is encoded and gets an end token. Documents that fit into
    a sequence stay whole; a longer one is cut into full sequences and a
    shorter first piece. Returns ``doc_id, piece, start`` (its document's
    tokens before the piece), ``length, ids_crc32, sequence_id, offset``.
    Null and empty texts are a single end token; rows that repeat a
    ``doc_id`` or have none are packed like any other.
    """
    pieces = cut_lineage(cut_documents(documents, sequence_tokens, tokenizer_path))
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, sequence_tokens)
    numbered = total_before(pieces.withColumn("one", F.lit(1).cast("long")), ["length"], ["doc_id", "piece"], "one", "number")
    return place_pieces(numbered.drop("one"), plan)


def cut_documents(documents: DataFrame, sequence_tokens: int, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of every document, without places."""
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_documents(texts, tokenizer.value), strict=True):
                first = len(ids) % sequence_tokens or sequence_tokens
                edges = [0, *range(first, len(ids) + 1, sequence_tokens)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, piece, start, end - start, ids_crc32(ids[start:end])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, PIECE_SCHEMA)


def plan_packing(counts: np.ndarray, size: int) -> PackingPlan:
    """A plan that places ``counts[n]`` pieces of every length ``n`` into sequences of ``size`` tokens."""
    counts = counts.copy()
    patterns = exact_patterns(size)
    repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
    used: list[tuple[int, tuple[int, ...]]] = []
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths = tuple(int(n) for n in patterns[i] if n)
        there = min(counts[n] // lengths.count(n) for n in set(lengths))
        repeat = int(min(repeats[i], there))
        if repeat:
            used.append((repeat, lengths))
            for n in lengths:
                counts[n] -= repeat
    used += best_fit(counts, size)
    return _plan(used)


def exact_patterns(size: int) -> np.ndarray:
    """All ways to fill ``size`` tokens with one to three pieces, a row each, longest first, padded with 0."""
    second = np.arange(size // 2 + 1)
    third = np.arange(size // 3 + 1)
    b, c = (x.ravel() for x in np.meshgrid(second, third, indexing="ij"))
    a = size - b - c
    return np.stack([a, b, c], axis=1)[(a >= b) & (b >= c)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats of the patterns whose pieces come closest to ``counts`` in squares.

    Accelerated projected gradient steps. A pattern touches three lengths,
    so a step costs three look-ups per pattern.
    """
    wanted = counts.astype(float)
    wanted[0] = 0

    def pieces(x: np.ndarray) -> np.ndarray:
        made = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(wanted))
        made[0] = 0
        return made

    def scores(error: np.ndarray) -> np.ndarray:
        return error[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = scores(pieces(probe / np.linalg.norm(probe)))
    step = 1 / (1.1 * np.linalg.norm(probe))
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        moved = np.maximum(0, ahead - step * scores(pieces(ahead) - wanted))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - x)
        x, momentum = moved, following
    return x


def best_fit(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit packing, longest pieces first, of all pieces of a length at once.

    Returns ``(repeat, lengths)`` patterns.
    """
    done: list[tuple[int, tuple[int, ...]]] = []
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            space = min((s for s, sequences in room.items() if s >= length and sequences), default=None)
            if space is None:
                each = size // length
                for repeat, pieces in ((left // each, each), (1, left % each)):
                    if repeat and pieces:
                        room[size - pieces * length].append((repeat, (length,) * pieces))
                break
            repeat, lengths = room[space].pop()
            taken = min(repeat, left)
            if repeat > taken:
                room[space].append((repeat - taken, lengths))
            room[space - length].append((taken, (*lengths, length)))
            left -= taken
        done += room.pop(0, [])
    return done + [sequences for same_space in room.values() for sequences in same_space]


def _plan(used: list[tuple[int, tuple[int, ...]]]) -> PackingPlan:
    taken: dict[int, int] = defaultdict(int)
    entries = []
    sequence = 0
    for repeat, lengths in used:
        offset = 0
        for length in lengths:
            entries.append((length, taken[length], sequence, offset))
            taken[length] += repeat
            offset += length
        sequence += repeat
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return PackingPlan(*columns, sequences=sequence)


def place_pieces(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``; ``number`` counts the pieces of a length from 0."""
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    columns = PIECE_SCHEMA.replace(" long", "").replace(" int", "").split(", ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        starts = np.searchsorted(plan.length, np.arange(plan.length.max(initial=0) + 2))
        order = plan.length << 40 | plan.first
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            entry = np.searchsorted(order, length << 40 | number, "right") - 1
            assert (entry >= starts[length]).all()
            places = [plan.sequence[entry] + number - plan.first[entry], plan.offset[entry]]
            arrays = [*map(batch.column, columns), *map(pa.array, places)]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    return pieces.mapInArrow(run, f"{PIECE_SCHEMA}, sequence_id long, offset long")
