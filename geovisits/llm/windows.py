"""Packing documents into training windows without padding.

Which documents share a window is decided on the histogram of document
lengths, whose size doesn't depend on the number of documents. Shallow
combinations, up to three lengths that fill a window or a half, a quarter,
... of it exactly, are the candidates. Non-negative least squares finds how
often to repeat each so that together they use up the histogram; the repeats
are rounded to what is there, and combinations that are still possible take
more.

The filled parts are laid end to end, large ones first, so none crosses the
end of a window. What is left is packed greedily behind them, and the document
that reaches a window's end is cut there. Fewer tokens than a window remain at
the end. They fill windows whose lengths are powers of two, which need no
padding either.

A document finds its place by its length and its number among the documents
of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.running import total_before
from geovisits.llm.tokens import encode_documents, ids_crc32, share_tokenizer
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage, number_rows

WINDOW_TOKENS = 2048
END_ID = 1
FIT_STEPS = 100
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@dataclass(frozen=True)
class WindowPlan:
    """Where documents lie when all windows are laid end to end; entries are sorted by ``length`` and ``first``.

    Entry i takes the documents of ``length[i]`` numbered from ``first[i]`` on
    and puts them at ``start[i]`` and every ``stride[i]`` tokens behind it.
    Windows have ``size`` tokens up to ``edges[0]``; from there on, ``edges``
    lists where the last ones start and end.
    """

    length: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stride: np.ndarray
    edges: np.ndarray
    size: int

    def places(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Where the documents with these lengths and numbers start."""
        entry = np.searchsorted(self.length << 40 | self.first, length << 40 | number, "right") - 1
        return self.start[entry] + (number - self.first[entry]) * self.stride[entry]

    def cut(self, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """``(window, offset, length)`` of each piece of a document that starts at ``start``."""
        full, end = int(self.edges[0]), start + length
        while start < end:
            if start < full:
                window, offset = divmod(start, self.size)
                stop = start - offset + self.size
            else:
                after = int(np.searchsorted(self.edges, start, "right"))
                window, offset = full // self.size + after - 1, start - int(self.edges[after - 1])
                stop = int(self.edges[after])
            taken = min(end, stop) - start
            yield window, offset, taken
            start += taken


def pack_windows(
    documents: DataFrame, window_tokens: int = WINDOW_TOKENS, end_id: int = END_ID, tokenizer_path: str | None = None
) -> DataFrame:
    """One row per piece of a document, with its place in a training window.

    Every document is encoded and gets an end token. Returns ``doc_id, start``
    (its document's tokens before the piece), ``length, ids_crc32, doc_tokens,
    sequence_id, offset``. Every window is full or holds a power of two of
    tokens. Null and empty texts are a single end token; rows that repeat a
    ``doc_id`` or have none are packed like any other. An empty table gives an
    empty result; other columns are ignored.
    """
    pieces = number_rows(_encode(documents, window_tokens, end_id, tokenizer_path), "_row")
    counts = np.zeros(window_tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    ones = pieces.drop("ids").withColumn("_one", F.lit(1).cast("long"))
    numbered = total_before(ones, ["length"], ["doc_id", "start"], "_one", "_number", ["_row"])
    placed = cut_lineage(_place(numbered, plan_windows(counts, window_tokens)))
    whole = placed.where(F.col("ids_crc32").isNotNull())
    cut = placed.where(F.col("ids_crc32").isNull()).drop("ids_crc32")
    own_ids = F.substring("ids", (4 * F.col("_ahead") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    cut = pieces.select("_row", "ids").join(broadcast_if_small(cut), "_row").withColumn("ids_crc32", F.crc32(own_ids))
    return whole.select(COLUMNS).unionByName(cut.select(COLUMNS))


def _encode(documents: DataFrame, size: int, end_id: int, tokenizer_path: str | None) -> DataFrame:
    """The documents in pieces of at most ``size`` tokens, with their ids where a piece may be cut further."""
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_path)
    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64()] * 5 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            encoded = encode_documents(texts, tokenizer.value, end_id)
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                for start in range(0, len(ids), size):
                    own = ids[start : start + size]
                    kept = own.astype("<u4").tobytes() if len(own) < size else None
                    rows.append((doc_id, start, len(own), len(ids), ids_crc32(own), kept))
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, schema)


def combinations(counts: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` tokens with one to three of the lengths in ``counts``, longest first, padded with 0."""
    there = counts > 0
    there[0] = True
    second, third = np.flatnonzero(there[: size // 2 + 1]), np.flatnonzero(there[: size // 3 + 1])
    b, c = (x.ravel() for x in np.meshgrid(second, third, indexing="ij"))
    a = size - b - c
    kept = (a >= b) & (b >= c) & there[a]
    return np.stack([a, b, c], axis=1)[kept]


def fit_repeats(lengths: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to repeat each combination so that their documents come closest to ``counts`` in squares.

    Every factor and count is non-negative, so multiplying each repeat by the
    ratio of what is wanted to what is made never leaves the allowed range
    and never makes the fit worse.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    target = wanted[lengths].sum(axis=1)
    repeats = np.full(len(lengths), wanted.sum() / max(1, 3 * len(lengths)))
    for _ in range(steps):
        made = np.zeros(len(wanted))
        for slot in lengths.T:
            made += np.bincount(slot, repeats, len(wanted))
        made[0] = 0
        repeats *= target / np.maximum(made[lengths].sum(axis=1), 1e-12)
    return repeats


def plan_windows(counts: np.ndarray, size: int) -> WindowPlan:
    """Places for ``counts[n]`` documents of every length ``n`` up to ``size``."""
    parts = [size]
    while parts[-1] % 2 == 0:
        parts.append(parts[-1] // 2)
    lengths = np.concatenate([combinations(counts, part) for part in parts])
    repeats = fit_repeats(lengths, counts)
    order = np.argsort(-repeats, kind="stable")
    left, taken = counts.copy(), np.zeros_like(counts)
    used: dict[int, list[tuple[int, list[int], list[int]]]] = {part: [] for part in parts}
    for wanted in (np.rint(repeats).astype(np.int64), np.full(len(repeats), counts.sum())):
        possible = order[(wanted[order] > 0) & ((left[lengths[order]] > 0) | (lengths[order] == 0)).all(axis=1)]
        for own, most in zip(lengths[possible].tolist(), wanted[possible].tolist(), strict=True):
            own = [n for n in own if n]
            repeat = min(most, *(int(left[n]) // own.count(n) for n in own))
            if repeat:
                firsts = []
                for n in own:
                    firsts.append(int(taken[n]))
                    taken[n] += repeat
                    left[n] -= repeat
                used[sum(own)].append((repeat, own, firsts))
    entries = []
    end = 0
    for part, filled in used.items():
        for repeat, own, firsts in filled:
            offset = 0
            for n, first in zip(own, firsts, strict=True):
                entries.append((n, first, end + offset, part))
                offset += n
            end += repeat * part
    for n in np.flatnonzero(left)[::-1].tolist():
        entries.append((n, int(taken[n]), end, n))
        end += n * int(left[n])
    full = end - end % size
    powers = [1 << bit for bit in range(size.bit_length(), -1, -1) if (end - full) >> bit & 1]
    columns = np.array(sorted(entries), np.int64).reshape(-1, 4).T
    return WindowPlan(*columns, full + np.cumsum([0, *powers]), size)


def _place(pieces: DataFrame, plan: WindowPlan) -> DataFrame:
    """Adds places; a piece that is cut gives several rows with ``_ahead``, its tokens before the row, and no checksum."""
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    names = ["_row", "doc_id", "start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset", "_ahead"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            place = plan.places(length, number)
            window, offset = np.divmod(place, plan.size)
            whole = (offset + length <= plan.size) & (place + length <= plan.edges[0])
            kept = [batch.column(c).filter(pa.array(whole)) for c in names[:6]]
            places = [window[whole], offset[whole], np.zeros(whole.sum(), np.int64)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, places)], names)
            rows = []
            for piece, start in zip(batch.filter(pa.array(~whole)).to_pylist(), place[~whole].tolist(), strict=True):
                ahead = 0
                for window, offset, taken in plan.cut(start, piece["length"]):
                    crc = piece["ids_crc32"] if taken == piece["length"] else None
                    rows.append((piece["_row"], piece["doc_id"], piece["start"] + ahead, taken, piece["doc_tokens"], crc, window, offset, ahead))
                    ahead += taken
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return pieces.mapInArrow(run, ", ".join(f"{name} long" for name in names))
