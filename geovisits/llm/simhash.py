"""Near-duplicate documents by SimHash fingerprints and pigeonring search.

A document's fingerprint has 64 bits; a bit is 1 if it is set in more than
half of the hashes of the document's word shingles. Documents link when
their fingerprints differ in few bits, and links are followed transitively.

Links are found exactly and without comparing all fingerprints. The 64 bits
are cut into one segment more than the bits that may differ, arranged as a
ring. If two fingerprints are within the limit, then from some segment on
every chain of consecutive segments stays within its share of the limit:
no difference in the first segment, at most one bit in the first two, two
in the first three, and so on. So the first segment and the second one,
with up to one bit changed, serve as the key under which fingerprints meet;
longer chains prune what meets there, and the full distance decides.

Equal fingerprints are compared once, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.groups import comparison_groups, spanning_links, spread
from geovisits.operators.components import connected_components
from geovisits.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 250_000


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links,
    including the document itself; the row with ``doc_id = component_id``
    stands for its group. Words are what white space separates, in lower
    case (A to Z only). A text with fewer words than a shingle is one
    shingle; a null, empty or blank text has fingerprint zero and links like
    any other. Rows without a ``doc_id`` get the component of their
    fingerprint; rows that repeat a ``doc_id`` are one document. Other
    columns are ignored.
    """
    prints = cut_lineage(fingerprints(documents, shingle_words))
    nodes = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    links = close_fingerprints(nodes.where(F.col("node").isNotNull()), max_bits)
    components = connected_components(links, "a", "b")
    groups = nodes.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, bits long")


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    docs: list[int] = []
    starts: list[int] = []
    for i, text in enumerate(texts):
        found = shingle_hashes((text.as_py() or "").encode(), shingle_words)
        if found:
            docs.append(i)
            starts.append(len(hashes))
            hashes += found
        if hashes and (len(hashes) >= HASHES_AT_ONCE or i == len(texts) - 1):
            out[docs] = _majority_bits(np.array(hashes, np.uint64), np.array(starts))
            hashes, docs, starts = [], [], []
    if hashes:
        out[docs] = _majority_bits(np.array(hashes, np.uint64), np.array(starts))
    return out.view(np.int64)


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of every shingle of ``text``, repeats included, words joined by one space."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: 1 - shingle_words or None].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    return [digest(joined[start:end], HASH_SEED) for start, end in spans]


def _majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit number per run of ``hashes``: the bits set in more than half of the run."""
    each = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    counts = np.add.reduceat(each, starts, axis=0, dtype=np.int32)
    rows = np.diff(np.append(starts, len(hashes)))
    return np.packbits(2 * counts > rows[:, None], axis=1, bitorder="little").view("<u8").ravel()


def close_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` that connect the nodes whose ``bits`` differ in at most ``max_bits`` places.

    ``nodes`` has distinct ``bits`` and a ``node`` id each. All links within
    a group of fingerprints that meet under one key are found, but they are
    returned as one pair per node, node and smallest node reachable in the
    group, so groups of copies don't grow into all pairs.
    """
    segments = max_bits + 1
    if segments < 2:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    spans = list(zip(edges, edges[1:], strict=False))
    chains = [[_mask(spans, range(i, i + length)) for length in range(2, segments)] for i in range(segments)]

    def keys(i: int) -> str:
        low, high = spans[(i + 1) % segments]
        own = f"(bits & {_signed(_mask(spans, range(i, i + 2)))}L)"
        places = ", ".join(map(str, range(low, high)))
        # Of two fingerprints that differ in one bit of the second segment,
        # the one with a 0 there meets the other by setting it.
        changed = f"transform(filter(array({places}), b -> getbit(bits, b) = 0), b -> {own} | shiftleft(1L, b))"
        return f"transform(concat(array({own}), {changed}), k -> named_struct('segment', {i}, 'key', k))"

    every = ", ".join(keys(i) for i in range(segments))
    rows = spread(nodes).select("node", "bits", F.expr(f"explode(concat({every}))").alias("at")).select(
        "at.segment", "at.key", "node", "bits"
    )
    groups = comparison_groups(rows, ["segment", "key"], "node").select("segment", "members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            node = members.flatten().field("node").to_numpy(zero_copy_only=False)
            bits = members.flatten().field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            found = []
            for segment, start, end in zip(
                batch.column("segment").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True
            ):
                a, b = _links_within(bits[start:end], chains[segment], max_bits)
                found.append((node[start:end][a], node[start:end][b]))
            a, b = (np.concatenate(x) if found else np.empty(0, np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def _mask(spans: list[tuple[int, int]], segments: range) -> int:
    mask = 0
    for i in segments:
        low, high = spans[i % len(spans)]
        mask |= (1 << high) - (1 << low)
    return mask


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(bits: np.ndarray, chains: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links among the fingerprints of one group; chains of 2, 3, ... segments prune first."""
    a, b = np.triu_indices(len(bits), 1)
    for allowed, mask in enumerate(chains, 1):
        near = np.bitwise_count((bits[a] ^ bits[b]) & np.uint64(mask)) <= allowed
        a, b = a[near], b[near]
    near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
    return spanning_links(a[near], b[near], len(bits))
