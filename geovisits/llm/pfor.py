"""Patched frame-of-reference files of token ids.

Ids are stored in blocks of 1,024. A block keeps its minimum and, for each
id, the difference to it in as many bits as nearly all of them need; the
few larger ones are exceptions, listed with their place. An index at the
end of the file holds where each block starts, so any range of ids can be
read without the rest, and where each document starts.

Layout, little-endian: blocks (packed 64-bit words, exception places as
16-bit, exception differences as 32-bit numbers), then per block its start
(64-bit), minimum (32-bit), width (8-bit) and number of exceptions
(16-bit), then per document whether it has an id (8-bit), its id (64-bit)
and its first token's place (64-bit), then the numbers of blocks, documents
and ids (64-bit) and the magic ``PFORIDS1``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 1024
LANES = 64
BLOCKS_AT_ONCE = 32  # few enough to stay in a core's cache while they are packed
PACKED_SHARE = 0.98
MAGIC = b"PFORIDS1"


def encode(doc_ids: Sequence[int | None], documents: Sequence[np.ndarray], packed_share: float = PACKED_SHARE) -> bytes:
    """A file with the ids of ``documents`` one after another."""
    ids = np.concatenate([np.empty(0, "<u4"), *documents]).astype(np.uint32)
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.full(blocks * BLOCK - len(ids), ids[-1] if blocks else 0, np.uint32)])
    values = padded.reshape(blocks, BLOCK)
    lowest = values.min(axis=1) if blocks else np.empty(0, np.uint32)
    values = values - lowest[:, None]
    at = min(BLOCK - 1, int(packed_share * BLOCK))
    usual = np.partition(values, at, axis=1)[:, at] if blocks else np.empty(0, np.uint32)
    width = np.ceil(np.log2(usual.astype(float) + 1)).astype(np.uint8)
    outside = values > ((1 << width.astype(np.int64)) - 1).astype(np.uint32)[:, None]
    packed: list[bytes] = [b""] * blocks
    for bits, rows in _same_width(width):
        inside = np.where(outside[rows], np.uint32(0), values[rows]).astype(np.uint64)
        for row, words in zip(rows, _pack(inside, bits), strict=True):
            places = np.flatnonzero(outside[row])
            packed[row] = words.tobytes() + places.astype("<u2").tobytes() + values[row, places].astype("<u4").tobytes()
    starts = np.cumsum([0, *map(len, packed)])[:-1] if blocks else np.empty(0)
    sizes = np.array([len(d) for d in documents], np.int64)
    footer = [
        starts.astype("<u8"),
        lowest.astype("<u4"),
        width,
        outside.sum(axis=1).astype("<u2"),
        np.array([d is not None for d in doc_ids], np.uint8),
        np.array([d or 0 for d in doc_ids], "<i8"),
        (np.cumsum(sizes) - sizes).astype("<u8"),
        np.array([blocks, len(documents), len(ids)], "<u8"),
    ]
    return b"".join([*packed, *(x.tobytes() for x in footer), MAGIC])


def decode(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The document ids and each document's token ids of a file made by ``encode``."""
    if data[-8:] != MAGIC:
        raise ValueError("not a complete token id file")
    blocks, documents, total = (int(n) for n in np.frombuffer(data, "<u8", 3, len(data) - 32))
    at = len(data) - 32 - 17 * documents - 15 * blocks
    fields = []
    for kind, n in (("<u8", blocks), ("<u4", blocks), ("u1", blocks), ("<u2", blocks), ("u1", documents), ("<i8", documents), ("<u8", documents)):
        fields.append(np.frombuffer(data, kind, n, at))
        at += fields[-1].nbytes
    starts, lowest, width, exceptions, has_id, doc_ids, first = fields
    values = np.empty((blocks, BLOCK), np.uint64)
    for bits, rows in _same_width(width):
        words = [np.frombuffer(data, "<u8", BLOCK // LANES * bits, int(starts[r])) for r in rows]
        values[rows] = _unpack(np.stack(words), bits)
    for row in np.flatnonzero(exceptions):
        n, start = int(exceptions[row]), int(starts[row]) + BLOCK // 8 * int(width[row])
        values[row, np.frombuffer(data, "<u2", n, start)] = np.frombuffer(data, "<u4", n, start + 2 * n)
    ids = (values + lowest[:, None]).astype("<u4").ravel()[:total]
    names = [int(i) if there else None for i, there in zip(doc_ids, has_id, strict=True)]
    return names, np.split(ids, first[1:].astype(np.int64)) if documents else []


def _same_width(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(bits, blocks)``: some blocks packed in the same number of bits."""
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        for at in range(0, len(rows), BLOCKS_AT_ONCE):
            yield int(bits), rows[at : at + BLOCKS_AT_ONCE]


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 1,024 numbers below ``2 ** bits`` as rows of 64-bit words; 64 numbers take ``bits`` words."""
    lanes = values.reshape(len(values), BLOCK // LANES, LANES)
    words = np.zeros((len(values), BLOCK // LANES, bits), np.uint64)
    for lane in range(LANES if bits else 0):
        word, shift = divmod(lane * bits, 64)
        words[..., word] |= lanes[..., lane] << np.uint64(shift)
        if shift + bits > 64:
            words[..., word + 1] |= lanes[..., lane] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, bits: int) -> np.ndarray:
    words = words.reshape(len(words), BLOCK // LANES, bits)
    lanes = np.zeros((len(words), BLOCK // LANES, LANES), np.uint64)
    for lane in range(LANES if bits else 0):
        word, shift = divmod(lane * bits, 64)
        lanes[..., lane] = words[..., word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[..., lane] |= words[..., word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << bits) - 1)).reshape(len(words), BLOCK)
