"""Near-duplicate vectors by random-hyperplane hashing.

Every table of the hash has its own random hyperplanes; the sides a vector
lies on are its code there. Vectors that share a code in some table are
compared exactly. The number of hyperplanes follows from the number of
vectors, so that a code is shared by few unrelated ones, and the number of
tables from the wanted recall of pairs that just reach the threshold.

Equal vectors are compared once. A group of near copies is never written
out in pairs: tasks return each vector's number of links and one link that
keeps the group connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.llm.groups import comparison_groups, spanning_links, spread
from geovisits.llm.vectors import to_matrix, vector_width
from geovisits.operators.components import connected_components
from geovisits.session import cut_lineage

THRESHOLD = 0.9
RECALL = 0.995
CODE_ROWS = 64
SEED = 20_240


def hash_shape(vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """``(bits, tables)`` with which a pair at ``threshold`` is missed with a chance of ``1 - recall``."""
    bits = min(62, max(4, math.ceil(math.log2(max(1, vectors) / CODE_ROWS))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, (math.ceil(math.log(1 - recall) / math.log(1 - shared)) if shared < 1 else 1)


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``embeddings``.

    Two vectors link if their cosine in double precision is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest ``vec_id`` reachable
    over links, itself included; ``kept`` marks the row that stands for its
    component. Vectors that are null, zero or hold a null or non-finite
    component link with nothing, as do rows without an id. A vector shorter
    than others ends in zeros. Other columns, labels too, are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = rows.where(sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    nodes = cut_lineage(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    links = cut_lineage(linked_nodes(nodes, threshold, recall))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links, "node", "reached")
    found = (
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    alone = F.col("vec_id").isNull()
    return (
        rows.join(found, "embedding", "left")
        .select(
            "vec_id",
            F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            F.when(~alone, F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def linked_nodes(nodes: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Links among distinct vectors: ``node, reached, n_links``.

    ``nodes`` has ``node, embedding`` and ``copies``. A node has a row for each
    group in which it meets vectors linked to it: ``reached`` is the smallest
    node of the group connected with it, and ``n_links`` adds the copies of
    the linked vectors that it met in no earlier table.
    """
    width = vector_width(nodes)
    bits, tables = hash_shape(nodes.count(), threshold, recall)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(SEED).standard_normal((width, tables * bits))
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            _, matrix = to_matrix(batch.column("embedding"), width)
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps very long and short vectors in range
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            sides = (matrix @ planes > 0).reshape(-1, tables, bits)
            code = sides @ weights
            columns = [
                batch.column("node"),
                batch.column("copies"),
                pa.array([row.tobytes() for row in matrix], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * tables, code.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "unit", "codes"])

    coded = cut_lineage(spread(nodes, 2_000).mapInArrow(codes, "node long, copies long, unit binary, codes array<long>"))
    rows = coded.select("node", "copies", "unit", "codes", F.posexplode("codes").alias("table", "code"))
    groups = comparison_groups(rows, ["table", "code"], "node").select("table", "p", "q", "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            every = members.flatten()
            table, p, q = (batch.column(c).to_pylist() for c in ("table", "p", "q"))
            for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                found = _links_within(every.slice(start, end - start), table[i], p[i] == q[i], tables, threshold)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "reached", "n_links"])

    return groups.mapInArrow(compare, "node long, reached long, n_links long")


def _links_within(members: pa.StructArray, table: int, same_block: bool, tables: int, threshold: float) -> list[np.ndarray]:
    node, copies, block = (members.field(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "block"))
    unit = np.frombuffer(b"".join(members.field("unit").to_pylist())).reshape(len(node), -1)
    codes = members.field("codes").flatten().to_numpy(zero_copy_only=False).reshape(-1, tables)
    order = np.argsort(node)
    node, copies, block, unit, codes = (x[order] for x in (node, copies, block, unit, codes))
    a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    if not same_block:
        apart = block[a] != block[b]
        a, b = a[apart], b[apart]
    new = np.ones(len(a), bool)
    for earlier in range(table):
        new &= codes[a, earlier] != codes[b, earlier]
    links = np.zeros(len(node), np.int64)
    np.add.at(links, a[new], copies[b[new]])
    np.add.at(links, b[new], copies[a[new]])
    reached = np.arange(len(node))
    linked, root = spanning_links(a, b, len(node))
    reached[linked] = root
    useful = (links > 0) | (reached != np.arange(len(node)))
    return [node[useful], node[reached[useful]], links[useful]]
