"""Connected components of a graph held as an edge table.

Two steps alternate, each one aggregate and one join over the edges. In the
first, every node hangs its larger neighbours on the smallest node it
knows; in the second, every node hangs itself and its smaller neighbours on
the smallest of them. Both keep the components as they are and only lower
the ends of edges, so the loop ends, without a limit on its rounds, when a
round leaves the edges unchanged. By then each component is a star around
its smallest node. The rounds grow with the logarithm of a chain's length
in practice (a randomly numbered chain of 2,000 nodes takes about ten) and
with its square at worst.

Each round's edges are checkpointed to the shared checkpoint folder, so
the plan stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge; component = smallest node id.

    Edges are taken as undirected; self-loops, repeats and edges with a null
    end are ignored.
    """
    links = edges.select(
        F.greatest(F.col(src), F.col(dst)).alias("high"), F.least(F.col(src), F.col(dst)).alias("low")
    ).where(F.col(src) != F.col(dst))
    links = cut_lineage(links.distinct())
    state = _state(links)
    while True:
        links = cut_lineage(_hang_on_lowest(links))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _hang_on_lowest(links: DataFrame) -> DataFrame:
    """One round over ``(high, low)`` edges.

    A hub has many edges, but both joins have one row per key on their right
    side, so adaptive execution can split a hub's edges over several tasks.
    """
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    lifted = (
        links.join(lowest.withColumnRenamed("high", "low"), "low", "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )
    lowest = lifted.groupBy("high").agg(F.min("low").alias("lowest"))
    others = lifted.join(lowest, "high").where(F.col("low") != F.col("lowest"))
    return (
        others.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        .unionByName(lowest.withColumnRenamed("lowest", "low"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
