"""Mixing sources to target weights with a curriculum over training time.

Every source has a weight, which sets how many words of it the whole
training run takes, and a schedule, which says when: its weight at time t
(0 at the start, 1 at the end) is ``weight * (1 + tilt * (1 - 2t))``. A
source with a positive tilt is met mostly early, one with a negative tilt
mostly late. The integral of the schedule is the source's cumulative demand
for words; where a document lies in its source's stream of words, the
inverse of that integral gives the time at which the document is due. The
mix is the documents sorted by that time.

Only DataFrame operations are used. Per source there is one row of totals;
documents of one source, however many, are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geovisits.llm.running import total_before
from geovisits.operators.skew import broadcast_if_small
from geovisits.session import cut_lineage, number_rows

WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (0.5, 0.0, -0.5)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_PLACES = 500_000


def mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """What the mix takes of each document, one row per row of ``documents``.

    Sources in code point order, null last, get ``weights`` and ``tilts`` in
    turn. The targets share the number of words of all documents by weight,
    but none exceeds ``max_passes`` times its source; what that leaves over
    goes to the other sources by weight.

    Returns ``doc_id, source, size`` (words; 0 for a null text),
    ``source_size``, ``target`` (words of the source), ``taken`` (words of
    the document, repeats counted) and ``passes``, an array with
    ``position`` (training time from 0 to 1) and ``words`` for each time the
    document is used. Documents follow in hash order until the target is
    met; the last one is taken in part. An empty document takes no words and
    has no pass. Reruns give the same rows; rows that repeat a ``doc_id``
    are documents of their own.
    """
    return _plan(documents, [], weights, tilts, max_passes)


def _plan(
    documents: DataFrame,
    ties: Sequence[str],
    weights: Sequence[float] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """``mix_plan`` with the columns ``ties`` beside it; they order rows of the same id and size."""
    sizes = cut_lineage(
        documents.select(
            F.col("doc_id"),
            F.col("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            *ties,
        )
    )
    targets = broadcast_if_small(source_targets(sizes, weights, tilts, max_passes))
    streams = total_before(sizes, ["source"], ["doc_id", "size"], "size", "start", ties)
    planned = streams.join(
        targets, streams["source"].eqNullSafe(targets["of_source"])
    ).drop("of_source")
    demand = F.round("target").cast("long")
    begins = [F.col("start") + F.lit(n) * F.col("source_size") for n in range(max_passes)]
    passes = F.array(
        *(
            F.struct(
                _due(F.try_divide(begin, demand), F.col("tilt")).alias("position"),
                F.greatest(F.lit(0), F.least(F.col("size"), demand - begin)).cast("long").alias("words"),
            )
            for begin in begins
        )
    )
    return planned.withColumn("passes", F.filter(passes, lambda p: p["words"] > 0)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"),
        "passes",
        *ties,
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float], tilts: Sequence[float], max_passes: int
) -> DataFrame:
    """``of_source, source_size, target, tilt``: one row per source.

    A source below its limit gets ``level * weight``; the common level
    follows from the sources sorted by how soon they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("_place", place).select(
        F.col("source").alias("of_source"),
        "source_size",
        (F.lit(float(max_passes)) * F.col("source_size")).alias("_limit"),
        _in_turn(weights, F.col("_place")).alias("_weight"),
        _in_turn(tilts, F.col("_place")).alias("tilt"),
    )
    soonest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("of_source"))
    everything = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    onward = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this one were at their limit;
    # the right number of them is the one that makes the level highest.
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onward)
    return (
        ranked.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "of_source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"), "tilt"
        )
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``documents``.

    A document appears once for each pass that takes at least half of its
    words, so none is cut. Documents that the mix doesn't take are left out.
    Rows that repeat a ``doc_id`` or have none are documents of their own.
    Other columns are kept as they are, whatever their names.
    """
    rows = number_rows(documents.select(F.struct("*").alias("document")), "row")
    texts = rows.select("document.doc_id", "document.source", "document.text", "row", F.xxhash64("document.text").alias("hash"))
    plan = _plan(texts, ["hash", "row"], **options)
    due = plan.select("row", F.explode("passes").alias("pass"), "size").where(2 * F.col("pass.words") >= F.col("size"))
    due = due.groupBy("row").agg(F.collect_list("pass.position").alias("positions"))
    return (
        rows.join(broadcast_if_small(due, BROADCAST_PLACES), "row")
        .select("document", F.explode("positions").alias("position"))
        .sort("position", "document.doc_id", F.xxhash64("document.text"))
        .select("document.*")
    )


def _in_turn(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, map(float, values))), (F.pmod(place, F.lit(len(values))) + 1).cast("int"))


def _due(share: Column, tilt: Column) -> Column:
    """The time by which the schedule has asked for ``share`` of the source's words.

    Solves ``t + tilt * (t - t * t) = share`` for t.
    """
    slope = 1 + tilt
    root = F.sqrt(F.greatest(F.lit(0.0), slope * slope - 4 * tilt * share))
    return F.coalesce(F.try_divide(2 * share, slope + root), F.lit(0.0))
