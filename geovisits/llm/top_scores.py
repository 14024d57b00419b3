"""Exact top-k search by inner product with distributed histogram selection.

Every query is scored against every candidate, in blocks. First only the
score at which a query's list of k ends is looked for: tasks count scores in
bins, the counts are added up, and the bin that holds the k-th best score is
cut into finer bins until it is a single value. Then one more pass keeps
what reaches that value, at most k rows per query and task, and ranks it.
Scores are integers, so the bound is exact and ties are seen as such.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geovisits.llm.vectors import to_matrix, vector_width
from geovisits.session import new_output_dir

TOP = 5
SCALE = 256
QUERY_BLOCK = 4096
BINS = 1024
SCORES_AT_ONCE = 2_000_000
EXACT_FLOAT = 2**53
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class QueryBlock:
    """Queries with the interval ``low <= score < high`` being looked at, in bins of ``width``."""

    ids: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    width: np.ndarray
    needed: np.ndarray


def top_scores(queries: DataFrame, candidates: DataFrame, top: int = TOP, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``top`` candidates of every query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as
    ``floor(256 * x)``; the score is the integer inner product, exact while it
    fits a 64-bit number. Ties go to the smaller ``vec_id``. A query is not
    its own candidate. Rows without an id, null vectors and vectors with null
    or non-finite components take no part; shorter vectors end in zeros. A
    repeated query id is answered once.

    Queries are taken ``query_block`` at a time, so what a task is sent has a
    fixed size; each block's answers are stored before the next one starts.
    """
    spark = candidates.sparkSession
    queries = queries.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    candidates = candidates.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    width = max(vector_width(queries), vector_width(candidates))
    blocks = -(-queries.count() // query_block)
    largest = candidates.mapInArrow(_largest_norm(width), "norm double").agg(F.max("norm")).first()[0]
    if not blocks or largest is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = new_output_dir(spark, "top-scores")
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        _answer(block, candidates, top, width, largest).write.mode("append").parquet(out)
    return spark.read.schema(RESULT_SCHEMA).parquet(out)


def _answer(queries: DataFrame, candidates: DataFrame, top: int, width: int, largest: float) -> DataFrame:
    context = candidates.sparkSession.sparkContext
    table = queries.toArrow().combine_chunks()
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("embedding").combine_chunks()
    rows, matrix = to_matrix(vectors if isinstance(vectors, pa.Array) else vectors.chunk(0), width)
    matrix = quantise(matrix)
    # No score is beyond the product of the lengths of its vectors.
    reach = np.minimum(2.0**62, np.ceil(np.linalg.norm(matrix, axis=1) * largest) + 1).astype(np.int64)
    block = QueryBlock(ids[rows], matrix, -reach, reach, -(-2 * reach // BINS), np.full(len(rows), top))
    while len(rows):
        found = _kth_bins(candidates, context.broadcast(block), width)
        # A query with fewer candidates than it needs has no k-th score: its
        # interval closes and its lower end lets every score pass.
        low, high, needed = block.low.copy(), block.low.copy(), block.needed.copy()
        for row in found.toLocalIterator():  # one row per query of the block
            query = row["query"]
            low[query] += row["bin"] * block.width[query]
            high[query] = min(block.high[query], low[query] + block.width[query])
            needed[query] -= row["above"]
        done = (block.width == 1).all()
        block = QueryBlock(block.ids, block.matrix, low, high, np.maximum(1, -(-block.width // BINS)), needed)
        if done:
            break
    shared = context.broadcast(block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.mapInArrow(_reaching(shared, top, width), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def _kth_bins(candidates: DataFrame, shared: Broadcast, width: int) -> DataFrame:
    """Per query, the bin with its k-th best score and the number of scores above that bin."""
    downward = Window.partitionBy("query").orderBy(F.desc("bin"))
    return (
        candidates.mapInArrow(_histograms(shared, width), "query int, needed int, bin long, n long")
        .groupBy("query", "needed", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(downward) - F.col("n"))
        .where((F.col("above") < F.col("needed")) & (F.col("above") + F.col("n") >= F.col("needed")))
    )


def quantise(matrix: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * matrix)


def _largest_norm(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = to_matrix(batch.column("embedding"), width)
            if len(matrix):
                norm = np.linalg.norm(quantise(matrix), axis=1).max()
                yield pa.RecordBatch.from_arrays([pa.array([float(norm)])], ["norm"])

    return run


def _scores(
    batches: Iterator[pa.RecordBatch], block: QueryBlock, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(candidate ids, scores, allowed)`` for some candidates at a time; scores have a row per query."""
    at_once = max(1, SCORES_AT_ONCE // max(1, len(block.ids)))
    whole = np.abs(block.matrix).max(initial=0)
    for batch in batches:
        rows, matrix = to_matrix(batch.column("embedding"), width)
        ids, matrix = batch.column("vec_id").to_numpy()[rows], quantise(matrix)
        exact = whole * np.abs(matrix).max(initial=0) * width < EXACT_FLOAT
        for start in range(0, len(ids), at_once):
            part = matrix[start : start + at_once].T
            found = block.matrix @ part if exact else _whole(block.matrix) @ _whole(part)
            chosen = ids[start : start + at_once]
            yield chosen, found.astype(np.int64), block.ids[:, None] != chosen


def _whole(matrix: np.ndarray) -> np.ndarray:
    return np.clip(matrix, -(2.0**62), 2.0**62).astype(np.int64)


def _histograms(shared: Broadcast, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        counts = np.zeros((len(block.ids), BINS), np.int64)
        for _, scores, allowed in _scores(batches, block, width):
            place = (scores - block.low[:, None]) // block.width[:, None]
            query, at = np.nonzero(allowed & (place >= 0) & (scores < block.high[:, None]))
            counts += np.bincount(query * BINS + place[query, at], minlength=counts.size).reshape(counts.shape)
        # Bins below the k-th best score of this task can't hold the k-th best of all.
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < block.needed[:, None]))
        columns = [query.astype(np.int32), block.needed[query].astype(np.int32), place, counts[query, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "needed", "bin", "n"])

    return run


def _reaching(shared: Broadcast, top: int, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        kept = [np.empty(0, np.int64)] * 3
        for ids, scores, allowed in _scores(batches, block, width):
            query, at = np.nonzero(allowed & (scores >= block.low[:, None]))
            found = [query, ids[at], scores[query, at]]
            kept = _best([np.concatenate(pair) for pair in zip(kept, found, strict=True)], top)
        columns = [block.ids[kept[0]], *kept[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _best(rows: list[np.ndarray], top: int) -> list[np.ndarray]:
    """The ``top`` rows of each query by falling score, then rising id."""
    query, ids, scores = rows
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[rank < top]
    return [column[order] for column in rows]
