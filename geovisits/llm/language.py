"""Language identification with language-bitmask n-gram filters.

For every language a Bloom filter holds the byte n-grams that are typical
of it. The filters are stored bit-sliced: one array of masks in which bit i
belongs to language i, so a single lookup per hash returns all languages
that contain an n-gram. A text gets, per language, the number of its
n-grams found there. A filter also answers yes for some n-grams it never
got; the share of its bits that are set tells how often, and the counts are
corrected for it before the largest one decides.

The filters are built by Spark jobs over a sample of labelled documents and
reach the tasks as one array of fixed size, whatever the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
NGRAM_BYTES = 5
FILTER_BITS = 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SAMPLE_DOCUMENTS = 2000
MIN_RATE = 2e-6
TYPICAL_SHARE = 0.25
MASK_LANGUAGES = 64
BYTES_AT_ONCE = 2_000_000

# Digits, punctuation and control characters carry no language; they all become spaces.
_PLAIN = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``masks[g][slot]`` has a bit per language of the g-th 64 ``languages``."""

    languages: list[str]
    masks: list[np.ndarray]

    def false_rates(self) -> np.ndarray:
        """Per language, the chance that its filter claims an n-gram it never got."""
        filled = [
            np.mean(self.masks[i // MASK_LANGUAGES] >> np.uint64(i % MASK_LANGUAGES) & np.uint64(1))
            for i in range(len(self.languages))
        ]
        return np.array(filled) ** len(MULTIPLIERS)


def train_filters(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters from ``text`` and ``lang`` of labelled documents.

    At most about ``sample_documents`` different texts of a language are read,
    chosen by a hash, each once however many documents have it. An n-gram enters a language's filter if
    it is frequent enough there and not several times as frequent in another
    language. Rows whose text or language is null are ignored.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = (
        labelled.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("count"), F.count_distinct(F.xxhash64("text")).alias("texts"))
        .orderBy(F.desc("count"), "lang")
        .collect()
    )
    languages = [r["lang"] for r in counts]
    masks = [np.zeros(1 << FILTER_BITS, np.uint64) for _ in range(0, len(languages), MASK_LANGUAGES)]
    if not languages:
        return LanguageFilters(languages, masks)
    spark = labelled.sparkSession
    shares = spark.createDataFrame(
        [(i, r["lang"], min(1.0, sample_documents / r["texts"])) for i, r in enumerate(counts)],
        "language int, lang string, share double",
    )
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn).select("language", "text").distinct()
    grams = (
        sample.mapInArrow(_count_ngrams, "language int, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = grams.groupBy("language").agg(F.sum("n").alias("total"))
    rates = grams.join(F.broadcast(totals), "language").withColumn("rate", F.col("n") / F.col("total"))
    typical = (
        rates.where((F.col("rate") >= MIN_RATE) & (F.col("n") > 1))
        .groupBy("gram")
        .agg(F.collect_list(F.struct("language", "rate")).alias("found"), F.max("rate").alias("highest"))
        .select("gram", F.explode("found").alias("found"), "highest")
        .where(F.col("found.rate") >= TYPICAL_SHARE * F.col("highest"))
        .select("gram", "found.language")
    )
    slots = typical.mapInArrow(_ngram_slots, "slot int, part int, mask long")
    for row in slots.groupBy("slot", "part").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
        masks[row["part"]][row["slot"]] = row["mask"] % (1 << 64)
    return LanguageFilters(languages, masks)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)``, one row per row of ``documents``, from ``text`` alone.

    ``score`` is the best language's share of the corrected counts, from 0
    to 1. A text that is null or has no letter is ``und`` with score 0, as
    is every text if no language was learned; a text with letters but no
    known n-gram gets the most frequent language with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _identify(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows of ``documents`` whose language can be told, with all columns.

    If no language was learned, these are the rows whose text has a letter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            if shared.value.languages:
                kept = [name != UNDETERMINED for name in _identify(texts, shared.value)[0]]
            else:
                kept = [_has_letter(text.as_py()) for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _ngrams(text: str) -> np.ndarray:
    """Every n-gram of the lower-cased text as a number; letters and spaces only."""
    plain = text.lower().encode().translate(_PLAIN)
    data = np.frombuffer(b" " + b" ".join(plain.split()) + b" ", np.uint8)
    n = len(data) - NGRAM_BYTES + 1
    if n < 1:
        return np.empty(0, np.uint64)
    grams = data[:n].astype(np.uint64)
    for i in range(1, NGRAM_BYTES):
        grams |= data[i : n + i].astype(np.uint64) << np.uint64(8 * i)
    return grams


def _slots(grams: np.ndarray, multiplier: int) -> np.ndarray:
    return (grams * np.uint64(multiplier)) >> np.uint64(64 - FILTER_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch.column("language").to_numpy()
        texts = batch.column("text")
        for code in np.unique(language):
            rows = np.flatnonzero(language == code)
            for at in range(0, len(rows), 500):
                grams = np.concatenate([_ngrams(texts[int(i)].as_py()) for i in rows[at : at + 500]])
                found, n = np.unique(grams, return_counts=True)
                columns = [np.full(len(found), code, np.int32), found.astype(np.int64), n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["language", "gram", "n"])


def _ngram_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = batch.column("gram").to_numpy().astype(np.uint64)
        language = batch.column("language").to_numpy()
        mask = (np.uint64(1) << (language % MASK_LANGUAGES).astype(np.uint64)).view(np.int64)
        for multiplier in MULTIPLIERS:
            columns = [_slots(grams, multiplier).astype(np.int32), language // MASK_LANGUAGES, mask]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "part", "mask"])


def _identify(texts: pa.Array, filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    names = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    false_rates = filters.false_rates() if filters.languages else None
    pending: list[tuple[int, np.ndarray]] = []

    def decide() -> None:
        rows = [i for i, _ in pending]
        sizes = np.array([len(g) for _, g in pending])
        grams = np.concatenate([g for _, g in pending])
        hits = np.empty((len(rows), len(filters.languages)))
        starts = np.cumsum(sizes) - sizes
        for part, masks in enumerate(filters.masks):
            found = masks[_slots(grams, MULTIPLIERS[0])]
            for multiplier in MULTIPLIERS[1:]:
                found &= masks[_slots(grams, multiplier)]
            for i in range(part * MASK_LANGUAGES, min(len(filters.languages), (part + 1) * MASK_LANGUAGES)):
                bit = (found >> np.uint64(i % MASK_LANGUAGES)).astype(np.uint8) & 1
                hits[:, i] = np.add.reduceat(bit, starts, dtype=np.int64)
        expected = sizes[:, None] * false_rates
        corrected = np.maximum(0, (hits - expected) / np.maximum(1e-9, 1 - false_rates))
        best = corrected.argmax(axis=1)
        total = corrected.sum(axis=1)
        top = corrected[np.arange(len(rows)), best]
        scores[rows] = np.divide(top, total, out=np.zeros(len(rows)), where=total > 0)
        for row, language in zip(rows, best.tolist(), strict=True):
            names[row] = filters.languages[language]
        pending.clear()

    held = 0
    for i, value in enumerate(texts):
        text = value.as_py()
        if not filters.languages or not _has_letter(text):
            continue
        grams = _ngrams(text)
        if not len(grams):
            names[i] = filters.languages[0]
            continue
        pending.append((i, grams))
        held += len(grams)
        if held > BYTES_AT_ONCE:
            decide()
            held = 0
    if pending:
        decide()
    return names, scores
