"""Similar-people place recommendation over a table of visits.

Every operator here starts from *visit counts*: one row per (person,
place) with ``m``, the number of visit rows behind it. Reducing the visit
rows to that table first makes every later self-join work on distinct
pairs instead of on raw positions.

With V(a) the set of places person a visited and n(a) = |V(a)|:

* a is *eligible* when n(a) >= ``min_places``;
* b is *similar* to eligible a when s = |V(a) & V(b)| >= 1 and
  s / n(a) >= ``threshold`` (b itself need not be eligible);
* a is offered every place of a similar b that a has not visited, once
  per similar b, scored s / n(a).

``suggest_unvisited_rows`` gives the variant in which each visit row
counts, so repeat visits weigh in (see its docstring).

Similar pairs are found by *prefix filtering*, which is exact: if a needs
k shared places out of n(a), any b sharing k places shares one of a's
n(a) - k + 1 rarest places. Only those places are probed for partners,
so a popular place is rarely probed at all. Each row also carries its
person's places as a few words of bits, one bit per place hash. A bit that
only a has set stands for a place b never visited, so most pairs with too
little in common are dropped where they meet, before any shuffle. The rest
are checked against the full sets.

Every operator takes ``scope``: columns (such as ``month_start``) that
split the problem into independent recommenders computed side by side.
They join every key, so people of different scopes never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geovisits.operators.skew import salted_join
from geovisits.session import cut_lineage

THRESHOLD = 0.6
MIN_PLACES = 2


def visit_counts(visits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``(person_id, place_id, m, first_ts, last_ts)``, one row per visited place of a person."""
    return visits.groupBy(*scope, "person_id", "place_id").agg(
        F.count(F.lit(1)).alias("m"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _pairs(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return counts.select(*scope, "person_id", "place_id")


def place_totals(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``(person_id, n_places, visits)``: distinct places and visit rows per person."""
    return counts.groupBy(*scope, "person_id").agg(
        F.count(F.lit(1)).alias("n_places"), F.sum("m").cast("long").alias("visits")
    )


def person_place_counts(
    counts: DataFrame, min_places: int = MIN_PLACES, scope: Sequence[str] = ()
) -> DataFrame:
    """People with at least ``min_places`` distinct places, with their visit rows."""
    return place_totals(counts, scope).where(F.col("n_places") >= min_places)


def co_visits(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``(person_id, other_id, place_id, m, other_m)`` for two different people at one place.

    Both directions appear. Hot places are spread over several tasks.
    """
    scope = list(scope)
    mine = counts.select(*scope, "person_id", "place_id", "m")
    theirs = counts.select(
        *scope, F.col("person_id").alias("other_id"), "place_id", F.col("m").alias("other_m")
    )
    joined = salted_join(mine, theirs, scope + ["place_id"])
    return joined.where(F.col("person_id") != F.col("other_id"))


def shared_place_counts(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``(person_id, other_id, shared)`` for every ordered pair with a common place."""
    return (
        co_visits(counts, scope)
        .groupBy(*scope, "person_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )


def min_shared(n: Column, threshold: float) -> Column:
    """Smallest integer s >= 1 with s / n >= threshold, as the double comparison decides."""
    t = F.lit(threshold)
    guess = F.ceil(t * n)
    k = (
        F.when((guess - 1) / n >= t, guess - 1)
        .when(guess / n >= t, guess)
        .otherwise(guess + 1)
    )
    return F.greatest(k, F.lit(1)).cast("long")


# Words of 64 bits that stand for a person's places.
PLACE_BITS = [f"_bits{i}" for i in range(4)]


def _with_place_bits(pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``pairs`` with ``n_places`` and, in ``PLACE_BITS``, a bit for the hash of each of the person's places."""
    person = Window.partitionBy(*scope, "person_id")
    place = F.xxhash64("place_id")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(place, 6), F.lit(len(PLACE_BITS)))
    bits = {
        name: F.coalesce(F.bit_or(F.when(word == i, bit)).over(person), F.lit(0).cast("long"))
        for i, name in enumerate(PLACE_BITS)
    }
    return pairs.withColumns({"n_places": F.count(F.lit(1)).over(person)} | bits)


def candidate_partners(
    counts: DataFrame,
    threshold: float,
    min_places: int,
    scope: Sequence[str] = (),
    receivers: DataFrame | None = None,
) -> DataFrame:
    """``(person_id, other_id)`` pairs that may be similar; a superset of the similar pairs.

    Each eligible person probes only the n - k + 1 places that fewest
    people visited (ties by place id), where k = ``min_shared``. With
    ``receivers`` (a ``person_id`` column), only those people probe.
    """
    scope = list(scope)
    pairs = cut_lineage(_with_place_bits(_pairs(counts, scope), scope))
    popularity = pairs.groupBy(*scope, "place_id").agg(F.count(F.lit(1)).alias("_visitors"))
    probing = pairs.where(F.col("n_places") >= min_places)
    if receivers is not None:
        probing = probing.join(receivers, scope + ["person_id"], "left_semi")
    needed = min_shared(F.col("n_places"), threshold)
    rarest_first = Window.partitionBy(*scope, "person_id").orderBy("_visitors", "place_id")
    probes = (
        probing.join(popularity, scope + ["place_id"])
        .withColumn("_pos", F.row_number().over(rarest_first))
        .where(F.col("_pos") <= F.col("n_places") - needed + 1)
        .select(*scope, "person_id", "place_id", (F.col("n_places") - needed).alias("_may_miss"), *PLACE_BITS)
    )
    others = pairs.select(
        *scope, F.col("person_id").alias("other_id"), "place_id", *(F.col(c).alias(f"_other{c}") for c in PLACE_BITS)
    )
    found = salted_join(others, cut_lineage(probes), scope + ["place_id"])
    missed = sum(F.bit_count(F.col(c).bitwiseAND(F.bitwise_not(f"_other{c}"))) for c in PLACE_BITS)
    return (
        found.where((F.col("person_id") != F.col("other_id")) & (missed <= F.col("_may_miss")))
        .select(*scope, "person_id", "other_id")
        .distinct()
    )


def similar_people(
    counts: DataFrame,
    threshold: float = THRESHOLD,
    min_places: int = MIN_PLACES,
    scope: Sequence[str] = (),
    receivers: DataFrame | None = None,
) -> DataFrame:
    """``(person_id, other_id, shared, n_places, score)`` for every similar ordered pair.

    With ``receivers``, only pairs whose first person is one of them.
    """
    scope = list(scope)
    pairs = _pairs(counts, scope)
    candidates = candidate_partners(counts, threshold, min_places, scope, receivers)
    theirs = pairs.select(*scope, F.col("person_id").alias("other_id"), "place_id")
    shared = (
        candidates.join(pairs, scope + ["person_id"])
        .join(theirs, scope + ["other_id", "place_id"])
        .groupBy(*scope, "person_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    totals = place_totals(counts, scope).select(*scope, "person_id", "n_places")
    scored = shared.join(totals, scope + ["person_id"]).withColumn(
        "score", F.col("shared") / F.col("n_places")
    )
    return scored.where(F.col("score") >= F.lit(threshold)).select(
        *scope, "person_id", "other_id", "shared", "n_places", "score"
    )


def _unseen_places_of_partners(
    pairs_ab: DataFrame, counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Places of each ``other_id`` that ``person_id`` has not visited, per (a, b) pair.

    There are many more such places than pairs. So each pair gets both
    people's places as arrays, and no place is shuffled once it is found.
    """
    scope = list(scope)
    places = counts.groupBy(*scope, "person_id").agg(F.collect_list("place_id").alias("_mine"))
    theirs = places.select(*scope, F.col("person_id").alias("other_id"), F.col("_mine").alias("_theirs"))
    # Someone similar to very many people is a hot key here; adaptive
    # execution splits it, since the pairs side can be divided freely.
    # Pairs leave this join sorted by b, so b's repeated array compresses well.
    both = pairs_ab.join(theirs, scope + ["other_id"]).join(places, scope + ["person_id"])
    return both.select(*pairs_ab.columns, F.explode(F.array_except("_theirs", "_mine")).alias("place_id"))


def unfamiliar_places(
    counts: DataFrame, min_places: int = MIN_PLACES, scope: Sequence[str] = ()
) -> DataFrame:
    """``(person_id, other_id, place_id)``: b's places a never visited, for co-visiting pairs.

    Covers every ordered pair with a common place where a is eligible.
    """
    scope = list(scope)
    eligible = person_place_counts(counts, min_places, scope).select(*scope, "person_id")
    pairs = shared_place_counts(counts, scope).join(eligible, scope + ["person_id"], "left_semi")
    unseen = _unseen_places_of_partners(pairs.select(*scope, "person_id", "other_id"), counts, scope)
    return unseen.select(*scope, "person_id", "other_id", "place_id")


def suggest_unvisited(
    counts: DataFrame,
    threshold: float = THRESHOLD,
    min_places: int = MIN_PLACES,
    scope: Sequence[str] = (),
    receivers: DataFrame | None = None,
) -> DataFrame:
    """``(person_id, place_id, score)``: places of similar people a has not visited.

    A place offered through several similar people appears once per person.
    With ``receivers``, only suggestions for those people are computed.
    """
    scope = list(scope)
    similar = similar_people(counts, threshold, min_places, scope, receivers)
    offered = _unseen_places_of_partners(
        similar.select(*scope, "person_id", "other_id", "score"), counts, scope
    )
    return offered.select(*scope, "person_id", "place_id", "score")


def suggest_unvisited_rows(
    counts: DataFrame, threshold: float = THRESHOLD, min_places: int = MIN_PLACES
) -> DataFrame:
    """The recommender in which every visit row counts.

    With m(a,p) visit rows of a at p: n(a) = sum of m(a,p); a is eligible
    when n(a) >= ``min_places``; s(a,b) = sum over p of m(a,p) * m(b,p);
    b is similar when s / n(a) >= ``threshold``; q is offered through b when
    m(b,q) > 0 and (n(a) - m(a,q)) * m(b,q) = n(a). One row per (a, b, q)
    with score s / n(a), which may exceed 1.
    """
    totals = counts.groupBy("person_id").agg(F.sum("m").cast("long").alias("n"))
    eligible = counts.join(totals.where(F.col("n") >= min_places), "person_id")
    mine = cut_lineage(eligible.select("person_id", "place_id", "m", "n"))
    theirs = counts.select(F.col("person_id").alias("other_id"), "place_id", F.col("m").alias("other_m"))
    similar = (
        salted_join(mine, theirs, ["place_id"])
        .where(F.col("person_id") != F.col("other_id"))
        .groupBy("person_id", "other_id")
        .agg((F.sum(F.col("m") * F.col("other_m")).cast("long") / F.any_value("n")).alias("score"))
        .where(F.col("score") >= F.lit(threshold))
    )
    # Where a has not been, m(b,q) must be 1. Where a has been, it must be
    # n / (n - m(a,q)), at least 2; this takes half of a's visits, so a has two such places at most.
    rest = F.col("n") - F.col("m")
    wanted = F.when((rest > 0) & (F.col("n") % rest == 0), F.struct("place_id", F.expr("n div (n - m)").alias("m")))
    a = mine.groupBy("person_id").agg(F.collect_list("place_id").alias("_seen"), F.collect_list(wanted).alias("_wanted"))
    b = counts.groupBy(F.col("person_id").alias("other_id")).agg(
        F.collect_list(F.when(F.col("m") == 1, F.col("place_id"))).alias("_once"),
        F.collect_list(F.when(F.col("m") > 1, F.struct("place_id", "m"))).alias("_often"),
    )
    again = F.transform(F.array_intersect("_wanted", "_often"), lambda visited: visited["place_id"])
    offered = F.concat(F.array_except("_once", "_seen"), again)
    return (
        similar.join(b, "other_id")
        .join(a, "person_id")
        .select("person_id", F.explode(offered).alias("place_id"), "score")
    )


def best_scores(suggestions: DataFrame) -> DataFrame:
    """One row per (person_id, place_id) with its highest score."""
    return suggestions.groupBy("person_id", "place_id").agg(F.max("score").alias("score"))


def top_k(best: DataFrame, k: int = 10) -> DataFrame:
    """Each person's ``k`` best places by score, then place id; ranks 1..k without gaps."""
    w = Window.partitionBy("person_id").orderBy(F.col("score").desc(), F.col("place_id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("person_id", "rank", "place_id", "score")
    )
