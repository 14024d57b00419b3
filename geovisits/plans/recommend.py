"""Jobs of the similar-people recommender and the visit statistics it rests on.

All jobs detect visits the same way: a usable position within 0.001
degrees of an open place of its region (the catalogue deduplicated by
coordinates) is a visit. The visits are reduced to one row per person and
place and checkpointed once, since every later step reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geovisits.operators import groups as grp
from geovisits.operators import lowrank
from geovisits.operators import recommend as rec
from geovisits.operators import spatial
from geovisits.plans.common import (
    DEDUPED_PLACES_CTE,
    DISTANCE_SQL,
    SIMILAR_CTE,
    SUGGESTIONS_CTE,
    USABLE_POSITIONS_CTE,
    VISIT_ROWS_CTE,
    VISITED_CTE,
    load_places,
    load_positions,
    with_ctes,
)
from geovisits.session import cut_lineage, new_output_dir

VISIT_RADIUS = 0.001


def visits(spark: SparkSession, data_dir: str, month_rule: str = "active") -> DataFrame:
    """Visit rows ``(person_id, place_id, ts, month_start)`` of the stored tables."""
    return spatial.detect_visits(
        load_positions(spark, data_dir), load_places(spark, data_dir), VISIT_RADIUS, month_rule
    )


def visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed visit counts: one row per (person, place) with ``m``, first and last ts."""
    return cut_lineage(rec.visit_counts(visits(spark, data_dir)))


def visit_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visiting hours per person and place, with the first and last of them."""
    counts = rec.visit_counts(visits(spark, data_dir))
    return counts.select(
        "person_id", "place_id", F.col("m").alias("visits"), "first_ts", "last_ts"
    )


def place_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and visiting hours of each place per month of the positions."""
    return (
        visits(spark, data_dir)
        .groupBy("place_id", "month_start")
        .agg(
            F.countDistinct("person_id").alias("visitors"),
            F.count(F.lit(1)).alias("visits"),
        )
    )


def top_places_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten places of each region and month with the most distinct visitors."""
    popularity = place_popularity(spark, data_dir)
    regions = load_places(spark, data_dir).select("place_id", "region_id")
    w = Window.partitionBy("region_id", "month_start").orderBy(
        F.col("visitors").desc(), F.col("visits").desc(), F.col("place_id").asc()
    )
    return (
        popularity.join(regions, "place_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("region_id", "month_start", "rank", "place_id", "visitors", "visits")
    )


def region_visit_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions, visits and visitors per region, month and 0.01-degree map cell."""
    return spatial.visit_heatmap(load_positions(spark, data_dir), load_places(spark, data_dir), VISIT_RADIUS)


def person_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who visited at least two different places."""
    counts = rec.visit_counts(visits(spark, data_dir))
    return rec.person_place_counts(counts)


def shared_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places in common for every ordered pair of co-visiting people."""
    return rec.shared_place_counts(visit_table(spark, data_dir))


def similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the other person visited at least 60 percent of one's places."""
    return rec.similar_people(visit_table(spark, data_dir))


def unfamiliar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For active people and their co-visitors, the co-visitor's places they never saw."""
    return rec.unfamiliar_places(visit_table(spark, data_dir))


def suggest_unvisited_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places similar people visited that a person has not, scored by overlap."""
    return rec.suggest_unvisited(visit_table(spark, data_dir))


def suggest_unvisited_places_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender with every visit row counted, so repeat visits weigh in."""
    return rec.suggest_unvisited_rows(visit_table(spark, data_dir))


REPORT_COLUMNS = [
    "person_id",
    "place_id",
    "score",
    "name",
    "description",
    "lat",
    "lon",
    "region_id",
    "month_start",
]


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score per suggested (person, place) with the place's details."""
    best = rec.best_scores(rec.suggest_unvisited(visit_table(spark, data_dir)))
    details = load_places(spark, data_dir).select(
        "place_id", "name", "description", "lat", "lon", "region_id", "month_start"
    )
    return best.join(details, "place_id").select(*REPORT_COLUMNS)


def recommendation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored recommendation report: one row per person and suggested place."""
    path = out_dir or new_output_dir(spark, "recommendation_report")
    recommendation_rows(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def top_k_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's ten best suggested places, best first."""
    best = rec.best_scores(rec.suggest_unvisited(visit_table(spark, data_dir)))
    return rec.top_k(best, 10)


def people_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of people linked by visit similarity."""
    return grp.people_groups(rec.similar_people(visit_table(spark, data_dir)))


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of each person's group that they have not visited, ranked by group share."""
    counts = visit_table(spark, data_dir)
    groups = cut_lineage(grp.people_groups(rec.similar_people(counts)))
    return grp.group_recommendations(groups, counts)


def suggest_unvisited_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender run separately per month, with places of that same month only."""
    month_visits = visits(spark, data_dir, month_rule="same_month")
    counts = cut_lineage(rec.visit_counts(month_visits, scope=["month_start"]))
    return rec.suggest_unvisited(counts, scope=["month_start"]).select(
        "month_start", "person_id", "place_id", "score"
    )


def als_place_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's ten best unvisited places by a low-rank model of visit counts."""
    return lowrank.als_recommendations(visit_table(spark, data_dir), 10)


TRAIN_LAST_MONTH = dt.date(2024, 4, 1)
TEST_MONTHS = (dt.date(2024, 5, 1), dt.date(2024, 6, 1))


def suggestion_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    train_last_month: dt.date = TRAIN_LAST_MONTH,
    test_months: tuple[dt.date, ...] = TEST_MONTHS,
) -> DataFrame:
    """Suggest from visits up to ``train_last_month`` and count hits in ``test_months``."""
    all_visits = visits(spark, data_dir)
    train = cut_lineage(
        rec.visit_counts(all_visits.where(F.col("month_start") <= F.lit(train_last_month)))
    )
    suggested = rec.suggest_unvisited(train).select("person_id", "place_id").distinct()
    later = (
        all_visits.where(F.col("month_start").isin(list(test_months)))
        .select("person_id", "place_id")
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    return (
        suggested.join(later, ["person_id", "place_id"], "left")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("suggested"),
            F.count("_hit").alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("suggested"))
    )


def suggestion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible people and how many of them receive a suggestion, per region and month they visited in."""
    pairs = spatial.grid_pairs(
        spatial.usable_positions(load_positions(spark, data_dir)),
        spatial.place_points(load_places(spark, data_dir)),
        VISIT_RADIUS,
    )
    regional = cut_lineage(rec.visit_counts(pairs, scope=["region_id", "month_start"]))
    counts = cut_lineage(regional.groupBy("person_id", "place_id").agg(F.sum("m").alias("m")))
    eligible = rec.person_place_counts(counts).select("person_id")
    covered = rec.suggest_unvisited(counts).select("person_id").distinct().withColumn("_covered", F.lit(1))
    return (
        regional.select("region_id", "month_start", "person_id")
        .distinct()
        .join(eligible, "person_id")
        .join(covered, "person_id", "left")
        .groupBy("region_id", "month_start")
        .agg(F.count(F.lit(1)).alias("eligible"), F.count("_covered").alias("covered"))
        .withColumn("share", F.col("covered") / F.col("eligible"))
    )


_BASE = (DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE, VISIT_ROWS_CTE, VISITED_CTE)

SUGGESTION_COVERAGE_SQL = with_ctes(*_BASE, SIMILAR_CTE, SUGGESTIONS_CTE) + f""",
present AS (
  SELECT DISTINCT p.region_id, p.month_start, p.person_id
  FROM positions p JOIN places_dedup q
    ON p.region_id = q.region_id AND q.month_start >= p.month_start AND {DISTANCE_SQL} <= 1e-3
)
SELECT r.region_id, r.month_start, count(*) AS eligible, count(s.person_id) AS covered,
       count(s.person_id) / count(*) AS share
FROM present r JOIN totals t ON t.person_id = r.person_id AND t.n_places >= 2
LEFT JOIN (SELECT DISTINCT person_id FROM suggestions) s ON s.person_id = r.person_id
GROUP BY r.region_id, r.month_start"""

VISIT_MULTIPLICITY_SQL = with_ctes(DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE, VISIT_ROWS_CTE) + """
SELECT person_id, place_id, count(*) AS visits, min(ts) AS first_ts, max(ts) AS last_ts
FROM visit_rows GROUP BY person_id, place_id"""

PLACE_POPULARITY_SQL = with_ctes(DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE, VISIT_ROWS_CTE) + """
SELECT place_id, month_start, count(DISTINCT person_id) AS visitors, count(*) AS visits
FROM visit_rows GROUP BY place_id, month_start"""

TOP_PLACES_PER_REGION_SQL = with_ctes(DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE, VISIT_ROWS_CTE) + """,
popularity AS (
  SELECT place_id, month_start, count(DISTINCT person_id) AS visitors, count(*) AS visits
  FROM visit_rows GROUP BY place_id, month_start
),
ranked AS (
  SELECT q.region_id, p.month_start, p.place_id, p.visitors, p.visits,
         row_number() OVER (PARTITION BY q.region_id, p.month_start
                            ORDER BY p.visitors DESC, p.visits DESC, p.place_id ASC) AS rnk
  FROM popularity p JOIN places_dedup q ON p.place_id = q.place_id
)
SELECT region_id, month_start, CAST(rnk AS INTEGER) AS rank, place_id, visitors, visits
FROM ranked WHERE rnk <= 10"""

REGION_VISIT_HEATMAP_SQL = with_ctes(DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE) + """,
cells AS (
  SELECT region_id, month_start, CAST(floor(lat / 0.01) AS BIGINT) AS lat_cell,
         CAST(floor(lon / 0.01) AS BIGINT) AS lon_cell, count(*) AS positions
  FROM positions GROUP BY ALL
),
visit_cells AS (
  SELECT p.region_id, p.month_start, CAST(floor(p.lat / 0.01) AS BIGINT) AS lat_cell,
         CAST(floor(p.lon / 0.01) AS BIGINT) AS lon_cell, count(*) AS visits,
         count(DISTINCT p.person_id) AS visitors
  FROM positions p JOIN places_dedup q
    ON p.region_id = q.region_id AND q.month_start >= p.month_start
   AND sqrt((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)) <= 1e-3
  GROUP BY ALL
)
SELECT c.region_id, c.month_start, c.lat_cell, c.lon_cell, c.positions,
       coalesce(v.visits, 0) AS visits, coalesce(v.visitors, 0) AS visitors
FROM cells c LEFT JOIN visit_cells v USING (region_id, month_start, lat_cell, lon_cell)"""

PERSON_PLACE_COUNTS_SQL = with_ctes(*_BASE) + """
SELECT t.person_id, t.n_places, v.visits
FROM totals t JOIN (SELECT person_id, count(*) AS visits FROM visit_rows GROUP BY person_id) v
  ON t.person_id = v.person_id
WHERE t.n_places >= 2"""

SHARED_PLACE_COUNTS_SQL = with_ctes(*_BASE, SIMILAR_CTE) + """
SELECT person_id, other_id, shared FROM shared"""

SIMILAR_PEOPLE_SQL = with_ctes(*_BASE, SIMILAR_CTE) + """
SELECT person_id, other_id, shared, n_places, score FROM similar_pairs"""

UNFAMILIAR_PLACES_SQL = with_ctes(*_BASE, SIMILAR_CTE) + """
SELECT s.person_id, s.other_id, v.place_id
FROM shared s JOIN totals t ON s.person_id = t.person_id AND t.n_places >= 2
JOIN visited v ON v.person_id = s.other_id
WHERE NOT EXISTS (
  SELECT 1 FROM visited w WHERE w.person_id = s.person_id AND w.place_id = v.place_id)"""

SUGGEST_UNVISITED_PLACES_SQL = with_ctes(*_BASE, SIMILAR_CTE, SUGGESTIONS_CTE) + """
SELECT person_id, place_id, score FROM suggestions"""

SUGGEST_UNVISITED_PLACES_ROWS_SQL = with_ctes(
    DEDUPED_PLACES_CTE, USABLE_POSITIONS_CTE, VISIT_ROWS_CTE
) + """,
m AS (SELECT person_id, place_id, count(*) AS m FROM visit_rows GROUP BY person_id, place_id),
n AS (SELECT person_id, sum(m) AS n FROM m GROUP BY person_id),
s AS (
  SELECT a.person_id, b.person_id AS other_id, sum(a.m * b.m) AS s
  FROM m a JOIN m b ON a.place_id = b.place_id AND a.person_id <> b.person_id
  GROUP BY a.person_id, b.person_id
),
similar_pairs AS (
  SELECT s.person_id, s.other_id, n.n, s.s / n.n AS score
  FROM s JOIN n ON s.person_id = n.person_id
  WHERE n.n >= 2 AND s.s / n.n >= 0.6
)
SELECT sim.person_id, mb.place_id, sim.score
FROM similar_pairs sim JOIN m mb ON mb.person_id = sim.other_id
LEFT JOIN m ma ON ma.person_id = sim.person_id AND ma.place_id = mb.place_id
WHERE (sim.n - coalesce(ma.m, 0)) * mb.m = sim.n"""

RECOMMENDATION_REPORT_SQL = with_ctes(*_BASE, SIMILAR_CTE, SUGGESTIONS_CTE) + """
SELECT b.person_id, b.place_id, b.score, q.name, q.description, q.lat, q.lon, q.region_id,
       q.month_start
FROM (SELECT person_id, place_id, max(score) AS score FROM suggestions
      GROUP BY person_id, place_id) b
JOIN places_dedup q ON q.place_id = b.place_id"""

TOP_K_SUGGESTIONS_SQL = with_ctes(*_BASE, SIMILAR_CTE, SUGGESTIONS_CTE) + """
SELECT person_id, CAST(rnk AS INTEGER) AS rank, place_id, score FROM (
  SELECT person_id, place_id, score,
         row_number() OVER (PARTITION BY person_id ORDER BY score DESC, place_id ASC) AS rnk
  FROM (SELECT person_id, place_id, max(score) AS score FROM suggestions
        GROUP BY person_id, place_id)
) WHERE rnk <= 10"""

# Components by a recursive walk over the undirected similarity links.
_GROUPS_CTE = """
links AS (
  SELECT person_id AS a, other_id AS b FROM similar_pairs
  UNION SELECT other_id AS a, person_id AS b FROM similar_pairs
),
reach AS (
  SELECT a AS node, a AS seen FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.seen
),
groups AS (SELECT node AS person_id, min(seen) AS group_id FROM reach GROUP BY node),
sized AS (
  SELECT g.person_id, g.group_id, s.group_size FROM groups g
  JOIN (SELECT group_id, count(*) AS group_size FROM groups GROUP BY group_id) s
    ON g.group_id = s.group_id
)"""

PEOPLE_GROUPS_SQL = with_ctes(*_BASE, SIMILAR_CTE, _GROUPS_CTE, recursive=True) + """
SELECT person_id, group_id, group_size FROM sized"""

GROUP_RECOMMENDATIONS_SQL = with_ctes(*_BASE, SIMILAR_CTE, _GROUPS_CTE, recursive=True) + """,
group_places AS (
  SELECT g.group_id, v.place_id, count(*) / max(g.group_size) AS score
  FROM sized g JOIN visited v ON v.person_id = g.person_id
  GROUP BY g.group_id, v.place_id
),
offers AS (
  SELECT g.group_id, g.person_id, gp.place_id, gp.score
  FROM sized g JOIN group_places gp ON gp.group_id = g.group_id
  WHERE NOT EXISTS (
    SELECT 1 FROM visited w WHERE w.person_id = g.person_id AND w.place_id = gp.place_id)
)
SELECT group_id, person_id, place_id, score,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY score DESC, place_id ASC)
            AS INTEGER) AS rank
FROM offers"""

SUGGEST_UNVISITED_MONTHLY_SQL = with_ctes(
    DEDUPED_PLACES_CTE,
    USABLE_POSITIONS_CTE,
    VISIT_ROWS_CTE.replace("q.month_start >= p.month_start", "q.month_start = p.month_start"),
) + """,
visited AS (SELECT DISTINCT month_start, person_id, place_id FROM visit_rows),
totals AS (
  SELECT month_start, person_id, count(*) AS n_places FROM visited GROUP BY month_start, person_id
),
shared AS (
  SELECT a.month_start, a.person_id, b.person_id AS other_id, count(*) AS shared
  FROM visited a JOIN visited b
    ON a.month_start = b.month_start AND a.place_id = b.place_id AND a.person_id <> b.person_id
  GROUP BY a.month_start, a.person_id, b.person_id
),
similar_pairs AS (
  SELECT s.month_start, s.person_id, s.other_id, s.shared / t.n_places AS score
  FROM shared s JOIN totals t ON s.month_start = t.month_start AND s.person_id = t.person_id
  WHERE t.n_places >= 2 AND s.shared / t.n_places >= 0.6
)
SELECT s.month_start, s.person_id, v.place_id, s.score
FROM similar_pairs s JOIN visited v ON v.month_start = s.month_start AND v.person_id = s.other_id
WHERE NOT EXISTS (
  SELECT 1 FROM visited w
  WHERE w.month_start = s.month_start AND w.person_id = s.person_id AND w.place_id = v.place_id)"""

SUGGESTION_HOLDOUT_EVALUATION_SQL = with_ctes(
    DEDUPED_PLACES_CTE,
    USABLE_POSITIONS_CTE,
    VISIT_ROWS_CTE,
) + """,
all_visits AS (SELECT * FROM visit_rows),
visited AS (
  SELECT DISTINCT person_id, place_id FROM all_visits WHERE month_start <= DATE '2024-04-01'
),
totals AS (SELECT person_id, count(*) AS n_places FROM visited GROUP BY person_id),
""" + SIMILAR_CTE.strip() + "," + SUGGESTIONS_CTE.strip() + """,
later AS (
  SELECT DISTINCT person_id, place_id FROM all_visits
  WHERE month_start IN (DATE '2024-05-01', DATE '2024-06-01')
),
offered AS (SELECT DISTINCT person_id, place_id FROM suggestions)
SELECT o.person_id, count(*) AS suggested, count(l.place_id) AS hits,
       count(l.place_id) / count(*) AS hit_rate
FROM offered o LEFT JOIN later l ON l.person_id = o.person_id AND l.place_id = o.place_id
GROUP BY o.person_id"""
