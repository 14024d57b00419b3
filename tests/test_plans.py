"""Physical plans have the shapes the jobs are designed for."""

import datetime as dt

import pytest

from geovisits.operators import recommend, spatial
from geovisits.plans import store
from geovisits.plans.common import load_places, load_positions
from geovisits.sources.tables import read_table
from tests.fixtures import visit_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_join_is_an_equi_join_without_products(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(spatial.detect_visits(load_positions(spark, d), load_places(spark, d)))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "_cx" in plan and "_cy" in plan


def test_nearest_search_has_no_products_or_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(spatial.nearest_places(load_positions(spark, d), load_places(spark, d)))
    for bad in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_recommender_has_no_products(spark, data_root):
    d = f"{data_root}/sf0.001"
    counts = recommend.visit_counts(spatial.detect_visits(load_positions(spark, d), load_places(spark, d)))
    plan = _plan(recommend.suggest_unvisited(counts))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(spatial.detect_visits(read_table(spark, d, "position_hours"), load_places(spark, d)))
    assert "ingested_at" not in plan


def test_store_reads_one_partition(spark, data_root, out_dir):
    d = f"{data_root}/sf0.001"
    df = store.partitioned_ping_store(spark, d, f"{out_dir}/store", month=dt.date(2024, 3, 1))
    plan = _plan(df)
    pruned = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "month_start" in pruned and "region_id" in pruned
    assert "PushedFilters" in plan


@pytest.mark.parametrize(
    "offers", [recommend.suggest_unvisited, recommend.suggest_unvisited_rows, recommend.unfamiliar_places]
)
def test_found_places_are_not_shuffled(spark, offers):
    counts, _ = visit_counts(spark, {1: ["a", "b"], 2: ["a", "b", "c"]})
    after_finding, found, _ = _plan(offers(counts)).partition("Generate explode(")
    assert found and "Exchange" not in after_finding
