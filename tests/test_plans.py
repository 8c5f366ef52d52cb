"""Physical plans: drop filters reach the Parquet scan, no job builds a Cartesian
product or evaluates Python per row."""

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir

READ_ONLY = [
    "race_results",
    "driver_standings",
    "constructor_standings",
    "calculated_race_results",
    "dominant_drivers",
    "ranked_teams",
    "top_drivers_by_season",
    "season_champions",
    "points_progression",
    "championship_leader_by_round",
    "championship_clinch_round",
    "stint_lengths",
    "teammate_head_to_head",
    "lap_time_consistency",
    "fastest_laps_per_race",
    "points_streaks",
    "results_lap_consistency",
    "orphan_references",
    "snapshot_changes",
    "merge_key_validation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_product_or_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_drop_filter_is_pushed_to_the_scan(spark):
    state = jobs.feed(spark, data_dir("sf0.01"))
    plan = plan_of(state.snapshot("drivers"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan


def test_projection_is_pruned_at_the_scan(spark):
    state = jobs.feed(spark, data_dir("sf0.01"))
    plan = plan_of(state.snapshot("races").select("race_id", "race_year"))
    scan = [line for line in plan.splitlines() if "raw_races" in line][0]
    assert "url" not in scan and "name" not in scan.split("ReadSchema")[-1]
