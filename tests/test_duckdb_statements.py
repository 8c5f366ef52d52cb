"""Every job that has a DuckDB statement returns the same rows as DuckDB running it."""

import pytest

from paddock import sql
from paddock.plans import jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows

ORDERED = {"results_per_race_audit", "staged_vs_target_counts"}


def job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_statement(spark, name, scale):
    folder = data_dir(scale)
    actual = job(name)(spark, folder).toPandas()
    expected = duckdb_rows(sql.statement(name), folder)
    assert_same_rows(actual, expected, ordered=name in ORDERED)


# Lap and stop reports are also checked on a longer history.
LAP_REPORTS = [
    "fastest_laps_per_race",
    "lap_time_consistency",
    "laps_led",
    "stint_lengths",
    "position_changes_per_lap",
    "pit_stop_summary",
    "pit_crew_ranking",
    "results_lap_consistency",
    "loaded_drops",
]


@pytest.mark.parametrize("name", LAP_REPORTS)
def test_lap_reports_on_full_history(spark, name):
    folder = data_dir("sf0.1")
    actual = job(name)(spark, folder).toPandas()
    expected = duckdb_rows(sql.statement(name), folder)
    assert_same_rows(actual, expected)
