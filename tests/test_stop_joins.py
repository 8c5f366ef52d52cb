"""Joins of laps and pit stops send neither side whole to every task."""

import pytest

from paddock.plans import laps


@pytest.fixture
def race(spark):
    """One race made up for the test, in tables small enough to be broadcast."""
    positions = spark.sql(
        "SELECT race_id, driver_id, lap, CAST(position AS STRING) AS position FROM VALUES "
        "(1L, 7L, 1, 2), (1L, 7L, 2, 5), (1L, 7L, 3, 3), (1L, 7L, 4, 1), "
        "(1L, 8L, 1, 1), (1L, 8L, 2, 1), (1L, 8L, 3, 4), (1L, 8L, 4, 2) AS t(race_id, driver_id, lap, position)"
    )
    return positions, spark.sql("SELECT * FROM VALUES (1L, 7L, 2), (1L, 8L, 3) AS t(race_id, driver_id, lap)")


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_comeback_drives_broadcast_nothing(race):
    found = laps.comeback_drives(*race)
    assert "Broadcast" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 2, 4, 2, 3)]


def test_undercuts_broadcast_nothing(race):
    found = laps.undercuts(*race)
    assert "Broadcast" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 8, 2, 3, 1)]
