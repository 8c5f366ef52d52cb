"""Pieces of steady pace against all possible cuts."""

import numpy as np
import pytest

from paddock.plans import jobs, pace
from tests.conftest import data_dir


def all_cuts(size, start=0):
    """Every way to cut laps into pieces of at least LEAST_LAPS, as lists of starts."""
    yield [start]
    for cut in range(start + pace.LEAST_LAPS, size - pace.LEAST_LAPS + 1):
        for rest in all_cuts(size, cut):
            yield [start, *rest]


def error(laps, times):
    return float(((times - np.polyval(np.polyfit(laps, times, 1), laps)) ** 2).sum())


def test_cuts_equal_the_best_of_all(spark):
    """Made-up stints: 22 laps each, most with a planted break."""
    rng = np.random.default_rng(4)
    laps, rows, expected = np.arange(2, 24), [], {}
    for driver in range(12):
        times = np.round(90_000 + rng.normal(0, 60, 22) + np.where(laps > 6 + driver, 150 * (laps - 6 - driver), 0)).astype(int)
        rows += [(1, driver, int(lap), int(ms)) for lap, ms in zip(laps, times)] + [(1, driver, 1, 99_000), (1, driver, 24, 120_000), (1, driver, 25, None)]
        whole = error(laps, times)
        total = lambda cuts: sum(error(laps[a:b], times[a:b]) + whole / 3 for a, b in zip(cuts, [*cuts[1:], 22]))
        expected[driver] = [int(laps[c]) for c in min(all_cuts(22), key=total)]
    stints = [(1, d, 1, 1, 24) for d in range(12)] + [(1, d, 2, 25, 25) for d in range(12)]
    found = pace.pace_breaks(
        spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int"),
        spark.createDataFrame(stints, "race_id long, driver_id long, stint int, first_lap int, last_lap int"),
    ).orderBy("driver_id", "piece").collect()
    assert {d: [r.first_lap for r in found if r.driver_id == d] for d in range(12)} == expected
    assert any(len(starts) > 1 for starts in expected.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pieces_cover_their_stints(spark, scale):
    found = jobs.pace_breaks(spark, data_dir(scale)).toPandas()
    assert len(found) and (found["last_lap"] - found["first_lap"] + 1 >= pace.LEAST_LAPS).all() and found["trend"].notna().all()


def test_a_steady_stint_is_one_piece():
    errors, slopes = pace.line_errors(np.arange(30.0), 90_000 + 20 * np.arange(30.0))
    assert pace.best_cut(errors, errors[0, -1] / 3) == [0] and slopes[0, 30] == pytest.approx(20)
