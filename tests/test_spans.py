"""Spans of seasons from stored sketches against exact values."""

import bisect
from collections import defaultdict

import pytest

from paddock.operators.storage import scratch_folder
from paddock.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_spans_are_within_their_error(spark, scale):
    folder = data_dir(scale)
    target = scratch_folder(spark, "spans")
    found = jobs.season_span_statistics(spark, folder, target).collect()
    state = jobs.feed(spark, folder)
    years = {}
    for r in state.snapshot("races").where("race_year IS NOT NULL").collect():
        years[r.race_id] = min(r.race_year, years.get(r.race_id, r.race_year))
    times, drivers = defaultdict(list), defaultdict(set)
    for r in state.source.read("lap_times").where("milliseconds IS NOT NULL").select("raceId", "driverId", "milliseconds").toPandas().itertuples():
        if r.raceId in years:
            times[years[r.raceId]].append(r.milliseconds)
            if r.driverId == r.driverId:
                drivers[years[r.raceId]].add(r.driverId)
    assert {(r.first_year, r.last_year) for r in found} == {(a, b) for a in times for b in times if a <= b}
    for r in found:
        span = [y for y in times if r.first_year <= y <= r.last_year]
        laps = sorted(t for y in span for t in times[y])
        assert r.laps == len(laps)
        for share, value in ((0.5, r.median_ms), (0.9, r.p90_ms)):
            low, high = bisect.bisect_left(laps, value) + 1, bisect.bisect_right(laps, value)
            assert low <= high and low - 0.01 * r.laps - 1 <= share * r.laps <= high + 0.01 * r.laps
        exact = len(set().union(*(drivers[y] for y in span)))
        assert abs(r.drivers_est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_a_new_drop_adds_only_its_own_summaries(spark, tmp_path):
    folder = data_dir("odd")
    jobs.season_span_statistics(spark, folder, str(tmp_path / "s"))
    stamps = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "s").rglob("*.parquet")}
    before = stamps()
    first = next((tmp_path / "s").glob("file_date=*"))
    first.rename(tmp_path / "away")  # as if this drop had not arrived before
    jobs.season_span_statistics(spark, folder, str(tmp_path / "s"))
    after = stamps()
    assert all(after[f] == stamp for f, stamp in before.items() if first not in f.parents)
    assert any(first in f.parents for f in after)
