"""Approximate and sampled jobs against exact answers, within their stated bounds."""

from pyspark.sql import functions as F

from paddock.plans import jobs, reports
from tests.conftest import data_dir


def test_distinct_driver_estimates(spark):
    state = jobs.feed(spark, data_dir("sf0.1"))
    est = {r.race_year: (r.drivers_est, r.lap_drivers_est)
           for r in reports.approx_distinct_drivers_per_season(state).collect()}
    years = state.snapshot("races").select("race_id", "race_year")
    exact_r = {r.race_year: r.n for r in state.fact("results").join(years, "race_id")
               .groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()}
    exact_l = {r.race_year: r.n for r in state.fact("lap_times").join(years, "race_id")
               .groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()}
    assert set(est) == set(exact_r)
    for year, (d, ld) in est.items():
        for got, want in ((d, exact_r[year]), (ld, exact_l.get(year, 0))):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def test_lap_quantiles_within_rank_bound(spark):
    state = jobs.feed(spark, data_dir("sf0.1"))
    got = reports.lap_time_quantiles(state).collect()
    races = state.snapshot("races").select("race_id", "race_year", "circuit_id")
    laps = state.fact("lap_times").where("milliseconds IS NOT NULL").join(races, "race_id")
    values = {}
    for r in laps.select("circuit_id", "race_year", "milliseconds").collect():
        values.setdefault((r.circuit_id, r.race_year), []).append(r.milliseconds)
    for r in got:
        xs = sorted(values[(r.circuit_id, r.race_year)])
        n = len(xs)
        assert r.laps == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_exact_share(spark):
    state = jobs.feed(spark, data_dir("sf0.1"))
    led = state.fact("lap_times").where(F.trim("position") == "1")
    total = led.count()
    counts = {r.driver_id: r.n for r in led.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.driver_id: r.laps_led_est for r in reports.approx_lap_leaders_heavy_hitters(state).collect()}
    assert set(got) == {d for d, n in counts.items() if n >= 0.01 * total}
    assert all(abs(got[d] - counts[d]) <= 0.001 * total for d in got)


def test_sample_is_repeatable_and_close(spark):
    state = jobs.feed(spark, data_dir("sf0.1"))
    a = {r.race_year: (r.sampled, r.mean_ms_est) for r in reports.sampled_lap_stats(state).collect()}
    b = {r.race_year: (r.sampled, r.mean_ms_est) for r in reports.sampled_lap_stats(state).collect()}
    assert a == b
    total = sum(n for n, _ in a.values())
    laps = state.fact("lap_times").where("milliseconds IS NOT NULL").count()
    assert abs(total - 0.01 * laps) < 5 * (0.01 * laps) ** 0.5 + 5
