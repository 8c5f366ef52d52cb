"""Ratings and forecasts against direct computations, on invented races."""

import random
from collections import defaultdict

import numpy as np
import pytest

from paddock.plans import ratings

RESULTS = "result_id long, race_id long, driver_id long, constructor_id long, position_order int, points double"


@pytest.fixture(scope="module")
def season_rows():
    rng = random.Random(4)
    rows = [(10 * race + d, race, d, d % 3, rng.randrange(1, 7), 1.0) for race in range(9) for d in rng.sample(range(7), 5)]
    return rows + [(900, 8, None, 1, 1, 1.0), (901, 8, 3, None, None, 1.0), (902, 99, 3, 1, 1, 1.0)]


@pytest.fixture(scope="module")
def tables(spark, season_rows):
    races = [(race, 2000 + race // 3) for race in range(9)] + [(0, 2001), (77, None)]
    return spark.createDataFrame(season_rows, RESULTS), spark.createDataFrame(races, "race_id long, race_year int")


def places(rows):
    races = defaultdict(dict)
    for _, race, driver, team, place, _ in rows:
        if race < 9 and driver is not None and place is not None:
            races[race][driver] = (place, team)
    return races


def test_elo_by_season(tables, season_rows):
    races = places(season_rows)
    rating, expected = defaultdict(lambda: 1500.0), {}
    for year in range(3):
        shares = defaultdict(list)
        for race in range(3 * year, 3 * year + 3):
            for a, (pa, _) in races[race].items():
                for b, (pb, _) in races[race].items():
                    if a != b:
                        shares[a, b].append((pa < pb) + (pa == pb) / 2)
        drivers = {a for a, _ in shares}
        gain = defaultdict(float)
        for (a, b), won in shares.items():
            gain[a] += sum(won) / len(won) - 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400))
        for a in drivers:
            rating[a] += 32 / (len(drivers) - 1) * gain[a]
            expected[2000 + year, a] = rating[a]
    found = {(r.race_year, r.driver_id): r.rating for r in ratings.elo_by_season(*tables).collect()}
    assert found == pytest.approx(expected)


def test_driver_and_car_effects_solve_the_least_squares(tables, season_rows):
    starts = []
    for race, field in places([r for r in season_rows if r[3] is not None]).items():
        for a, (pa, team) in field.items():
            others = [pb for b, (pb, _) in field.items() if b != a]
            beaten = sum((pb > pa) + (pb == pa) / 2 for pb in others) / len(others)
            starts.append((("driver", a), ("car", team, 2000 + race // 3), beaten - 0.5))
    names = sorted({s[0] for s in starts}) + sorted({s[1] for s in starts})
    a = np.zeros((len(starts), len(names)))
    for i, (driver, car, _) in enumerate(starts):
        a[i, names.index(driver)] = a[i, names.index(car)] = 1
    solved = np.linalg.solve(a.T @ a + np.eye(len(names)), a.T @ [s[2] for s in starts])
    found = {
        (r.kind, r.driver_id) if r.kind == "driver" else (r.kind, r.constructor_id, r.race_year): r.rating
        for r in ratings.driver_and_car(*tables).collect()
    }
    assert found == pytest.approx({n: 0.5 + x for n, x in zip(names, solved)}, abs=1e-6)


def test_title_odds_of_two_run_races_and_one_to_come(spark):
    rows = [(1, 1, 1, 1, 1, 10.0), (2, 1, 2, 1, 2, 6.0), (3, 2, 2, 1, 1, 10.0), (4, 2, 1, 1, 2, 5.0), (5, 2, 3, 1, 3, None)]
    results = spark.createDataFrame(rows, RESULTS)
    races = spark.createDataFrame([(1, 2021), (2, 2021), (3, 2021), (4, 2020)], "race_id long, race_year int")
    found = {r.driver_id: r for r in ratings.title_odds(results, races).collect()}
    # Driver 1 wins the title only if the first race repeats: 25 to 22, else 20 to 26.
    assert found[1].title_chance == pytest.approx(0.5, abs=0.02) and found[2].title_chance == pytest.approx(0.5, abs=0.02)
    assert (found[1].expected_points, found[2].expected_points, found[3].expected_points) == (22.5, 24.0, 0.0)
    assert (found[3].title_chance, found[3].top3_chance) == (0.0, 1.0)
