"""Graph jobs against brute-force answers computed in plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.plans import graphs, jobs, reports
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_teammate_components_match_union_find(spark, scale):
    state = jobs.feed(spark, data_dir(scale))
    rows = reports.results_with_year(state).select("driver_id", "constructor_id", "race_year")
    members = [
        tuple(r) for r in rows.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL")
        .distinct().collect()
    ]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for d, c, y in members:
        parent.setdefault(d, d)
        groups[(c, y)].append(d)
    for ds in groups.values():
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    expected = {d: (c, size[c]) for d, c in comp.items()}
    got = {r.driver_id: (r.component, r.size) for r in graphs.teammate_components(rows).collect()}
    assert got == expected


def brute_pagerank(entries, damping=0.85, rounds=500):
    nodes = sorted({d for _, d, _ in entries})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race = defaultdict(dict)
    for race, d, order in entries:
        by_race[race][d] = min(order, by_race[race].get(d, order))
    for race, orders in by_race.items():
        for a, oa in orders.items():
            for b, ob in orders.items():
                if oa > ob:
                    w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = pr[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (pr[nz] / out[nz]) @ w[nz]
        pr = (1 - damping) / n + damping * (flow + dangling / n)
    return dict(zip(nodes, pr))


def test_pagerank_matches_dense_power_iteration(spark):
    state = jobs.feed(spark, data_dir("sf0.01"))
    results = state.fact("results")
    entries = [
        tuple(r) for r in results.where("position_order IS NOT NULL AND driver_id IS NOT NULL")
        .select("race_id", "driver_id", "position_order").collect()
    ]
    expected = brute_pagerank(entries)
    got = {r.driver_id: (r.pagerank, r.rank) for r in graphs.dominance_pagerank(results).collect()}
    assert set(got) == set(expected)
    for d, value in expected.items():
        assert abs(got[d][0] - value) < 1e-9
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9
    order = sorted(expected.values(), reverse=True)
    for d, (value, rank) in got.items():
        assert rank == 1 + sum(1 for v in order if v > expected[d] + 1e-12)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_teammate_chains_are_the_shortest(spark, scale):
    """Against a plain breadth-first search over all pairs of teammates."""
    state = jobs.feed(spark, data_dir(scale))
    years = state.snapshot("races").where("race_year IS NOT NULL").select("race_id", "race_year").distinct()
    results = state.fact("results").where("driver_id IS NOT NULL AND constructor_id IS NOT NULL")
    count, teams = Counter(), defaultdict(set)
    for r in results.join(years, "race_id", "left_semi").collect():
        count[r.driver_id] += 1
    for r in results.join(years, "race_id").collect():
        teams[r.constructor_id, r.race_year].add(r.driver_id)
    mates = defaultdict(set)
    for drivers in teams.values():
        for driver in drivers:
            mates[driver] |= drivers - {driver}
    start = min(count, key=lambda d: (-count[d], d))
    steps, queue = {start: 0}, [start]
    for driver in queue:
        for mate in mates[driver] - steps.keys():
            steps[mate] = steps[driver] + 1
            queue.append(mate)
    expected = {(d, n, min((m for m in mates[d] if steps[m] == n - 1), default=None)) for d, n in steps.items()}
    assert {tuple(r) for r in jobs.teammate_chain(spark, data_dir(scale)).collect()} == expected
