"""Groups of spellings against all pairs of names."""

import random

from paddock.plans.names import name_groups


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=rng.randrange(4, 10))) + rng.choice(["", "c", "cd"]) for _ in range(150)]
    rows = [(rng.choice(["x", "y"]), i, text) for i, text in enumerate(texts)]
    group = {i: i for _, i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for kind, i, a in rows:
        for other, j, b in rows:
            if kind == other and (a == b or (min(len(a), len(b)) >= 6 and one_apart(a, b))):
                group[root(i)] = root(j)
    members = {}
    for _, i, text in rows:
        members.setdefault(root(i), []).append(text)
    found = name_groups(spark.createDataFrame(rows, "kind string, id long, name string")).collect()
    assert len(found) == len(rows) and len(members) > 5
    for r in found:
        assert (r.group_name, r.size) == (min(members[root(r.id)]), len(members[root(r.id)]))


def test_case_accents_and_signs_do_not_separate(spark):
    names = ["José  Pérez-Ruiz", "JOSE PEREZRUIZ", "Jose\u0301 Perez Ruis", "Max", "Mix", None]
    found = name_groups(spark.createDataFrame([("driver", n) for n in names], "kind string, name string")).collect()
    assert sorted(r.size for r in found) == [1, 1, 3, 3, 3]
    assert name_groups(spark.createDataFrame([], "kind string, name string")).count() == 0
