"""Clusters on bit planes against plain arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import clusters


def plain(vectors, ids, k, rounds, scale):
    """The same clusters with Python's whole numbers."""
    values = {i: [int(np.floor(scale * x)) for x in v] for i, v in zip(ids, vectors)}
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centres = [values[i] for i in sorted(values)[:k]]
    for turn in range(rounds + 1):
        found = {i: min((apart(v, c), n) for n, c in enumerate(centres)) for i, v in values.items()}
        for n in range(len(centres)) if turn < rounds else ():
            own = [values[i] for i in found if found[i][1] == n]
            if own:
                centres[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (n, d) for i, (d, n) in found.items()}, centres


@pytest.mark.parametrize("size", [0.9, 3000.0])
def test_clusters_against_plain_arithmetic(spark, monkeypatch, size):
    monkeypatch.setattr(clusters, "BLOCK", 50)
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in size * rng.uniform(-1, 1, (300, 64))]
    vectors[20:40] = [vectors[20]] * 20  # ties, and centroids that stay without vectors
    vectors[0] = [0.0] * 64
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [float("-inf")] * 64]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    assigned, centres = clusters.clusters(table.withColumn("cluster", F.lit("clash")), F.col("vec_id"), k=30, rounds=3)
    expected, means = plain(vectors, range(300), 30, 3, 256)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    rows = {r.cluster: r for r in centres.collect()}
    assert [rows[n].centroid for n in range(30)] == means
    for n in range(30):
        own = [d for c, d in expected.values() if c == n]
        assert (rows[n].size, rows[n].inertia) == (len(own), sum(own))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [-0.5] * 64)], "vec_id long, embedding array<float>")
    assigned, centres = clusters.clusters(table, F.col("vec_id"))
    assert sorted(map(tuple, assigned.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)] and centres.count() == 3
    assigned, centres = clusters.clusters(table.limit(0), F.col("vec_id"))
    assert assigned.count() == centres.count() == 0
    with pytest.raises(ValueError, match="scale the vectors down"):
        clusters.clusters(spark.createDataFrame([(1, [1e30] * 64)], table.schema), F.col("vec_id"))
