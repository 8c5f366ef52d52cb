"""Odd feeds: repeated lookups, missing keys, constant columns. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import digits_to_int
from paddock.operators.merge import upsert_rows
from paddock.operators.storage import Lake, scratch_folder
from paddock.plans import reports
from paddock.plans.graphs import teammate_components


class Tables:
    """Processed tables given as DataFrames, in place of a feed."""

    def __init__(self, **tables):
        self.tables = tables

    def snapshot(self, name):
        return self.tables[name]

    fact = snapshot


def test_long_chain_of_teammates_is_one_component(spark):
    rows = spark.range(120).select(
        F.inline(F.expr("array(struct(id AS driver_id, id AS constructor_id), struct(id + 1 AS driver_id, id AS constructor_id))"))
    )
    found = teammate_components(rows.withColumn("race_year", F.lit(2000))).collect()
    assert {(r.component, r["size"]) for r in found} == {(0, 121)}


def test_constant_positions_have_no_correlation(spark):
    rows = spark.createDataFrame([(1, d, 5) for d in range(4)], "race_id long, driver_id long, position int")
    races = spark.createDataFrame([(1, 2000), (1, 2000)], "race_id long, race_year int")
    found = reports.qualifying_vs_finish(Tables(qualifying=rows, results=rows, races=races)).collect()
    assert [(r.pairs, r.pearson) for r in found] == [(4, None)]


def test_repeated_lookup_rows_do_not_multiply(spark):
    races = spark.createDataFrame([(1, 2000), (1, 2001)], "race_id long, race_year int")
    results = spark.createDataFrame([(1, 7)], "race_id long, driver_id long")
    assert [r.race_year for r in reports.results_with_year(Tables(races=races, results=results)).collect()] == [2000]


@pytest.mark.parametrize("text, value", [("2147483647", 2147483647), ("2147483648", None), (" 12 ", 12), ("1x", None)])
def test_digits_up_to_the_largest_int(spark, text, value):
    assert spark.range(1).select(digits_to_int(F.lit(text))).first()[0] == value


def test_upsert_matches_null_keys(spark):
    old = spark.createDataFrame([(None, 1, 5.0), ("A", 1, 6.0)], "team string, year int, points double")
    new = spark.createDataFrame([(None, 1, 7.0)], "team string, year int, points double")
    assert {tuple(r) for r in upsert_rows(old, new, ["team", "year"]).collect()} == {(None, 1, 7.0), ("A", 1, 6.0)}


def test_team_without_name_keeps_its_standings(spark):
    lake = Lake(spark, scratch_folder(spark, "null-team"))
    schema = "race_year int, team string, total_points double, wins long, rank int"
    for points in (3.0, 4.0):
        lake.upsert("constructors_standings", spark.createDataFrame([(2000, None, points, 0, 1)], schema), str(points))
    assert [r.total_points for r in lake.read("constructors_standings").collect()] == [4.0]


def test_lap_sample_does_not_depend_on_partitions(spark):
    laps = spark.range(20_000).select(
        (F.col("id") % 50).alias("race_id"), (F.col("id") % 20).alias("driver_id"), F.col("id").cast("int").alias("lap"),
        F.lit(90_000).alias("milliseconds"),
    )
    races = spark.range(50).select(F.col("id").alias("race_id"), F.lit(2000).alias("race_year"))
    counts = [
        reports.sampled_lap_stats(Tables(lap_times=laps.repartition(n), races=races)).first()["sampled"] for n in (1, 7)
    ]
    assert counts[0] == counts[1] and 100 < counts[0] < 300
