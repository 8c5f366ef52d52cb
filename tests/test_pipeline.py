"""The incremental pipeline on an invented feed: standings after each drop,
era-neutral scores, rejected drops, partition replacement and resume."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import files
from paddock.operators.storage import Lake
from paddock.plans import jobs
from paddock.sources.readers import DropTables
from tests import golden
from tests.conftest import data_dir

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def feed(spark, tmp_path):
    folder = golden.write_feed(spark, str(tmp_path / "raw"))
    return DropTables.in_folder(spark, folder)


def standings(lake, table, name_col):
    return {
        r[name_col]: (r.total_points, r.wins, r["rank"])
        for r in lake.read(table).collect()
    }


def test_partitions_do_not_grow_with_the_races(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    races = spark.range(100_000).withColumnRenamed("id", "race_id")
    assert lake.with_partition("results", races).select("race_bucket").distinct().count() == 64
    again = Lake(spark, lake.root)
    assert (again.bucket_width, again.buckets) == (64, 64)


def test_new_races_touch_few_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), races=100_000)
    part = lambda first, end: lake.with_partition("lap_times", spark.range(first, end).withColumnRenamed("id", "race_id"))
    assert part(0, 100_000).select("race_bucket").distinct().count() == 64
    assert part(99_000, 100_000).select("race_bucket").distinct().count() <= 2


def test_interrupted_publishing_is_finished(spark, tmp_path, monkeypatch):
    """Each partition is published by two moves; stopping before any of them loses no row."""
    rows = lambda ids: spark.range(*ids).selectExpr("id AS race_id", "'2021-03-21' AS first_drop")
    real = files.move
    for stop in range(4):
        root = str(tmp_path / f"lake{stop}")
        lake = Lake(spark, root, bucket_width=10)
        lake.upsert("race_first_drop", rows((0, 20)), "first")
        moved = []

        def move(*args):
            if len(moved) == stop:
                raise OSError("stopped while publishing")
            moved.append(args)
            real(*args)

        monkeypatch.setattr(files, "move", move)
        with pytest.raises(OSError):
            lake.upsert("race_first_drop", rows((5, 15)), "second")
        monkeypatch.setattr(files, "move", real)
        again = Lake(spark, root)
        again.upsert("race_first_drop", rows((5, 15)), "second")
        assert sorted(r.race_id for r in again.read("race_first_drop").collect()) == list(range(20))


def test_publishing_writes_no_row_again(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    rows = spark.range(20).selectExpr("id AS race_id", "'2021-03-21' AS first_drop")
    for tag in ("first", "second"):
        lake.upsert("race_first_drop", rows, tag)
    assert not list((tmp_path / "lake/_staging/race_first_drop/second/merged").glob("race_bucket=*"))
    assert lake.read("race_first_drop").count() == 20


def test_an_earlier_snapshot_can_be_loaded_again(spark, tmp_path):
    lake, folder = Lake(spark, str(tmp_path / "lake")), data_dir("odd")
    first, *_, last = jobs.source(spark, folder).drops("circuits")
    names = [{(r.circuit_id, r.name) for r in jobs.ingest_circuits(spark, folder, lake, date).collect()} for date in (first, last, first)]
    assert names[0] == names[2] != names[1]


def test_small_batches_wait_and_settle_at_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), bucket_width=1)
    rows = lambda ids, date: spark.range(*ids).selectExpr("id AS race_id", f"'{date}' AS first_drop")
    found = lambda: {r.race_id: r.first_drop for r in Lake(spark, lake.root).read("race_first_drop").collect()}
    parts = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "lake/live/race_first_drop").glob("*/*.parquet")}
    lake.upsert("race_first_drop", rows((0, 20), "a"), "first")
    before = parts()
    lake.upsert("race_first_drop", rows((3, 5), "b"), "second")
    lake.upsert("race_first_drop", rows((4, 6), "c"), "third")
    expected = {i: "a" for i in range(20)} | {3: "b", 4: "c", 5: "c"}
    assert parts() == before and lake.waiting("race_first_drop") == ["second", "third"]
    assert found() == expected
    assert {r.race_id for r in lake.read_partitions("race_first_drop", [4, 7]).collect()} == {4, 7}

    lake.settle("race_first_drop")
    assert lake.waiting("race_first_drop") == [] and found() == expected
    assert len(before.items() - parts().items()) == 3  # the partitions of three races were written anew


def test_interrupted_settling_is_finished(spark, tmp_path, monkeypatch):
    rows = lambda ids, date: spark.range(*ids).selectExpr("id AS race_id", f"'{date}' AS first_drop")
    lake = Lake(spark, str(tmp_path / "lake"), bucket_width=10)
    lake.upsert("race_first_drop", rows((0, 20), "a"), "first")
    lake.upsert("race_first_drop", rows((9, 11), "b"), "second")
    real, moved = files.move, []

    def move(*args):
        if len(moved) == 1:
            raise OSError("stopped while publishing")
        moved.append(args)
        real(*args)

    monkeypatch.setattr(files, "move", move)
    with pytest.raises(OSError):
        lake.settle("race_first_drop")
    monkeypatch.setattr(files, "move", real)
    again = Lake(spark, lake.root)
    again.upsert("race_first_drop", rows((19, 21), "c"), "third")
    found = {r.race_id: r.first_drop for r in again.read("race_first_drop").collect()}
    assert found == {i: "a" for i in range(19)} | {9: "b", 10: "b", 19: "c", 20: "c"}


def test_selective_merge_of_a_small_batch(spark, tmp_path):
    """Forty invented scores, of which one is corrected and one is added later."""
    lake = Lake(spark, str(tmp_path / "lake"))
    score = lambda ids, position: spark.range(*ids).selectExpr(
        "2021 AS race_year", "'Red' AS team_name", "id AS driver_id", f"'{position}' AS driver_name", "10L AS race_id",
        f"{position} AS position", "1 AS points", "1 AS calculated_points",
        "timestamp'2024-01-01' AS created_date", "timestamp(NULL) AS updated_date",
    )
    table = "calculated_race_results"
    insert = {c: F.col(f"s.{c}") for c in [*lake._stored_schema(table).fieldNames()]}
    update = {"position": F.col("s.position")}
    lake.merge(table, score((0, 40), 1), "first", update, insert)
    lake.merge(table, score((39, 41), 2), "second", update, insert)
    assert lake.waiting(table) == ["second"]
    for _ in range(2):
        found = {r.driver_id: (r.position, r.driver_name) for r in lake.read(table).collect()}
        assert found == {i: (1, "1") for i in range(39)} | {39: (2, "1"), 40: (2, "2")}
        lake.settle(table)
