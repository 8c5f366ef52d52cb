"""Pure merge operators on tiny invented tables."""

from pyspark.sql import functions as F

from paddock.operators.dedup import keep_lowest
from paddock.operators.merge import (
    first_and_last_per_key,
    latest_per_key,
    merge_selective,
    upsert_rows,
    with_totals,
)
from paddock.operators.ranking import top_k


def test_upsert_replaces_matches_keeps_others_and_nulls_win(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    rows = sorted(tuple(r) for r in upsert_rows(target, source, ["k"]).collect())
    assert rows == [(1, "a"), (2, None), (3, "c")]


def test_selective_merge_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "old", 5, None)], "k int, name string, pos int, upd string")
    source = spark.createDataFrame([(1, "new", None, None), (2, "two", 3, None)],
                                   "k int, name string, pos int, upd string")
    merged = merge_selective(
        target, source, ["k"],
        update={"pos": F.col("s.pos"), "upd": F.lit("now")},
        insert={"k": F.col("s.k"), "name": F.col("s.name"), "pos": F.col("s.pos")},
    )
    rows = sorted(tuple(r) for r in merged.collect())
    # The match keeps its name, takes the NULL position and is stamped; the new
    # row is inserted without a stamp.
    assert rows == [(1, "old", None, "now"), (2, "two", 3, None)]


def test_final_state_helpers(spark):
    batches = spark.createDataFrame(
        [(1, "x", 10, "d1"), (1, "y", 20, "d2"), (2, "z", 30, "d1")],
        "k int, name string, pos int, file_date string",
    )
    latest = sorted(tuple(r) for r in latest_per_key(batches, ["k"]).collect())
    assert latest == [(1, "y", 20, "d2"), (2, "z", 30, "d1")]
    state = {
        r.k: (r.name, r.pos, r._batches)
        for r in first_and_last_per_key(batches, ["k"], ["name"], ["pos"]).collect()
    }
    assert state == {1: ("x", 20, 2), 2: ("z", 30, 1)}


def test_keep_lowest_collapses_repeats_and_groups_nulls(spark):
    rows = spark.createDataFrame(
        [(5, 1, None), (3, 1, None), (3, 1, None), (7, 2, 9)], "id int, race int, driver int"
    )
    kept = sorted(tuple(r) for r in keep_lowest(rows, ["race", "driver"], "id").collect())
    assert kept == [(3, 1, None), (7, 2, 9)]


def test_top_k_keeps_ties_and_totals_attach(spark):
    df = spark.createDataFrame([("a", 10), ("b", 8), ("c", 8), ("d", 1)], "n string, v int")
    top = sorted(r.n for r in top_k(df, [F.col("v").desc()], 2, "r").collect())
    assert top == ["a", "b", "c"]
    total = df.agg(F.sum("v").alias("t"))
    assert {r.n: r.t for r in with_totals(df, total).collect()} == {n: 27 for n in "abcd"}
