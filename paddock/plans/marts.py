"""Presentation marts as pure DataFrame functions.

``race_results`` widens results with race, circuit, driver and team;
``standings`` totals points and wins per season and ranks them;
``calculated_results`` scores top-ten finishes on an era-neutral 10..1 scale.
Joins are plain inner equi-joins without hints: the dimensions are small and
adaptive execution broadcasts them after measuring their size, while the fact
side never moves more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.ranking import with_rank


def _stamp(now):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now=None,
) -> DataFrame:
    """One row per result that has a race, the race's circuit, a driver and a team."""
    r = results.alias("r")
    ra = races.alias("ra")
    c = circuits.alias("c")
    d = drivers.alias("d")
    co = constructors.alias("co")
    joined = (
        r.join(ra, F.col("r.race_id") == F.col("ra.race_id"))
        .join(c, F.col("ra.circuit_id") == F.col("c.circuit_id"))
        .join(d, F.col("r.driver_id") == F.col("d.driver_id"))
        .join(co, F.col("r.constructor_id") == F.col("co.constructor_id"))
    )
    return race_results_columns(joined, now)


def race_results_columns(joined: DataFrame, now=None) -> DataFrame:
    """The race_results projection of results (``r``) joined to races (``ra``),
    circuits (``c``), drivers (``d``) and constructors (``co``)."""
    return joined.select(
        F.col("r.race_id").alias("result_race_id"),
        F.col("ra.race_year").alias("race_year"),
        F.col("ra.name").alias("race_name"),
        F.col("ra.race_timestamp").alias("race_date"),
        F.col("c.location").alias("circuit_location"),
        F.col("d.name").alias("driver_name"),
        F.col("d.number").alias("driver_number"),
        F.col("d.nationality").alias("driver_nationality"),
        F.col("co.name").alias("team"),
        F.col("r.grid").alias("grid"),
        F.col("r.fastest_lap").alias("fastest_lap"),
        F.col("r.time").alias("race_time"),
        F.col("r.points").alias("points"),
        F.col("r.position").alias("position"),
        F.col("r.file_date").alias("result_file_date"),
        _stamp(now).alias("created_date"),
    )


def standings(race_results_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (race_year, *group_cols): total points, wins and the season rank.

    NULL keys group together; a group whose points are all NULL totals NULL and
    ranks after every other. Ties on points are split by wins, then shared.
    The rank window is partitioned by season over already-aggregated rows.
    """
    totals = race_results_df.groupBy("race_year", *group_cols).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    order = [F.col("total_points").desc_nulls_last(), F.col("wins").desc()]
    return with_rank(totals, ["race_year"], order, "rank")


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["driver_name", "driver_nationality"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ["team"])


def calculated_results(
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    races: DataFrame,
    cutoff: int = 10,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Top-``cutoff`` finishes scored ``cutoff + 1 - position``; points truncated to INT.

    Circuits are not joined, so a race with an unknown circuit keeps its scores.
    ``file_date`` of ``results`` is carried through. ``extra_keys`` are columns
    present on every input that must also match (the drop a dimension row is
    current for, when scoring many drops at once).
    """
    r = results.where(F.col("position").between(1, cutoff)).alias("r")
    d = drivers.alias("d")
    co = constructors.alias("co")
    ra = races.alias("ra")

    def on(left: str, right: str, col: str):
        cond = F.col(f"{left}.{col}") == F.col(f"{right}.{col}")
        for k in extra_keys:
            cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
        return cond

    joined = (
        r.join(d, on("r", "d", "driver_id"))
        .join(co, on("r", "co", "constructor_id"))
        .join(ra, on("r", "ra", "race_id"))
    )
    return joined.select(
        F.col("ra.race_year").alias("race_year"),
        F.col("co.name").alias("team_name"),
        F.col("r.driver_id").alias("driver_id"),
        F.col("d.name").alias("driver_name"),
        F.col("r.race_id").alias("race_id"),
        F.col("r.position").alias("position"),
        F.col("r.points").cast("int").alias("points"),
        position_score(F.col("r.position"), cutoff).cast("int").alias("calculated_points"),
        F.col("r.file_date").alias("file_date"),
    )
