"""Dominance analytics over the scored table (era-neutral 10..1 scores).

Drivers and teams are grouped by name. ``total_races`` counts scored top-ten
finishes (for a team, every car's finish), ``total_points`` sums the scores and
``avg_points`` is their mean. The thresholds and eras are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import with_rank


def measures(
    scored: DataFrame,
    keys: list[str],
    points_name: str = "total_points",
    avg_name: str = "avg_points",
) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias(points_name),
        F.avg("calculated_points").alias(avg_name),
    )


def _era(scored: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    if years is None:
        return scored
    return scored.where(F.col("race_year").between(years[0], years[1]))


def dominance(
    scored: DataFrame,
    name_col: str,
    min_races: int,
    years: tuple[int, int] | None = None,
    points_name: str = "total_points",
    avg_name: str = "avg_points",
) -> DataFrame:
    """Names with at least ``min_races`` scored finishes (within ``years``), best mean first."""
    board = measures(_era(scored, years), [name_col], points_name, avg_name)
    return board.where(F.col("total_races") >= min_races).orderBy(F.col(avg_name).desc())


def ranked_dominance(
    scored: DataFrame, name_col: str, min_races: int, rank_name: str
) -> DataFrame:
    """The all-time board with a competition rank by mean, ranked after the threshold.

    The global rank window sees one row per name, so its single task stays small.
    """
    board = measures(scored, [name_col]).where(F.col("total_races") >= min_races)
    return with_rank(board, [], [F.col("avg_points").desc()], rank_name).orderBy(rank_name)


def leader_trend(
    scored: DataFrame, name_col: str, min_races: int, k: int, rank_name: str
) -> DataFrame:
    """Season-by-season measures of the names ranked ``k`` or better all-time.

    One pass over the scored rows: per-season measures are aggregated first,
    and the all-time board (threshold, mean, rank) is rolled up from them, so
    the leader filter is a semi join between two small aggregated tables.
    """
    season = measures(scored, ["race_year", name_col])
    board = (
        season.groupBy(name_col)
        .agg(
            F.sum("total_races").alias("total_races"),
            F.sum("total_points").alias("total_points"),
        )
        .where(F.col("total_races") >= min_races)
        .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    )
    leaders = with_rank(board, [], [F.col("avg_points").desc()], rank_name).where(
        F.col(rank_name) <= k
    )
    kept = season.join(
        leaders.select(F.col(name_col).alias("_leader")),
        season[name_col].eqNullSafe(F.col("_leader")),
        "left_semi",
    )
    return kept.orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Rank-one rows of both standings; a shared first place gives several rows."""
    drivers = driver_standings.where(F.col("rank") == 1).select(
        "race_year",
        F.lit("driver").alias("kind"),
        F.col("driver_name").alias("name"),
        "total_points",
        "wins",
    )
    teams = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"), "total_points", "wins"
    )
    return drivers.unionByName(teams)
