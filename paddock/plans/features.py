"""What was known of driver, team and circuit before each race, for models that learn results.

History is first summed up per day, so that windows run over days instead of all entries: a driver
or team in nearly every race has no more of them than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.state import FeedState

#: Latest entries whose finishing order counts as recent form, and days of a team's recent points.
RECENT, SEASON = 5, 365


def race_entries(state: FeedState) -> DataFrame:
    """One row per race and driver, the one with the highest result id, with the race's day and circuit."""
    raw = state.source.read("races", state.newest("races") or "")
    races = raw.groupBy(F.col("raceId").alias("race_id")).agg(F.min("circuitId").alias("circuit_id"), F.min("date").alias("day"))
    row = F.struct("result_id", "constructor_id", "position", "position_order", F.coalesce("points", F.lit(0)).alias("points"))
    results = state.fact("results").where("driver_id IS NOT NULL").groupBy("race_id", "driver_id").agg(F.max(row).alias("row"))
    return results.select("race_id", "driver_id", "row.*").join(races.where("day IS NOT NULL"), "race_id")


def pre_race_features(state: FeedState) -> DataFrame:
    """Per entry: starts, wins, starts at the circuit, days since the last start, form, team's points.

    Only earlier days count. Means and days are null where there is nothing to take them from.
    """
    entries = race_entries(state).select("race_id", "driver_id", "constructor_id", "circuit_id", "day", "position", "position_order", "points")
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda name, *keys: F.coalesce(F.sum(name).over(earlier(*keys)), F.lit(0))

    latest = Window.partitionBy("driver_id", "day").orderBy(F.desc("race_id"))
    ranked = entries.withColumn("nth", F.row_number().over(latest))
    form = F.when(F.col("nth") <= RECENT, F.struct("day", "race_id", "position_order"))
    days = ranked.groupBy("driver_id", "day").agg(
        F.count("*").alias("entries"), F.count_if(F.col("position") == 1).alias("won"), F.collect_list(form).alias("form")
    )
    # Each day has at least one entry, so the last RECENT days hold the last RECENT entries.
    last_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(-RECENT, -1)
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("form").over(last_days)), asc=False), 1, RECENT)
    placed = F.filter(F.transform(recent, lambda e: e["position_order"]), lambda order: order.isNotNull())
    total = F.aggregate(placed, F.lit(0).cast("double"), lambda a, b: a + b)
    drivers = days.select(
        "driver_id",
        "day",
        so_far("entries", "driver_id").alias("starts"),
        so_far("won", "driver_id").alias("wins"),
        F.date_diff("day", F.max("day").over(earlier("driver_id"))).alias("days_since_last"),
        F.when(F.size(placed) > 0, total / F.size(placed)).alias("recent_order"),
    )

    at_circuit = entries.where("circuit_id IS NOT NULL").groupBy("driver_id", "circuit_id", "day").agg(F.count("*").alias("entries"))
    at_circuit = at_circuit.withColumn("circuit_starts", so_far("entries", "driver_id", "circuit_id")).drop("entries")

    teams = entries.where("constructor_id IS NOT NULL").groupBy("constructor_id", "day")
    teams = teams.agg(F.sum("points").alias("points"), F.count("*").alias("entries"))
    season = Window.partitionBy("constructor_id").orderBy(F.unix_date("day")).rangeBetween(-SEASON, -1)
    mean = F.sum("points").over(season) / F.sum("entries").over(season)
    teams = teams.select("constructor_id", "day", mean.alias("team_points"))

    out = entries.join(drivers, ["driver_id", "day"])
    out = out.join(at_circuit, ["driver_id", "circuit_id", "day"], "left").join(teams, ["constructor_id", "day"], "left")
    return out.select(
        "race_id", "driver_id", "starts", "wins", F.coalesce("circuit_starts", F.lit(0)).cast("long").alias("circuit_starts"),
        "days_since_last", "recent_order", F.col("team_points").cast("double").alias("team_points"),
    )
