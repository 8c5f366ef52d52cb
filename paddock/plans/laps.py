"""What lap timing tells about a race: the gaps lap by lap, overtakes on the
track, and periods in which the whole field was slowed.

Windows span one driver's race, or one lap of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import digits_to_int
from paddock.plans.state import FeedState


def race_trace(laps: DataFrame) -> DataFrame:
    """Elapsed time, place, gap to the leader and interval to the car ahead, after every lap.

    A driver's elapsed time ends before the first lap that is missing or has no time. Drivers
    level on time share place, gap and interval.
    """
    so_far = (
        Window.partitionBy("race_id", "driver_id")
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timed = (
        laps.where("lap >= 1")
        .select(
            "race_id",
            "driver_id",
            "lap",
            F.sum("milliseconds").over(so_far).alias("elapsed_ms"),
            F.count("milliseconds").over(so_far).alias("_timed"),
        )
        .where("_timed = lap")
    )
    field = Window.partitionBy("race_id", "lap").orderBy("elapsed_ms")
    ahead = F.max("elapsed_ms").over(field.rangeBetween(Window.unboundedPreceding, -1))
    return timed.select(
        "race_id",
        "driver_id",
        "lap",
        "elapsed_ms",
        F.rank().over(field).cast("int").alias("place"),
        (F.col("elapsed_ms") - F.first("elapsed_ms").over(field)).alias("gap_ms"),
        (F.col("elapsed_ms") - ahead).alias("interval_ms"),
    )


def on_track_overtakes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Who passed whom on which lap, without places that changed hands through pit stops.

    Both cars need a running position on the lap and the one before, and no stop on either.
    Races without any stored stop are left out. Cars are compared within one lap of one race,
    and only pairs that changed order leave the join.
    """
    stopped = stops.where("lap IS NOT NULL").select("race_id", "driver_id", "lap").distinct()
    rows = (
        laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
        .join(stopped.withColumn("stopped", F.lit(True)), ["race_id", "driver_id", "lap"], "left")
        .select(
            "race_id",
            "driver_id",
            "lap",
            F.when(F.col("stopped").isNull(), digits_to_int("position")).alias("position"),
        )
    )
    race = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moved = rows.select(
        "*",
        F.when(F.lag("lap").over(race) == F.col("lap") - 1, F.lag("position").over(race)).alias("before"),
    ).where("position IS NOT NULL AND before IS NOT NULL")
    passed = moved.select(
        "race_id",
        "lap",
        F.col("driver_id").alias("overtaken_id"),
        F.col("position").alias("_position"),
        F.col("before").alias("_before"),
    )
    return (
        moved.join(passed, ["race_id", "lap"])
        .where("before > _before AND position < _position")
        .select("race_id", "lap", "driver_id", "overtaken_id", "position")
    )


def neutralised_periods(laps: DataFrame, slower: tuple[int, int] = (6, 5)) -> DataFrame:
    """Runs of laps on which the field's median time was at least ``slower`` times the race's.

    ``slower`` is a ratio of whole numbers. A lap without times ends a run.
    """

    def median(name: str):
        return F.expr(f"CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY {name}) AS BIGINT)")

    paces = (
        laps.where("milliseconds IS NOT NULL")
        .groupBy("race_id", "lap")
        .agg(median("milliseconds").alias("pace"))
    )
    races = paces.groupBy("race_id").agg(median("pace").alias("race_pace"))
    slow = paces.join(races, "race_id").where(F.col("pace") * slower[1] >= F.col("race_pace") * slower[0])
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return (
        slow.withColumn("_run", run)
        .groupBy("race_id", "_run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).cast("int").alias("laps"),
            (F.avg("pace") / F.first("race_pace")).alias("slowdown"),
        )
        .drop("_run")
    )


def stops_with_positions(laps: DataFrame, stops: DataFrame, before: int, after: int) -> DataFrame:
    """Each driver's stopping laps with the running positions around them.

    Returns race_id, driver_id, stop_lap, the driver's previous and next stop (previous_stop, next_stop) and
    `near`, a map from the laps at most `before` earlier and `after` later to the position then.
    Laps without a position that reads as a whole number are not in it.
    """
    race = Window.partitionBy("race_id", "driver_id").orderBy("stop_lap")
    stopped = stops.where("lap IS NOT NULL").select("race_id", "driver_id", F.col("lap").alias("stop_lap")).distinct()
    stopped = stopped.select(
        "*", F.lag("stop_lap").over(race).alias("previous_stop"), F.lead("stop_lap").over(race).alias("next_stop")
    )
    each = stopped.groupBy("race_id", "driver_id").agg(F.collect_list(F.struct("stop_lap", "previous_stop", "next_stop")).alias("stops"))
    placed = laps.select("race_id", "driver_id", "lap", digits_to_int("position").alias("position")).where("position IS NOT NULL")
    # Laps meet all stops of their driver's race, which lie together: both sides stay in their partitions.
    met = placed.join(each.hint("merge"), ["race_id", "driver_id"])
    around = F.expr(f"filter(stops, x -> lap BETWEEN x.stop_lap - {before} AND x.stop_lap + {after})")
    met = met.select("race_id", "driver_id", "lap", "position", F.inline(around))
    near = F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("near")
    return met.groupBy(*stopped.columns).agg(near)


def undercuts(laps: DataFrame, stops: DataFrame, within: int = 3) -> DataFrame:
    """Who stopped first and so came out ahead of a rival who had been in front.

    The rival stops at most ``within`` laps later. Both need a position on the lap before the first
    stop and on the lap after the second, and neither stops again between. Stops meet only those
    on the few laps that follow, by race and lap.
    """
    found = stops_with_positions(laps, stops, within + 1, within + 1)
    first = found.select("*", F.explode(F.expr(f"sequence(stop_lap + 1, stop_lap + {within})")).alias("rival_stop_lap")).alias("a")
    then = found.withColumnRenamed("stop_lap", "rival_stop_lap").withColumnRenamed("driver_id", "rival_id").alias("b")
    pairs = first.join(then.hint("merge"), ["race_id", "rival_stop_lap"]).where("driver_id <> rival_id")
    at = lambda side, lap: F.try_element_at(F.col(f"{side}.near"), lap)
    start, end = F.col("stop_lap") - 1, F.col("rival_stop_lap") + 1
    alone = (
        F.coalesce(F.col("a.next_stop") > end, F.lit(True))
        & F.coalesce(F.col("b.next_stop") > end, F.lit(True))
        & F.coalesce(F.col("b.previous_stop") < F.col("stop_lap"), F.lit(True))
    )
    passed = pairs.where(alone & (at("b", start) < at("a", start)) & (at("b", end) > at("a", end)))
    return passed.select("race_id", "driver_id", "rival_id", "stop_lap", "rival_stop_lap", at("a", end).alias("position"))


def comeback_drives(laps: DataFrame, stops: DataFrame, within: int = 10) -> DataFrame:
    """Pit stops that cost a driver places which are all regained ``within`` laps, before the next stop.

    The laps after a stop are read in order: the first of the stopping lap and the next with a
    worse position than before opens the chase, and the first later lap with the old position or a
    better one ends it.
    """
    found = stops_with_positions(laps, stops, 1, within)
    before = F.try_element_at("near", F.col("stop_lap") - 1)
    found = found.select("*", before.alias("position_before"), F.array_sort(F.map_entries("near")).alias("seen"))
    worse = F.expr("filter(seen, x -> x.key BETWEEN stop_lap AND stop_lap + 1 AND x.value > position_before)")
    found = found.withColumn("lost_lap", F.get(worse, F.lit(0))["key"])
    back = F.expr("filter(seen, x -> x.key > lost_lap AND x.value <= position_before)")
    found = found.withColumn("regained_lap", F.get(back, F.lit(0))["key"])
    found = found.where("regained_lap IS NOT NULL AND (next_stop IS NULL OR next_stop > regained_lap)")
    worst = F.expr("array_max(transform(filter(seen, x -> x.key BETWEEN lost_lap AND regained_lap), x -> x.value))")
    return found.select(
        "race_id", "driver_id", "stop_lap", "regained_lap", "position_before", (worst - F.col("position_before")).alias("places_lost")
    )


def lap_record_progression(state: FeedState) -> DataFrame:
    """Every lap that broke a circuit's race lap record: by how much, and how long it stood.

    A record is the best of its day and beats all earlier days; laps that share it all appear.
    Windows run over one row per circuit and day.
    """
    raw = state.source.read("races", state.newest("races") or "")
    races = raw.groupBy(F.col("raceId").alias("race_id")).agg(F.min("circuitId").alias("circuit_id"), F.min("date").alias("race_day"))
    races = races.where("circuit_id IS NOT NULL AND race_day IS NOT NULL")
    laps = state.fact("lap_times").select("race_id", "driver_id", "lap", F.col("milliseconds").alias("lap_ms"))
    laps = laps.where("lap_ms IS NOT NULL")

    days = laps.groupBy("race_id").agg(F.min("lap_ms").alias("lap_ms")).join(races, "race_id")
    days = days.groupBy("circuit_id", "race_day").agg(F.min("lap_ms").alias("lap_ms"))
    by_day = Window.partitionBy("circuit_id").orderBy("race_day")
    record = F.min("lap_ms").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    records = days.withColumn("improved_ms", record - F.col("lap_ms")).where("improved_ms IS NULL OR improved_ms > 0")
    records = records.withColumn("days_held", F.date_diff(F.lead("race_day").over(by_day), "race_day"))
    found = laps.join(races.join(records, ["circuit_id", "race_day"]), ["race_id", "lap_ms"])
    return found.select("circuit_id", "race_id", "driver_id", "lap", "race_day", "lap_ms", "improved_ms", "days_held")
