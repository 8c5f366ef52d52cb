"""Ratings of drivers and cars, and the odds of the unfinished season.

The iterative jobs keep one row per driver (or car) and write it to the session's work
folder in every round. A lost executor repeats one round at most, and as Spark knows the
size of written tables, it broadcasts them while they are small and shuffles them later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.storage import scratch_folder


def written(df: DataFrame, *by: str) -> DataFrame:
    """``df`` written to a new folder, partitioned if asked, and read back."""
    path = scratch_folder(df.sparkSession, "ratings")
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seasons_of(races: DataFrame) -> DataFrame:
    """race_id and race_year; the smallest year where a race is listed with several."""
    return races.groupBy("race_id").agg(F.min("race_year").alias("race_year")).where("race_year IS NOT NULL")


def head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and pair of drivers who met: race_year, driver_id, rival_id, and the share of
    their shared races that the driver won, level finishes counting half.

    Pairs are formed within one race, whose field is bounded by the sport.
    """
    entries = (
        results.where("driver_id IS NOT NULL AND position_order IS NOT NULL")
        .join(seasons_of(races), "race_id")
        .groupBy("race_year", "race_id", "driver_id")
        .agg(F.min("position_order").alias("place"))
    )
    rivals = entries.select("race_id", F.col("driver_id").alias("rival_id"), F.col("place").alias("rival_place"))
    won = F.when(F.col("place") < F.col("rival_place"), 1.0).when(F.col("place") == F.col("rival_place"), 0.5)
    return (
        entries.join(rivals, "race_id")
        .where("driver_id <> rival_id")
        .groupBy("race_year", "driver_id", "rival_id")
        .agg(F.avg(won.otherwise(0.0)).alias("share"))
    )


def elo_by_season(results: DataFrame, races: DataFrame, start: float = 1500.0, step: float = 32.0) -> DataFrame:
    """Elo ratings updated once per season from that season's head-to-head record.

    race_year, driver_id, rating after the season, races, opponents. All drivers of a season
    change at once, by up to ``step``; seasons follow in order, one small job each.
    """
    driven = (
        results.where("driver_id IS NOT NULL AND position_order IS NOT NULL")
        .join(seasons_of(races), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(F.count_distinct("race_id").alias("races"))
    )
    pairs = written(head_to_head(results, races).repartition("race_year"), "race_year")
    record = pairs.groupBy("race_year", "driver_id").agg(F.sum("share").alias("won"), F.count("*").alias("opponents"))
    driven = written(driven.join(record, ["race_year", "driver_id"], "left").fillna(0, ["won", "opponents"]))
    sizes = driven.groupBy("race_year").count().orderBy("race_year").collect()  # one row per season
    ratings = written(driven.select("driver_id").distinct().withColumn("rating", F.lit(start)))
    seasons = []
    for year, drivers in sizes:
        rivals = ratings.select(F.col("driver_id").alias("rival_id"), F.col("rating").alias("rival_rating"))
        chance = 1 / (1 + F.pow(F.lit(10.0), (F.col("rival_rating") - F.col("rating")) / 400))
        expected = (
            pairs.where(F.col("race_year") == year)
            .join(ratings, "driver_id")
            .join(rivals, "rival_id")
            .groupBy("driver_id")
            .agg(F.sum(chance).alias("expected"))
        )
        season = driven.where(F.col("race_year") == year).join(expected, "driver_id", "left")
        gain = F.coalesce((F.col("won") - F.col("expected")) * step / max(drivers - 1, 1), F.lit(0.0))
        ratings = written(
            ratings.select("driver_id", "rating")
            .join(season, "driver_id", "left")
            .withColumn("rating", F.col("rating") + gain)
            .select("race_year", "driver_id", "rating", "races", "opponents")
        )
        seasons.append(ratings.where("race_year IS NOT NULL"))
    if not seasons:
        return driven.select("race_year", "driver_id", F.lit(start).alias("rating"), "races", "opponents")
    return reduce(DataFrame.unionByName, seasons)


def driver_and_car(results: DataFrame, races: DataFrame, accuracy: float = 1e-7) -> DataFrame:
    """How strong each driver was in an average car, and each season's car with an average driver.

    In a race a driver beats a share of the others. Driver and car effects that add up to that
    share, less one half, are fitted by least squares with a unit ridge penalty. The normal
    equations are solved by conjugate gradients over the table of who drove which car; as the
    penalty bounds their eigenvalues from below by one, the residual bounds the error.
    """
    seated = (
        results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL AND position_order IS NOT NULL")
        .join(seasons_of(races), "race_id")
        .groupBy("race_id", "race_year", "driver_id")
        .agg(F.min(F.struct("position_order", "result_id", "constructor_id")).alias("best"))
        .select("race_id", "race_year", "driver_id", "best.constructor_id", F.col("best.position_order").alias("place"))
    )
    race = Window.partitionBy("race_id")
    level = F.count("*").over(Window.partitionBy("race_id", "place"))
    others = F.count("*").over(race) - 1
    behind = others + 1 - (F.rank().over(race.orderBy("place")) - 1) - level
    starts = seated.select("*", ((behind + (level - 1) / 2)).alias("beaten"), others.alias("others")).where("others > 0")
    links = starts.groupBy("driver_id", "constructor_id", "race_year").agg(
        F.count("*").alias("n"), F.sum(F.col("beaten") / F.col("others") - 0.5).alias("total")
    )
    driver = F.struct("driver_id", F.lit(None).cast("long").alias("constructor_id"), F.lit(None).cast("int").alias("race_year"))
    car = F.struct(F.lit(None).cast("long").alias("driver_id"), "constructor_id", "race_year")
    key = lambda kind, *ids: F.concat_ws(":", F.lit(kind), *ids)
    ends = [(key("d", "driver_id"), driver), (key("c", "constructor_id", "race_year"), car)]
    sides = [
        links.select(a.alias("node"), about.alias("about"), b.alias("other"), "n", "total")
        for (a, about), (b, _) in (ends, ends[::-1])
    ]
    edges = written(sides[0].unionByName(sides[1]))
    nodes = edges.groupBy("node").agg(
        F.first("about").alias("about"), F.sum("n").alias("starts"), F.sum("total").alias("r")
    )
    nodes = nodes.withColumns({"x": F.lit(0.0), "p": F.col("r") / (F.col("starts") + 1)})
    weight = F.col("starts") + 1
    nodes = written(nodes)
    while True:
        pushed = edges.join(nodes.select(F.col("node").alias("other"), F.col("p").alias("other_p")), "other")
        pushed = pushed.groupBy("node").agg(F.sum(F.col("n") * F.col("other_p")).alias("q"))
        nodes = written(nodes.join(pushed, "node").withColumn("q", F.col("q") + weight * F.col("p")))
        sums = nodes.agg(
            F.sum(F.col("r") * F.col("r") / weight),
            F.sum(F.col("p") * F.col("q")),
            F.sum(F.col("r") * F.col("q") / weight),
            F.sum(F.col("q") * F.col("q") / weight),
            F.sum(F.col("r") * F.col("r")),
        ).first()
        if not sums[4] or sums[4] ** 0.5 < accuracy:
            break
        length = sums[0] / sums[1]
        turn = max(sums[0] - 2 * length * sums[2] + length**2 * sums[3], 0.0) / sums[0]
        left = F.col("r") - length * F.col("q")
        nodes = nodes.select(
            "node",
            "about",
            "starts",
            left.alias("r"),
            (F.col("x") + length * F.col("p")).alias("x"),
            (left / weight + turn * F.col("p")).alias("p"),
        )
    kind = F.when(F.col("about.driver_id").isNotNull(), "driver").otherwise("car")
    return nodes.select(kind.alias("kind"), "about.*", "starts", (F.col("x") + 0.5).alias("rating"))


def title_odds(results: DataFrame, races: DataFrame, trials: int = 20_000, seed: int = 1) -> DataFrame:
    """Expected final points, and the chances of the title and of a top-three place.

    Each race still to come in the latest season repeats one of its run races, drawn with equal
    chance. Expected points are exact; chances are shares of ``trials`` simulated seasons, whose
    standard error is at most 0.5 / sqrt(trials). Draws are hashes, so repeated tasks agree.
    """
    years = seasons_of(races)
    scored = results.join(years, "race_id")
    season = scored.agg(F.max("race_year")).first()[0]
    scored = scored.where(F.col("race_year").eqNullSafe(F.lit(season).cast("int")))
    run = scored.select("race_id").distinct()
    run = run.withColumn("pick", F.row_number().over(Window.orderBy("race_id")) - 1)
    run = written(run)
    held = run.count()
    to_come = years.where(F.col("race_year").eqNullSafe(F.lit(season).cast("int"))).count() - held
    per_race = (
        scored.where("driver_id IS NOT NULL")
        .groupBy("race_id", "driver_id")
        .agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
        .join(run, "race_id")
    )
    so_far = per_race.groupBy("driver_id").agg(F.sum("points").alias("points"))
    spark = results.sparkSession
    draws = spark.range(trials * to_come).select(
        (F.col("id") % trials).alias("trial"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(held, 1))).alias("pick")
    )
    draws = draws.groupBy("trial", "pick").count()
    more = draws.join(per_race.where("points <> 0"), "pick").select(
        "trial", "driver_id", (F.col("points") * F.col("count")).alias("points")
    )
    first = so_far.select(F.explode(F.expr(f"sequence(0L, {trials - 1}L)")).alias("trial"), "driver_id", "points")
    ends = first.unionByName(more).groupBy("trial", "driver_id").agg(F.round(F.sum("points"), 6).alias("points"))
    place = F.rank().over(Window.partitionBy("trial").orderBy(F.desc("points")))
    chances = ends.withColumn("place", place).groupBy("driver_id").agg(
        (F.count_if(F.col("place") == 1) / trials).alias("title_chance"),
        (F.count_if(F.col("place") <= 3) / trials).alias("top3_chance"),
    )
    expected = F.col("points") * (1 + to_come / max(held, 1))
    return so_far.join(chances, "driver_id").select(
        "driver_id", "points", expected.alias("expected_points"), "title_chance", "top3_chance"
    )
