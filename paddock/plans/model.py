"""Predicting finishing order from facts known before the race.

Features per result: the grid slot (a pit-lane start, grid 0, counts as last),
the qualifying position, and the driver's and the team's mean finishing order
and starts over the races of earlier days, so a race never sees itself.
A linear model fitted with Spark ML on the training seasons scores every later
result; scores are turned into an order within each race. Validation seasons
at the end of the training range decide whether the model beats plain grid
order; if it does not, the grid order is used.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.reports import one_per_id
from paddock.plans.state import FeedState

FEATURES = [
    "grid_slot",
    "quali_slot",
    "driver_form",
    "driver_starts",
    "team_form",
    "team_starts",
]


def _form(per_race: DataFrame, key: str, prefix: str) -> DataFrame:
    """Mean finishing order and number of starts on earlier days, per ``key`` and race day.

    The window runs over one row per day, so the calendar bounds its partitions.
    """
    days = per_race.where("race_day IS NOT NULL").groupBy(key, "race_day").agg(
        F.sum("position_order").alias("_sum"), F.count("position_order").alias("_n")
    )
    earlier = Window.partitionBy(key).orderBy("race_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return days.select(
        key,
        "race_day",
        F.try_divide(F.sum("_sum").over(earlier), starts).alias(f"{prefix}_form"),
        starts.alias(f"{prefix}_starts"),
    )


def features(state: FeedState) -> DataFrame:
    """One row per current result with a race: label, season and pre-race features."""
    races = state.source.read("races", state.newest("races") or "").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("date").alias("race_day"),
    )
    races = one_per_id(races, "race_id", "race_year", "race_day")
    results = state.fact("results").join(races, "race_id")
    quali = (
        state.fact("qualifying")
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("quali"))
    )
    field = results.groupBy("race_id").agg(F.coalesce(F.max("grid"), F.lit(0)).alias("last_grid"))
    rows = (
        results.join(quali, ["race_id", "driver_id"], "left")
        .join(field, "race_id")
        .join(_form(results, "driver_id", "driver"), ["driver_id", "race_day"], "left")
        .join(_form(results, "constructor_id", "team"), ["constructor_id", "race_day"], "left")
    )
    last_slot = F.col("last_grid") + 1
    grid_slot = F.when(F.col("grid") >= 1, F.col("grid")).otherwise(last_slot)
    return rows.select(
        "result_id",
        "race_id",
        "race_year",
        F.col("position_order").cast("double").alias("label"),
        grid_slot.cast("double").alias("grid_slot"),
        F.coalesce(F.col("quali"), grid_slot).cast("double").alias("quali_slot"),
        F.coalesce(F.col("driver_form"), last_slot / 2).cast("double").alias(
            "driver_form"
        ),
        F.coalesce("driver_starts", F.lit(0)).cast("double").alias("driver_starts"),
        F.coalesce(F.col("team_form"), last_slot / 2).cast("double").alias(
            "team_form"
        ),
        F.coalesce("team_starts", F.lit(0)).cast("double").alias("team_starts"),
    )


def _order(scored: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("race_id").orderBy(F.col(score).asc(), F.col("result_id").asc())
    return scored.withColumn("predicted_order", F.row_number().over(w).cast("int"))


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    return assembler, model.fit(assembler.transform(train.where(F.col("label").isNotNull())))


def _mae(ordered: DataFrame) -> float:
    row = ordered.where(F.col("label").isNotNull()).agg(
        F.avg(F.abs(F.col("predicted_order") - F.col("label")))
    ).first()
    return float(row[0]) if row[0] is not None else float("inf")


def _scores(assembler, model, rows: DataFrame) -> DataFrame:
    return model.transform(assembler.transform(rows)).withColumnRenamed("prediction", "score")


def finish_position_model(
    state: FeedState,
    train_years: tuple[int, int] = (1994, 2015),
    first_scored: int = 2016,
    validation_seasons: int = 4,
) -> DataFrame:
    """Predicted finishing order for every result from ``first_scored`` on."""
    rows = features(state).checkpoint()
    lo, hi = train_years
    train = rows.where(F.col("race_year").between(lo, hi))
    scored = rows.where(F.col("race_year") >= first_scored)
    # Model or grid order: decided on the last training seasons, held out.
    fit_part = train.where(F.col("race_year") <= hi - validation_seasons)
    check = train.where(F.col("race_year") > hi - validation_seasons)
    use_model = False
    if fit_part.limit(1).count() and check.limit(1).count():
        assembler, model = _fit(fit_part)
        model_mae = _mae(_order(_scores(assembler, model, check), "score"))
        grid_mae = _mae(_order(check, "grid_slot"))
        use_model = model_mae <= grid_mae
    if use_model:
        assembler, model = _fit(train)
        ordered = _order(_scores(assembler, model, scored), "score")
    else:
        ordered = _order(scored, "grid_slot")
    return ordered.select("result_id", "race_id", "predicted_order")
