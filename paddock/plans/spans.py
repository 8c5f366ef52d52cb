"""Lap times and drivers of any span of seasons, from small stored summaries.

Each drop's laps are read once, when it arrives, and leave one summary per race: the number of
timed laps, a sketch of their times and one of the drivers. Summaries merge, so every span of
seasons is answered from them. Times are in KLL sketches, whose quantiles are real lap times with
a rank error of well under one percent, and drivers in HyperLogLog sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch of lap times; 1000 gives a rank error of about 0.3 %.
TIMES_SIZE = 1000
#: Buckets of a sketch of drivers as a power of two; 14 gives an error of about 0.8 %.
DRIVERS_SIZE = 14
SUMMARY = "race_id long, laps long, times binary, drivers binary, file_date string"


def store_summaries(laps: DataFrame, file_date: str, target: str) -> None:
    """Add the summaries of one drop's raw laps to those in ``target``; others are left as they are.

    Fails if the drop has summaries already. Laps without a time are ignored.
    """
    timed = laps.where("milliseconds IS NOT NULL")
    summaries = timed.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.kll_sketch_agg_bigint(F.col("milliseconds").cast("long"), TIMES_SIZE).alias("times"),
        F.hll_sketch_agg("driverId", DRIVERS_SIZE).alias("drivers"),
    )
    summaries.write.parquet(f"{target}/file_date={file_date}")


def season_spans(summaries: DataFrame, races: DataFrame) -> DataFrame:
    """Laps, median and 90th-percentile time and number of drivers from any season to any later one.

    ``races`` has race_id and race_year; a race with several years counts for the smallest. From
    each first season on, the seasons' summaries are merged one after the other.
    """
    years = races.groupBy("race_id").agg(F.min("race_year").alias("last_year")).where("last_year IS NOT NULL")
    seasons = summaries.join(years, "race_id").groupBy("last_year").agg(
        F.sum("laps").alias("laps"),
        F.kll_merge_agg_bigint("times").alias("times"),
        F.hll_union_agg("drivers").alias("drivers"),
    )
    known = seasons.select(F.col("last_year").alias("first_year"))
    earliest = known.agg(F.min("first_year")).first()[0]
    spans = seasons.withColumn("first_year", F.explode(F.sequence(F.lit(earliest).cast("int"), "last_year")))
    spans = spans.join(known, "first_year", "left_semi")
    so_far = Window.partitionBy("first_year").orderBy("last_year").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select(
        "first_year",
        "last_year",
        F.sum("laps").over(so_far).alias("laps"),
        F.kll_merge_agg_bigint("times").over(so_far).alias("times"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far)).alias("drivers_est"),
    )
    at = lambda share: F.kll_sketch_get_quantile_bigint("times", F.lit(share)).cast("int")
    return merged.select("first_year", "last_year", "laps", at(0.5).alias("median_ms"), at(0.9).alias("p90_ms"), "drivers_est")
