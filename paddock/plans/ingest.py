"""Ingestion: raw drop rows to processed tables.

Each dataset has a pure ``clean_<dataset>`` transform (rename to snake_case, drop
unused columns, add lineage and the batch clock) and a load mode: dimensions
are full snapshots that replace the table, facts are keyed rows upserted into
it. The transforms accept any number of drops at once (``file_date`` travels
with every row), so the same code serves a single-drop load and a rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import combine_date_time, full_name
from paddock.operators.dedup import mark_lowest
from paddock.operators.keys import any_null


# Label of the upstream results feed, stamped on the circuits table.
DATA_SOURCE = "Ergast API"


def _ts(now: dt.datetime | None):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def clean_circuits(
    raw: DataFrame, now=None, data_source: str = DATA_SOURCE, extra: Sequence[str] = ()
) -> DataFrame:
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit(data_source).alias("data_source"),
        "file_date",
        _ts(now).alias("ingestion_date"),
        *extra,
    )


def clean_races(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    """Races keep six columns; date and start time fold into ``race_timestamp``."""
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        combine_date_time("date", "time").alias("race_timestamp"),
        *extra,
    )


def clean_constructors(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
        _ts(now).alias("ingestion_date"),
        "file_date",
        *extra,
    )


def clean_drivers(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name("name.forename", "name.surname").alias("name"),
        "dob",
        "nationality",
        _ts(now).alias("ingestion_date"),
        "file_date",
        *extra,
    )


# Raw columns whose NULL makes a fact row unusable for its merge key.
RAW_KEYS = {
    "results": ("resultId", "raceId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}


# Raw columns each fact is hash-partitioned by before cleaning. Dedup, the
# merge-key check and "newest drop per key" all group by a superset of these,
# so one shuffle serves them all; and no group can grow past one race (results)
# or one driver's race (laps, stops), whatever the data volume.
SHUFFLE_KEYS = {
    "results": ("raceId",),
    "pit_stops": ("raceId", "driverId"),
    "lap_times": ("raceId", "driverId"),
    "qualifying": ("raceId", "qualifyId"),
}


def usable(raw: DataFrame, dataset: str) -> DataFrame:
    return raw.where(~any_null(RAW_KEYS[dataset]))


def _partitioned(raw: DataFrame, dataset: str) -> DataFrame:
    return usable(raw, dataset).repartition(*SHUFFLE_KEYS[dataset])


# Facts whose keys are set aside where different rows of one drop share them; the
# drop's other rows load. The other facts reject such a drop whole.
CONFLICTS_SET_ASIDE = ("pit_stops", "lap_times")


def compared(raw: DataFrame, dataset: str) -> DataFrame:
    """Usable rows of results, laps or pit stops with ``_fault``: why a row doesn't load, or NULL.

    'repeat' (an identical row loads), 'dedup' (a result of the same drop, race and driver has a
    smaller resultId) or 'conflicting_key' (different rows of a drop share the merge key). Rows
    that were compared before stay as they are, so one comparison can serve several readers.
    """
    if "_fault" in raw.columns:
        return raw
    rows = _partitioned(raw, dataset)
    if dataset == "results":
        marked = mark_lowest(rows, ["file_date", "raceId", "driverId"], "resultId")
        fault = F.when(~F.col("_is_lowest"), "dedup").when(F.col("_is_repeat"), "repeat")
        return marked.withColumn("_fault", fault).drop("_is_lowest", "_is_repeat")
    key = Window.partitionBy("file_date", *RAW_KEYS[dataset])
    row = F.struct(*raw.columns)
    rows = rows.withColumn("_copy", F.row_number().over(key.orderBy("file_date")))
    differ = ~F.min(row).over(key).eqNullSafe(F.max(row).over(key))
    return rows.withColumn("_fault", F.when(differ, "conflicting_key").when(F.col("_copy") > 1, "repeat")).drop("_copy")


def agreed(raw: DataFrame, dataset: str) -> DataFrame:
    """The rows that load: distinct, and without those that ``compared`` finds a fault in."""
    return compared(raw, dataset).where("_fault IS NULL").drop("_fault")


def conflicting(raw: DataFrame, dataset: str) -> DataFrame:
    """Distinct rows set aside because others of their drop share the merge key."""
    return compared(raw, dataset).where("_fault = 'conflicting_key'").drop("_fault").dropDuplicates()


def dedup_results(raw: DataFrame) -> DataFrame:
    """One raw result per (drop, race, driver): the lowest ``resultId``.

    NULL driver ids form their own group; rows with a NULL ``resultId`` or
    ``raceId`` are rejected first; exact repeats count once.
    """
    return agreed(raw, "results")


def clean_results(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    deduped = dedup_results(raw)
    return deduped.select(
        F.col("resultId").alias("result_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        _ts(now).alias("ingestion_date"),
        "file_date",
        F.col("raceId").alias("race_id"),
        *extra,
    )


def clean_pit_stops(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    return (
        agreed(raw, "pit_stops")
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "stop",
            "lap",
            "time",
            "duration",
            "milliseconds",
            _ts(now).alias("ingestion_date"),
            "file_date",
            *extra,
        )
    )


def clean_lap_times(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    return (
        agreed(raw, "lap_times")
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "lap",
            "position",
            "time",
            "milliseconds",
            _ts(now).alias("ingestion_date"),
            "file_date",
            *extra,
        )
    )


def clean_qualifying(raw: DataFrame, now=None, extra: Sequence[str] = ()) -> DataFrame:
    return (
        _partitioned(raw, "qualifying")
        .dropDuplicates()
        .select(
            F.col("qualifyId").alias("qualify_id"),
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            F.col("constructorId").alias("constructor_id"),
            "number",
            "position",
            "q1",
            "q2",
            "q3",
            _ts(now).alias("ingestion_date"),
            "file_date",
            *extra,
        )
    )


@dataclass(frozen=True)
class Batch:
    """One drop being loaded: its date, the job clock and the source label."""

    file_date: str
    now: dt.datetime
    data_source: str = DATA_SOURCE


def clean(
    dataset: str,
    raw: DataFrame,
    batch: Batch | None = None,
    now=None,
    extra: Sequence[str] = (),
    data_source: str = DATA_SOURCE,
) -> DataFrame:
    """Dispatch to the dataset's clean transform; ``extra`` columns pass through."""
    now = batch.now if batch is not None else now
    if dataset == "circuits":
        label = batch.data_source if batch is not None else data_source
        return clean_circuits(raw, now, label, extra)
    return CLEANERS[dataset](raw, now, extra)


CLEANERS = {
    "races": clean_races,
    "constructors": clean_constructors,
    "drivers": clean_drivers,
    "results": clean_results,
    "pit_stops": clean_pit_stops,
    "lap_times": clean_lap_times,
    "qualifying": clean_qualifying,
}
