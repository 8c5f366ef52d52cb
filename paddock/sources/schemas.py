"""Declared schemas of the raw racing datasets and of the processed tables.

Types are never inferred: every reader binds these schemas, so a value that
does not fit its type becomes NULL and the rest of the row survives. Ids are
64-bit because the feed's ids may exceed the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DRIVER_NAME = StructType(
    [StructField("forename", StringType(), True), StructField("surname", StringType(), True)]
)

# Raw datasets as delivered in a drop (column order matters for CSV input).
RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": _schema(
        ("circuitId", LongType()),
        ("circuitRef", StringType()),
        ("name", StringType()),
        ("location", StringType()),
        ("country", StringType()),
        ("lat", DoubleType()),
        ("lng", DoubleType()),
        ("alt", IntegerType()),
        ("url", StringType()),
    ),
    "races": _schema(
        ("raceId", LongType()),
        ("year", IntegerType()),
        ("round", IntegerType()),
        ("circuitId", LongType()),
        ("name", StringType()),
        ("date", DateType()),
        ("time", StringType()),
        ("url", StringType()),
    ),
    "constructors": _schema(
        ("constructorId", LongType()),
        ("constructorRef", StringType()),
        ("name", StringType()),
        ("nationality", StringType()),
        ("url", StringType()),
    ),
    "drivers": _schema(
        ("driverId", LongType()),
        ("driverRef", StringType()),
        ("number", IntegerType()),
        ("code", StringType()),
        ("name", DRIVER_NAME),
        ("dob", DateType()),
        ("nationality", StringType()),
        ("url", StringType()),
    ),
    "results": _schema(
        ("resultId", LongType()),
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("constructorId", LongType()),
        ("number", IntegerType()),
        ("grid", IntegerType()),
        ("position", IntegerType()),
        ("positionText", StringType()),
        ("positionOrder", IntegerType()),
        ("points", DoubleType()),
        ("laps", StringType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
        ("fastestLap", IntegerType()),
        ("rank", IntegerType()),
        ("fastestLapTime", StringType()),
        ("fastestLapSpeed", StringType()),
        ("statusId", IntegerType()),
    ),
    "pit_stops": _schema(
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("stop", StringType()),
        ("lap", IntegerType()),
        ("time", StringType()),
        ("duration", StringType()),
        ("milliseconds", IntegerType()),
    ),
    "lap_times": _schema(
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("lap", IntegerType()),
        ("position", StringType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
    ),
    "qualifying": _schema(
        ("qualifyId", LongType()),
        ("raceId", LongType()),
        ("driverId", LongType()),
        ("constructorId", LongType()),
        ("number", IntegerType()),
        ("position", IntegerType()),
        ("q1", StringType()),
        ("q2", StringType()),
        ("q3", StringType()),
    ),
}

DATASETS = tuple(RAW_SCHEMAS)
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def with_file_date(schema: StructType) -> StructType:
    """The raw schema plus the drop's ``file_date`` string column."""
    return StructType(list(schema.fields) + [StructField("file_date", StringType(), True)])


# Processed and presentation tables, in the column order the jobs produce.
TABLE_SCHEMAS: dict[str, StructType] = {
    "circuits": _schema(
        ("circuit_id", LongType()),
        ("circuit_ref", StringType()),
        ("name", StringType()),
        ("location", StringType()),
        ("country", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("altitude", IntegerType()),
        ("data_source", StringType()),
        ("file_date", StringType()),
        ("ingestion_date", TimestampType()),
    ),
    "races": _schema(
        ("race_id", LongType()),
        ("race_year", IntegerType()),
        ("round", IntegerType()),
        ("circuit_id", LongType()),
        ("name", StringType()),
        ("race_timestamp", TimestampType()),
    ),
    "constructors": _schema(
        ("constructor_id", LongType()),
        ("constructor_ref", StringType()),
        ("name", StringType()),
        ("nationality", StringType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
    ),
    "drivers": _schema(
        ("driver_id", LongType()),
        ("driver_ref", StringType()),
        ("number", IntegerType()),
        ("code", StringType()),
        ("name", StringType()),
        ("dob", DateType()),
        ("nationality", StringType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
    ),
    "results": _schema(
        ("result_id", LongType()),
        ("driver_id", LongType()),
        ("constructor_id", LongType()),
        ("number", IntegerType()),
        ("grid", IntegerType()),
        ("position", IntegerType()),
        ("position_text", StringType()),
        ("position_order", IntegerType()),
        ("points", DoubleType()),
        ("laps", StringType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
        ("fastest_lap", IntegerType()),
        ("rank", IntegerType()),
        ("fastest_lap_time", StringType()),
        ("fastest_lap_speed", StringType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
        ("race_id", LongType()),
    ),
    "pit_stops": _schema(
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("stop", StringType()),
        ("lap", IntegerType()),
        ("time", StringType()),
        ("duration", StringType()),
        ("milliseconds", IntegerType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
    ),
    "lap_times": _schema(
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("lap", IntegerType()),
        ("position", StringType()),
        ("time", StringType()),
        ("milliseconds", IntegerType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
    ),
    "qualifying": _schema(
        ("qualify_id", LongType()),
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("constructor_id", LongType()),
        ("number", IntegerType()),
        ("position", IntegerType()),
        ("q1", StringType()),
        ("q2", StringType()),
        ("q3", StringType()),
        ("ingestion_date", TimestampType()),
        ("file_date", StringType()),
    ),
    "race_results": _schema(
        ("result_race_id", LongType()),
        ("race_year", IntegerType()),
        ("race_name", StringType()),
        ("race_date", TimestampType()),
        ("circuit_location", StringType()),
        ("driver_name", StringType()),
        ("driver_number", IntegerType()),
        ("driver_nationality", StringType()),
        ("team", StringType()),
        ("grid", IntegerType()),
        ("fastest_lap", IntegerType()),
        ("race_time", StringType()),
        ("points", DoubleType()),
        ("position", IntegerType()),
        ("result_file_date", StringType()),
        ("created_date", TimestampType()),
    ),
    "driver_standings": _schema(
        ("race_year", IntegerType()),
        ("driver_name", StringType()),
        ("driver_nationality", StringType()),
        ("total_points", DoubleType()),
        ("wins", LongType()),
        ("rank", IntegerType()),
    ),
    "constructors_standings": _schema(
        ("race_year", IntegerType()),
        ("team", StringType()),
        ("total_points", DoubleType()),
        ("wins", LongType()),
        ("rank", IntegerType()),
    ),
    "calculated_race_results": _schema(
        ("race_year", IntegerType()),
        ("team_name", StringType()),
        ("driver_id", LongType()),
        ("driver_name", StringType()),
        ("race_id", LongType()),
        ("position", IntegerType()),
        ("points", IntegerType()),
        ("calculated_points", IntegerType()),
        ("created_date", TimestampType()),
        ("updated_date", TimestampType()),
    ),
}

TABLE_SCHEMAS["driver_history"] = _schema(
    ("driver_id", LongType()),
    ("valid_from", StringType()),
    ("valid_to", StringType()),
    ("is_current", BooleanType()),
    ("name", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("nationality", StringType()),
)

# Tables kept by the streaming jobs.
STREAM_SCHEMAS: dict[str, StructType] = {
    "lap_leaders": _schema(
        ("race_id", LongType()),
        ("lap", IntegerType()),
        ("driver_id", LongType()),
        ("milliseconds", IntegerType()),
    ),
    "stop_log": _schema(
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("stop", StringType()),
        ("file_date", StringType()),
    ),
    "pit_stop_counts": _schema(
        ("race_id", LongType()),
        ("constructor_id", LongType()),
        ("stops", LongType()),
        ("drivers", LongType()),
    ),
    "lap_log": _schema(
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("lap", IntegerType()),
        ("position", StringType()),
        ("milliseconds", IntegerType()),
        ("file_date", StringType()),
    ),
    "race_progress": _schema(
        ("race_id", LongType()),
        ("driver_id", LongType()),
        ("last_lap", IntegerType()),
        ("position", StringType()),
        ("total_ms", LongType()),
        ("laps_seen", LongType()),
    ),
    "stop_bursts": _schema(
        ("race_id", LongType()),
        ("late", BooleanType()),
        ("first_stop", TimestampType()),
        ("driver_id", LongType()),
        ("last_stop", TimestampType()),
        ("stops", LongType()),
    ),
    "race_first_drop": _schema(("race_id", LongType()), ("first_drop", StringType())),
    "late_data": _schema(
        ("dataset", StringType()),
        ("race_id", LongType()),
        ("file_date", StringType()),
        ("first_drop", StringType()),
        ("rows", LongType()),
    ),
}
TABLE_SCHEMAS.update(STREAM_SCHEMAS)

PROCESSED_TABLES = DIMENSIONS + FACTS
PRESENTATION_TABLES = (
    "race_results",
    "driver_standings",
    "constructors_standings",
    "calculated_race_results",
)
