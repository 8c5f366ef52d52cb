"""A small invented feed: one season, one circuit, two races in two drops.

Everything here is made up for the tests: the names, ids and results.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from paddock.sources.schemas import RAW_SCHEMAS, with_file_date

DROPS = ("2021-03-21", "2021-03-28")
DRIVERS = {1: ("Ada", "Vale"), 2: ("Bo", "Kim"), 3: ("Cy", "Oru"), 4: ("Di", "Pax")}
TEAMS = {1: "Red", 2: "Blue"}
TEAM_OF = {1: 1, 2: 1, 3: 2, 4: 2}

# resultId, raceId, driverId, position, points, drop
RESULTS = [
    (1, 10, 1, 1, 10.0, DROPS[0]),
    (2, 10, 2, 2, 6.0, DROPS[0]),
    (3, 10, 3, 3, 4.5, DROPS[0]),
    (4, 10, 4, 11, 0.0, DROPS[0]),
    (5, 10, 1, 7, 1.0, DROPS[0]),
    (6, 11, 1, None, 0.0, DROPS[1]),
    (7, 11, 2, 4, 4.0, DROPS[1]),
    (8, 11, 3, 10, 0.0, DROPS[1]),
    (9, 11, 4, 3, 4.5, DROPS[1]),
]


def result_row(result_id, race_id, driver_id, position, points, drop, order=None):
    order = order if order is not None else (position or 20)
    return (
        result_id, race_id, driver_id, TEAM_OF.get(driver_id, 1), 10 + driver_id, driver_id,
        position, str(position) if position else "R", order, points, "50", None, None,
        None, None, None, None, 1, drop,
    )


def dimension_rows(drop: str) -> dict[str, list[tuple]]:
    return {
        "circuits": [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, 10, "u", drop)],
        "races": [
            (10, 2021, 1, 1, "First GP", dt.date(2021, 3, 1), "14:00:00", "u", drop),
            (11, 2021, 2, 1, "Second GP", dt.date(2021, 3, 8), r"\N", "u", drop),
        ],
        "constructors": [(i, n.lower(), n, "X", "u", drop) for i, n in TEAMS.items()],
        "drivers": [
            (i, f"{f}{s}".lower(), None, r"\N", (f, s), None, "Y", "u", drop)
            for i, (f, s) in DRIVERS.items()
        ],
    }


def write_feed(spark: SparkSession, folder: str, results=RESULTS, drops=DROPS, extra=None) -> str:
    """Write the raw drop tables ``raw_<dataset>.parquet`` under ``folder``."""
    rows: dict[str, list[tuple]] = {name: [] for name in RAW_SCHEMAS}
    for drop in drops:
        for name, dim_rows in dimension_rows(drop).items():
            rows[name].extend(dim_rows)
    rows["results"] = [result_row(*r) for r in results]
    for name, more in (extra or {}).items():
        rows[name].extend(more)
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows[name], with_file_date(schema)).write.mode("overwrite").parquet(
            os.path.join(folder, f"raw_{name}.parquet")
        )
    return folder
