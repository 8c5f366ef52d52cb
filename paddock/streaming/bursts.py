"""Bursts of pit stops by clock time, kept in the stream's own state.

Stops carry the moment at which they happened, and may arrive long after it. The stream's
watermark follows the newest moment of earlier micro-batches. Stops behind it are late and are
reported; all others join the bursts of their race, which Spark keeps as state from one
micro-batch to the next and restores after a restart. A race's state holds only the stops of bursts that may still grow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.operators.storage import Lake
from paddock.streaming.drops import drop_stream, run_until_caught_up

CHANGES = "race_id long, late boolean, first_stop timestamp, driver_id long, last_stop timestamp, stops long"
OPEN = "drivers array<long>, moments array<long>"


def timed_stops(stops: DataFrame, days: DataFrame) -> DataFrame:
    """Pit stops with their ``moment`` in UTC: race_id, driver_id, moment.

    ``days`` has the race_day of each race. Rows without a driver, a race day or a clock time
    ``HH:MM:SS`` are left out.
    """
    clock = F.when(F.col("time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), F.col("time"))
    stops = stops.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), clock.alias("clock"))
    timed = stops.join(days, "race_id").withColumn("local", F.concat_ws(" ", "race_day", "clock"))
    timed = timed.where("race_day IS NOT NULL AND clock IS NOT NULL AND driver_id IS NOT NULL")
    return timed.select("race_id", "driver_id", F.to_timestamp(F.concat("local", F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX").alias("moment"))


def bursts(drivers: np.ndarray, moments: np.ndarray, gap: int) -> list[tuple[int, int, int]]:
    """First moment, last moment and stops of each burst; ``moments`` are sorted, in milliseconds."""
    starts = np.flatnonzero(np.diff(moments, prepend=moments[:1] - gap - 1) > gap)
    ends = np.append(starts[1:], len(moments))
    return [(int(moments[a]), int(moments[b - 1]), int(b - a)) for a, b in zip(starts, ends)]


def burst_updates(gap: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """What a micro-batch changes in a race: new and grown bursts, late stops, and bursts that went
    into others, with no stops."""

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = state.getCurrentWatermarkMs()
        known = pd.DataFrame(dict(zip(("driver", "moment"), state.get)) if state.exists else {"driver": [], "moment": []}, dtype="int64")
        new = pd.concat([pd.DataFrame({"driver": p["driver_id"], "moment": p["moment_ms"]}) for p in parts]).drop_duplicates()
        late = new["moment"] < passed if passed > 0 else pd.Series(False, index=new.index)
        rows = [(key[0], True, m, d, m, 1) for d, m in new[late].itertuples(index=False)]
        together = pd.concat([known, new[~late]]).drop_duplicates().sort_values(["moment", "driver"])
        before = {b[0]: b for b in bursts(known["driver"].to_numpy(), known["moment"].to_numpy(), gap)}
        after = {b[0]: b for b in bursts(together["driver"].to_numpy(), together["moment"].to_numpy(), gap)}
        changed = [after.get(first, (first, first, 0)) for first in before.keys() | after.keys() if before.get(first) != after.get(first)]
        rows += [(key[0], False, first, None, last, stops) for first, last, stops in changed]
        if len(together):
            # Bursts that no stop in time can reach any more are complete and leave the state.
            size = [(last, stops) for _, last, stops in sorted(after.values())]
            open_rows = np.repeat([last + gap >= passed for last, _ in size], [stops for _, stops in size])
            kept = together[open_rows]
            state.update((kept["driver"].tolist(), kept["moment"].tolist()))
        out = pd.DataFrame(rows, columns=["race_id", "late", "first_stop", "driver_id", "last_stop", "stops"])
        for name in ("first_stop", "last_stop"):
            out[name] = pd.to_datetime(out[name], unit="ms", utc=True)
        out["driver_id"] = out["driver_id"].astype("Int64")
        yield out

    return update


def stream_pit_stop_bursts(
    spark: SparkSession,
    landing: str,
    days: DataFrame,
    lake: Lake,
    checkpoint: str,
    gap_seconds: int = 60,
    late_minutes: int = 10,
) -> DataFrame:
    """Bursts of a race's stops that follow one another within ``gap_seconds``, and late stops.

    A stop is late if an earlier micro-batch brought a moment more than ``late_minutes`` after its
    own. Returns race_id, late, first_stop, last_stop and stops: bursts, and for late stops one row
    for each race and moment.
    """
    stops = timed_stops(drop_stream(spark, landing, "pit_stops"), days).withWatermark("moment", f"{late_minutes} minutes")
    stops = stops.select("*", F.unix_millis("moment").alias("moment_ms"))
    changes = stops.groupBy("race_id").applyInPandasWithState(
        burst_updates(1000 * gap_seconds), CHANGES, OPEN, "update", GroupStateTimeout.NoTimeout
    )

    def keep(batch: DataFrame, epoch: int) -> None:
        lake.upsert("stop_bursts", batch, f"batch@{epoch}")

    run_until_caught_up(changes, keep, checkpoint, "update")
    found = lake.read("stop_bursts").where("stops > 0")
    return found.groupBy("race_id", "late", "first_stop", "last_stop").agg(F.sum("stops").alias("stops"))
