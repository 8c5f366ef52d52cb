"""Where a driver's pace breaks within a stint, found by straight lines through the lap times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Laps of a piece at least.
LEAST_LAPS = 5
PIECES = "race_id long, driver_id long, stint int, piece int, first_lap int, last_lap int, trend double"


def line_errors(laps: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and slope of the best line through each run of laps, from prefix sums.

    Entry [i, j] is that of laps i to j - 1; runs of fewer than two laps have neither.
    """
    x, y = laps - laps.mean(), times - times.mean()  # smaller numbers keep the sums exact enough
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread, common, own = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
        slope = common / spread
    return np.maximum(own - slope * common, 0.0), slope


def best_cut(errors: np.ndarray, price: float) -> list[int]:
    """Where the pieces start that have the smallest sum of errors and `price` for each piece.

    Sums that hardly differ are level; then fewer pieces win, then the earlier first differing cut.
    """
    size = len(errors) - 1
    level = errors[0, size] / 1e9
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * size
    for end in range(LEAST_LAPS, size + 1):
        for start in range(end - LEAST_LAPS + 1):
            if best[start] is None:
                continue
            total, cuts = best[start][0] + errors[start, end] + price, [*best[start][1], start]
            known = best[end]
            if known is None or total < known[0] - level or (
                total <= known[0] + level and (len(cuts), cuts) < (len(known[1]), known[1])
            ):
                best[end] = total, cuts
    return best[size][1]


def pace_breaks(laps: DataFrame, stints: DataFrame, price: float = 1 / 3) -> DataFrame:
    """Each stint cut into pieces of steady pace, with the trend of each in milliseconds per lap.

    ``stints`` has race_id, driver_id, stint, first_lap and last_lap. A stint's first lap and the
    one that ends in the pits don't count, nor do laps without a time. A further piece must lower
    the squared error by ``price`` times that of one line through the whole stint. Stints with
    fewer than LEAST_LAPS counted laps are left out. Each stint is fitted on its own.
    """
    race = Window.partitionBy("race_id", "driver_id")
    ends = F.when(F.col("stint") == F.max("stint").over(race), F.col("last_lap") + 1).otherwise(F.col("last_lap"))
    stints = stints.select("race_id", "driver_id", "stint", "first_lap", ends.alias("end"))
    counted = laps.where("milliseconds IS NOT NULL").select("race_id", "driver_id", "lap", "milliseconds")
    counted = counted.join(stints, ["race_id", "driver_id"]).where("lap > first_lap AND lap < end")
    row = F.array_sort(F.collect_list(F.struct("lap", "milliseconds")))
    rows = counted.groupBy("race_id", "driver_id", "stint").agg(row.alias("laps")).where(F.size("laps") >= LEAST_LAPS)
    rows = rows.select("race_id", "driver_id", "stint", F.col("laps.lap").alias("lap"), F.col("laps.milliseconds").alias("ms"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for stint in batch.itertuples(index=False):
                errors, slopes = line_errors(np.asarray(stint.lap, float), np.asarray(stint.ms, float))
                starts = best_cut(errors, price * errors[0, -1])
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(stint.lap)]), 1):
                    found.append((*stint[:3], piece, stint.lap[a], stint.lap[b - 1], slopes[a, b]))
            yield pd.DataFrame(found, columns=[part.split()[0] for part in PIECES.split(", ")])

    return rows.mapInPandas(fit, PIECES)
