"""Column-level helpers built only from Spark's built-in functions."""

from paddock.functions.columns import (
    combine_date_time,
    digits_to_int,
    full_name,
    lap_time_ms,
    position_score,
)

__all__ = [
    "combine_date_time",
    "digits_to_int",
    "full_name",
    "lap_time_ms",
    "position_score",
]
