"""Column expressions used by the jobs, all built from Spark's built-in functions
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race start times are read with this pattern, in UTC.
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """``forename`` + one space + ``surname``, exactly as stored.

    NULL when either part is NULL (``concat`` semantics, unlike ``concat_ws``).
    """
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """The instant of ``date`` at ``time`` (``HH:mm:ss``) read in UTC.

    A time that is NULL, ``\\N``, empty or not exactly ``HH:mm:ss`` gives NULL
    rather than an error, and the row survives.
    """
    time = _col(time)
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), time, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit(DATE_TIME_FORMAT + "X"))
    return F.when(time.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), parsed)


def position_score(position: Column | str, cutoff: int = 10) -> Column:
    """Era-neutral score of a finish: ``cutoff + 1 - position`` (10 for a win)."""
    return F.lit(cutoff + 1) - _col(position)


def digits_to_int(text: Column | str) -> Column:
    """Text of decimal digits (surrounding blanks allowed) as an INT, else NULL.

    NULL too where the number is beyond an INT.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("int"))


def clock(now: dt.datetime | None = None) -> dt.datetime:
    """One timestamp for a whole batch, so every row of a load agrees."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    return now


def lap_time_ms(text: Column | str) -> Column:
    """A lap or session time ``M:SS.mmm`` (or ``SS.mmm``) in milliseconds; NULL for
    anything else (``\\N``, empty, malformed)."""
    t = F.trim(_col(text))
    pattern = r"^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$"
    minutes = F.coalesce(F.nullif(F.regexp_extract(t, pattern, 1), F.lit("")), F.lit("0"))
    seconds = F.regexp_extract(t, pattern, 2)
    millis = F.regexp_extract(t, pattern, 3)
    value = (
        minutes.try_cast("long") * 60000
        + seconds.try_cast("long") * 1000
        + millis.try_cast("long")
    ).cast("int")
    return F.when(t.rlike(pattern), value)
