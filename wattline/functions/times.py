"""Wall-clock time arithmetic and calendar features.

All functions use only `timestamp_ntz` and `date`, so results do not depend on the session time
zone or its daylight-saving rules.
"""

import math
from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    format_string,
    get,
    greatest,
    lit,
    month,
    quarter,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    when,
    year,
)

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from `start` to `end`."""
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, truncated towards zero."""
    return (end - start).cast("interval hour").cast("long")


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch."""
    return micros_between(expr(_EPOCH), ts)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def add_hours(ts: Column, hours: Column | int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return timestamp_add("HOUR", lit(hours), ts)


def hour_start(day: Column, hour_ending: Column) -> Column:
    """Return the start of an operating day's 1-based hour. Hour 25 maps to the next midnight."""
    return add_hours(day.cast("timestamp_ntz"), hour_ending - 1)


def day_of(ts_col: str = "ts") -> Column:
    """Return the date of a timestamp column."""
    return col(ts_col).cast("date")


def clock_hour(ts_col: str = "ts") -> Column:
    """Return the number of wall-clock hours since the epoch."""
    return unix_date(day_of(ts_col)) * HOURS_PER_DAY + F.hour(ts_col)


def month_of(ts_col: str = "ts") -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(day_of(ts_col), "month")


def period_start(day: Column, period: str) -> Column:
    """Truncate a date to the start of its `day`, `week` or `month`. Weeks begin on Monday."""
    return day if period == "day" else trunc(day, period)


def first_day_of_period(day: date, period: str) -> date:
    """Return the equivalent of `period_start` for a Python date or datetime."""
    day_offsets = {"day": 0, "week": day.weekday(), "month": day.day - 1}
    return date.fromordinal(day.toordinal() - day_offsets[period])


def in_range(ts_col: str, start: date | None, end: date | None) -> Column:
    """Build a filter on `ts_col` from `start` to `end` that supports predicate pushdown.

    Both bounds are inclusive. A date covers the entire day, and None leaves that side unbounded.
    """

    def make_bound(value: date, time_of_day: time) -> Column:
        value = (
            value
            if isinstance(value, datetime)
            else datetime.combine(value, time_of_day)
        )
        return lit(value.isoformat()).cast("timestamp_ntz")

    start_filter = (
        lit(True) if start is None else col(ts_col) >= make_bound(start, time.min)
    )
    return (
        start_filter
        if end is None
        else start_filter & (col(ts_col) <= make_bound(end, time.max))
    )


def inclusive_days(start: Column, end: Column) -> Column:
    """Count the days from `start` to `end` inclusive, or return 0 for a reversed or null range."""
    return greatest(datediff(end, start) + 1, lit(0))


def train_test_label(day: Column, test_start: date) -> Column:
    """Label dates on or after `test_start` as `test` and all others as `train`."""
    return when(day >= lit(test_start), "test").otherwise("train")


def day_name(weekday: Column) -> Column:
    """Return the English name of a weekday (Monday = 0), regardless of locale."""
    return get(lit(list(DAY_NAMES)), weekday)


def minute_label(ts: Column) -> Column:
    """Format a timestamp with minute precision, e.g. `2025-03-09 02:00`."""
    return substring(ts.cast("string"), 1, len("YYYY-MM-DD HH:MM"))


def month_label(day: Column) -> Column:
    """Format a date as year and month, e.g. `2025-03`."""
    return format_string("%04d-%02d", year(day), month(day))


def quarter_label(day: Column) -> Column:
    """Format a date as year and quarter, e.g. `2025Q1`."""
    return format_string("%04dQ%d", year(day), quarter(day))


def _encode_cyclical(
    trig_func: Callable[[float], float], position: Column, period: int
) -> Column:
    """Look up a precomputed sine or cosine, which is faster than computing so few angles per row."""
    values = ", ".join(
        f"{trig_func(math.tau * step / period)!r}D" for step in range(period)
    )
    return get(expr(f"array({values})"), position)


def calendar_features(ts_col: str = "ts") -> dict[str, Column]:
    """Return calendar features for a timestamp, including cyclical hour and weekday encodings."""
    day, hour = day_of(ts_col), F.hour(ts_col)
    weekday = F.weekday(day)
    return {
        "fecha_dt": day,
        "hora_dia": hour,
        "dia_semana": weekday,
        "is_weekend": (weekday >= DAY_NAMES.index("Saturday")).cast("int"),
        "mes": month(day),
        "hora_sin": _encode_cyclical(math.sin, hour, HOURS_PER_DAY),
        "hora_cos": _encode_cyclical(math.cos, hour, HOURS_PER_DAY),
        "dow_sin": _encode_cyclical(math.sin, weekday, DAYS_PER_WEEK),
        "dow_cos": _encode_cyclical(math.cos, weekday, DAYS_PER_WEEK),
    }
