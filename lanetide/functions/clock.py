"""Time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

MINUTES_PER_DAY = 1440

# Inclusive (start, end) hours for each period of the day.
MORNING_RUSH_HOURS = (7, 9)
EVENING_RUSH_HOURS = (17, 19)
LUNCH_HOURS = (12, 13)
NIGHT_HOURS = (22, 5)
BUSINESS_HOURS = (8, 18)

_TIME_PATTERN = r"^([01]?[0-9]|2[0-3])(:[0-5]?[0-9])?\z"


def minute_of_day(clock: Column) -> Column:
    """Parse an `H` or `H:M` time string into minutes since midnight, or null if it is invalid."""
    hour = substring_index(clock, ":", 1).try_cast("int")
    minute = when(
        clock.contains(":"), substring_index(clock, ":", -1).try_cast("int")
    ).otherwise(0)
    return when(clock.rlike(_TIME_PATTERN), hour * 60 + minute)


def in_hour_range(hour: Column, hour_range: tuple[int, int]) -> Column:
    """Check whether `hour` is in an inclusive range, which may wrap around midnight."""
    start, end = hour_range
    return hour.between(start, end) if start <= end else (hour >= start) | (hour <= end)


def is_rush_hour(hour: Column) -> Column:
    return in_hour_range(hour, MORNING_RUSH_HOURS) | in_hour_range(
        hour, EVENING_RUSH_HOURS
    )
