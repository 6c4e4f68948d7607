"""Time features derived from a day number and a time-of-day string, or from a timestamp column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, greatest, lit, minute, month

from lanetide.functions import clock
from lanetide.functions.numeric import band, cyclical_encoding

DAYS_PER_WEEK = 7
# Last hour of the night, morning, afternoon and evening shifts, and of each six-hour quarter of the day.
SHIFT_ENDS = (5, 11, 16, 23)
QUARTER_ENDS = (5, 11, 17, 23)

TIME_FEATURES = (
    *("hour", "minute", "time_of_day_min"),
    *(
        "hour_sin",
        "hour_cos",
        "min_sin",
        "min_cos",
        "tod_sin",
        "tod_cos",
        "day_sin",
        "day_cos",
    ),
    *(
        "is_morning_rush",
        "is_evening_rush",
        "is_rush_hour",
        "is_lunch_hour",
        "is_night",
        "is_business",
        "is_off_peak",
    ),
    *("time_shift", "time_block", "hour_sq", "hour_cub"),
)
CALENDAR_FEATURES = (
    *("hour", "minute", "day", "month", "dayofweek"),
    *("is_weekend", "is_morning_rush", "is_evening_rush", "time_bucket"),
    *("hour_sin", "hour_cos", "minute_sin", "minute_cos", "dow_sin", "dow_cos"),
)


def with_clock_parts(frame: DataFrame, column: str = "clock") -> DataFrame:
    """Add `time_of_day_min`, `hour`, `minute` and the 15-minute `time_block`; null if the time cannot be parsed."""
    minutes = col("time_of_day_min")
    return frame.withColumn(
        "time_of_day_min", clock.minute_of_day(col(column))
    ).withColumns(
        {
            "hour": (minutes / 60).cast("int"),
            "minute": minutes % 60,
            "time_block": (minutes / 15).cast("int"),
        }
    )


def day_period(train: DataFrame) -> int:
    """Return the period for the cyclical day encoding: the last training day, but at least a week."""
    return train.agg(day_period_aggregate(col("day"))).first()[0]


def day_period_aggregate(day: Column) -> Column:
    """Return the aggregate expression used by `day_period`."""
    return greatest(F.max(day), lit(DAYS_PER_WEEK))


def with_clock_cycles(frame: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of hour, minute and time of day to a DataFrame with clock parts."""
    return frame.withColumns(
        cyclical_encoding("hour", col("hour"), 24)
        | cyclical_encoding("min", col("minute"), 60)
        | cyclical_encoding("tod", col("time_of_day_min"), clock.MINUTES_PER_DAY)
    )


def with_dayparts(
    frame: DataFrame, shift_ends: Sequence[int] = SHIFT_ENDS
) -> DataFrame:
    """Add a 0/1 flag for each daypart, and `time_shift`. All are null when `hour` is null."""
    hour = col("hour")
    is_rush = clock.is_rush_hour(hour)
    is_night = clock.in_hour_range(hour, clock.NIGHT_HOURS)
    dayparts = {
        "is_morning_rush": clock.in_hour_range(hour, clock.MORNING_RUSH_HOURS),
        "is_evening_rush": clock.in_hour_range(hour, clock.EVENING_RUSH_HOURS),
        "is_rush_hour": is_rush,
        "is_lunch_hour": clock.in_hour_range(hour, clock.LUNCH_HOURS),
        "is_night": is_night,
        "is_business": clock.in_hour_range(hour, clock.BUSINESS_HOURS),
        "is_off_peak": ~(is_rush | is_night),
        "time_shift": band(hour, shift_ends),
    }
    return frame.withColumns(
        {name: value.cast("int") for name, value in dayparts.items()}
    )


def with_time_features(frame: DataFrame, period: int) -> DataFrame:
    """Add the remaining `TIME_FEATURES` to a DataFrame with clock parts. `period` comes from `day_period`."""
    polynomial_terms = {"hour_sq": F.pow("hour", 2), "hour_cub": F.pow("hour", 3)}
    return with_dayparts(with_clock_cycles(frame)).withColumns(
        cyclical_encoding("day", col("day"), period) | polynomial_terms
    )


def with_calendar_features(frame: DataFrame, column: str = "ts") -> DataFrame:
    """Add the `CALENDAR_FEATURES` derived from a timestamp column. Weeks start with Monday as 0."""
    extractors = {
        "hour": F.hour,
        "minute": minute,
        "day": dayofmonth,
        "month": month,
        "dayofweek": F.weekday,
    }
    hour, weekday = col("hour"), col("dayofweek")
    return frame.withColumns(
        {name: extract(column) for name, extract in extractors.items()}
    ).withColumns(
        {
            "is_weekend": (weekday >= 5).cast("int"),
            "is_morning_rush": clock.in_hour_range(hour, clock.MORNING_RUSH_HOURS).cast(
                "int"
            ),
            "is_evening_rush": clock.in_hour_range(hour, clock.EVENING_RUSH_HOURS).cast(
                "int"
            ),
            "time_bucket": band(hour, QUARTER_ENDS),
            **cyclical_encoding("hour", hour, 24),
            **cyclical_encoding("minute", col("minute"), 60),
            **cyclical_encoding("dow", weekday, DAYS_PER_WEEK),
        }
    )
