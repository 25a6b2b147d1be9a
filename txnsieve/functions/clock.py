"""Hour, weekend and date features derived from the transaction time."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, hour, month, weekday

# Synthetic calendar for feeds that record seconds since their own start: 30-day months, weekends on days 5 and 6.
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MONTH_SECONDS = 2592000
MONTH_DAYS = 30
YEAR_MONTHS = 12
FIRST_WEEKEND_DAY = 5


def time_features_from_seconds(seconds: Column) -> dict[str, Column]:
    """Derive time features from elapsed seconds. Remainders keep their sign; NaN and infinity yield null."""

    def position_in_cycle(unit_seconds: int, cycle_length: int) -> Column:
        return seconds.cast("double") / unit_seconds % cycle_length

    return {
        "transaction_hour": position_in_cycle(HOUR_SECONDS, 24).try_cast("int"),
        "is_weekend": (
            position_in_cycle(DAY_SECONDS, 7).try_cast("int") >= FIRST_WEEKEND_DAY
        ).cast("int"),
        "month": (position_in_cycle(MONTH_SECONDS, YEAR_MONTHS) + 1).try_cast("int"),
        "day": (position_in_cycle(DAY_SECONDS, MONTH_DAYS) + 1).try_cast("int"),
    }


def time_features_from_timestamp(timestamp: Column) -> dict[str, Column]:
    """Derive time features from a wall-clock timestamp using the Gregorian calendar."""
    return {
        "transaction_hour": hour(timestamp),
        "is_weekend": (weekday(timestamp) >= FIRST_WEEKEND_DAY).cast("int"),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
    }
