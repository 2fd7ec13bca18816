"""Calendar features derived from wall-clock timestamps.

Every function returns null for a null timestamp, and none depends on the session time zone.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    expr,
    get,
    hour,
    isnotnull,
    lit,
    lpad,
    month,
    pmod,
    weekday,
    when,
    window,
)


class CalendarMode(Enum):
    """How the weekday and weekend flag are derived from a date.

    ``DAY_NUMBER`` uses only the day of the month. Its weekdays are correct only in months that
    start on a Wednesday, and it flags just one weekend per month. It is retained so that results
    reported with it can be reproduced.
    """

    ACTUAL = "actual"
    DAY_NUMBER = "day-number"


# Weekdays in chart order. The day-number calendar indexes them by day of month modulo 7.
WEEKDAYS = (
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
    "Monday",
)
# Days of the month treated as the weekend in the day-number calendar.
DAY_NUMBER_WEEKEND = (4, 5)
# Hour range for each part of the day.
PARTS_OF_DAY = {
    "night": range(0, 7),
    "morning": range(7, 12),
    "afternoon": range(12, 17),
    "evening": range(17, 24),
}
# Hours that count as rush hour on weekdays.
RUSH_HOURS = (8, 9, 15, 16, 17, 18, 19)

CALENDAR_FEATURES = (
    "day_of_month",
    "day_of_week",
    "part_of_day",
    "weekend_or_weekday",
    "weekday_rush_hour",
)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. Spark allows only one time window per ``select``.

    A tumbling window uses integer arithmetic on the wall-clock value, whereas ``date_trunc`` is
    slower and converts through the session time zone, which shifts times in a daylight-saving gap.
    The placeholder value prevents the window from dropping rows with a null timestamp.
    """
    non_null_time = coalesce(time, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return when(isnotnull(time), window(non_null_time, "1 hour")["start"])


def hour_key(time: Column | str) -> Column:
    """The clock hour as weather files write it, month first and unpadded: ``6/4/2016 8:00``."""
    year = lpad(F.year(time), 4, "0")
    date = concat_ws("/", month(time), dayofmonth(time), year)
    return concat(date, lit(" "), hour(time), lit(":00"))


def weekday_index(
    time: Column | str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> Column:
    """Return the weekday's index in ``WEEKDAYS``."""
    days = (
        dayofmonth(time) if calendar is CalendarMode.DAY_NUMBER else weekday(time) - 1
    )
    return pmod(days, len(WEEKDAYS))


def day_of_week(
    time: Column | str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return get(lit(list(WEEKDAYS)), weekday_index(time, calendar))


def part_of_day(time: Column | str) -> Column:
    """Label a timestamp as ``night``, ``morning``, ``afternoon`` or ``evening``."""
    labels_by_hour = [label for label, hours in PARTS_OF_DAY.items() for _ in hours]
    return get(lit(labels_by_hour), hour(time))


def weekend_or_weekday(
    time: Column | str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> Column:
    """Label a timestamp as ``weekend`` or ``weekday``."""
    return get(lit(["weekday", "weekend"]), _is_weekend(time, calendar).cast("int"))


def weekday_rush_hour(
    time: Column | str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> Column:
    """Label a timestamp as ``Rush Hour`` or ``Normal``."""
    is_rush = ~_is_weekend(time, calendar) & hour(time).isin(*RUSH_HOURS)
    return get(lit(["Normal", "Rush Hour"]), is_rush.cast("int"))


def calendar_features(
    time: Column | str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` columns as a mapping for ``withColumns``."""
    return {
        "day_of_month": dayofmonth(time),
        "day_of_week": day_of_week(time, calendar),
        "part_of_day": part_of_day(time),
        "weekend_or_weekday": weekend_or_weekday(time, calendar),
        "weekday_rush_hour": weekday_rush_hour(time, calendar),
    }


def _is_weekend(time: Column | str, calendar: CalendarMode) -> Column:
    if calendar is CalendarMode.DAY_NUMBER:
        return dayofmonth(time).isin(*DAY_NUMBER_WEEKEND)
    return weekday(time) >= 5
