"""Week, season and duration helpers, independent of the session time zone. Weeks run from Sunday to Saturday."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.policy import SEASON_MONTHS


def week_bounds(day: date) -> tuple[date, date]:
    """Return the Sunday and Saturday of the week containing ``day``."""
    sunday = day - timedelta(days=day.isoweekday() % 7)
    return sunday, sunday + timedelta(days=6)


def day_start(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(time),
        F.month(time),
        F.dayofmonth(time),
        F.hour(time),
        F.lit(0),
        F.lit(0),
    )


def week_start(time: str) -> Column:
    """Return the Sunday on or before a timestamp."""
    return F.date_sub(day_of(time), F.dayofweek(day_of(time)) - 1)


def month_start(time: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(time), "month")


def week_number(time: str) -> Column:
    """Return the week of the year, from 0 to 53. Week 1 begins on the year's first Sunday."""
    return F.floor(
        (F.dayofyear(day_of(time)) + 7 - F.dayofweek(day_of(time))) / 7
    ).cast("int")


def in_week(time: str, week: date | int) -> Column:
    """Check whether a timestamp falls in ``week``: either a date in that week or a week number in any year."""
    if isinstance(week, int):
        return week_number(time) == week
    sunday, _ = week_bounds(week)
    return (F.col(time) >= day_start(sunday)) & (
        F.col(time) < day_start(sunday + timedelta(days=7))
    )


def season_months(day: date, wrap: bool = False) -> list[int]:
    """Return the month numbers within ``SEASON_MONTHS`` of ``day``. With ``wrap``, December is adjacent to January."""
    distances = {month: abs(month - day.month) for month in range(1, 13)}
    return [
        month
        for month, dist in distances.items()
        if (min(dist, 12 - dist) if wrap else dist) <= SEASON_MONTHS
    ]


def in_season(time: str, day: date, wrap: bool = False) -> Column:
    """Check whether a timestamp falls in the season around ``day``, ignoring the year."""
    return F.month(time).isin(season_months(day, wrap))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed whole seconds from ``start`` to ``end``."""
    return (F.col(end) - F.col(start)).cast("bigint")


def minutes_watched() -> Column:
    """Return whole minutes from ``view_ts`` to ``view_end``, or null if the view is open or ends before it starts."""
    seconds = seconds_between("view_ts", "view_end")
    return F.when(seconds >= 0, F.floor(seconds / 60))
