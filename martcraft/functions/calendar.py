"""Calendar parts of a UTC timestamp.

The session time zone must be UTC (see :func:`martcraft.session.use_utc`) so
that dates and hours are the UTC ones the reports are defined on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in the order of Spark's dayofweek: 1 = Sunday ... 7 = Saturday.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(weekday_num: Column, names: tuple[str, ...] = WEEKDAYS) -> Column:
    """Map a weekday number (1 = Sunday) to its name."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), weekday_num)


def calendar_columns(ts: Column, names: tuple[str, ...] = WEEKDAYS) -> dict[str, Column]:
    """Date, hour 0-23, weekday number (1 = Sunday) and weekday name of ``ts``."""
    day_num = F.dayofweek(ts)
    return {
        "sale_date": F.to_date(ts),
        "hour": F.hour(ts),
        "weekday_num": day_num,
        "weekday": weekday_name(day_num, names),
    }


def day_start(date_col: Column) -> Column:
    """The date as a timestamp at 00:00 of the session zone (UTC)."""
    return F.date_trunc("DAY", date_col.cast("timestamp"))
