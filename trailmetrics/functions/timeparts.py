"""Calendar fields computed from epoch numbers, independent of the session time zone.

All times in the feeds are UTC.  Deriving days and hours arithmetically from
epoch values keeps results the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_day_from_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_day_from_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def utc_hour_from_ms(ms: Column) -> Column:
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def year_month_int(day: Column) -> Column:
    """Integer yyyyMM of a date."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def sunday_week_of_year(day: Column) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1, capped at 53.

    ``weekofyear`` is ISO-8601 (Monday weeks, week 1 holds the first Thursday),
    which is not the calendar these reports use.
    """
    first_weekday = F.dayofweek(F.trunc(day, "year"))
    return F.least(F.lit(53), F.floor((F.dayofyear(day) + first_weekday - 2) / 7) + 1).cast("int")
