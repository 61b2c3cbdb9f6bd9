"""Calendar expressions: football seasons, match weeks and UTC day starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def season_of(date: Column) -> Column:
    """Season named by its first year: July to June, so 2020-08-01 and 2021-05-01 are 2020."""
    return (F.year(date) - F.when(F.month(date) < 7, 1).otherwise(0)).cast("int")


def week_start(date: Column) -> Column:
    """The Monday on or before ``date`` (independent of the session time zone)."""
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday gives 0 days back.
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def utc_day_start_micros(date: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of ``date``."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
