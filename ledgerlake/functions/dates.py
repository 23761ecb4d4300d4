"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    The time of day is dropped, never rounded. Works on the instant (microseconds
    since the epoch), so a session west of UTC does not move midnight rows a day back.
    """
    micros, day = F.unix_micros(ts), F.lit(MICROS_PER_DAY)
    # Whole numbers only: a double can't tell the last microseconds of a late day apart.
    days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(days.cast("int"))


def date_label(d: Column) -> Column:
    """``dd/MM/yyyy``, NULL for NULL."""
    return F.date_format(d, "dd/MM/yyyy")


def day_label(d: Column) -> Column:
    """``dd/MM``, NULL for NULL."""
    return F.date_format(d, "dd/MM")
