"""Date and year parsing for registry data, plus calendar helpers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    greatest,
    month,
    substring,
    unix_seconds,
    when,
)

from venuescout.functions.text import matches

# Export date of the registries, used as the default as-of date in reports.
SNAPSHOT_DATE = datetime.date(2026, 4, 1)

SECONDS_PER_DAY = 86_400

# Federal holidays: fixed ones map to MMDD, floating ones to (earliest MMDD, weekday), where 0 is Monday.
_FIXED_HOLIDAYS = {
    "New Year's Day": 101,
    "Juneteenth": 619,
    "Independence Day": 704,
    "Veterans Day": 1111,
    "Christmas Day": 1225,
}
_FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (115, 0),
    "Washington's Birthday": (215, 0),
    "Memorial Day": (525, 0),
    "Labor Day": (901, 0),
    "Columbus Day": (1008, 0),
    "Thanksgiving Day": (1122, 3),
}


def parse_date(text: Column) -> Column:
    """Parse a Gregorian date in strict MM/DD/YYYY format, returning null if invalid."""
    iso = concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
    return when(matches(text, r"\d\d/\d\d/(?!0000)\d{4}"), iso.try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits, returning null if invalid."""
    return when(matches(text, r"\d{4}"), text.try_cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_public_holiday(date: Column) -> Column:
    """Check whether a date is a US federal holiday. Observed (in-lieu) days are not counted."""
    month_day = month(date) * 100 + dayofmonth(date)
    weekday = F.weekday(date)
    floating = (
        month_day.between(start, start + 6) & (weekday == dow)
        for start, dow in _FLOATING_HOLIDAYS.values()
    )
    return greatest(month_day.isin(*_FIXED_HOLIDAYS.values()), *floating)
