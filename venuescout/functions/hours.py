"""Parsing and evaluation of the opening-hours tag of map places, such as 'Mo-Fr 09:00-17:00; Sa off'.

A tag is a list of rules, and the last rule matching a day takes precedence. *Plain* rules use only
weekdays and clock times, so they repeat weekly. The full syntax adds seasons ('Apr-Oct', 'Dec 24-26'),
nth weekdays of a month ('Sa[1]', 'Su[-1]'), public and school holidays ('PH', 'SH'), solar event times
('sunset', '(sunrise+01:00)'), open-ended spans ('18:00+', assumed to end at midnight), and additional rules
after a comma, which extend the preceding rules instead of overriding them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from venuescout.functions.arrays import flat_map, let
from venuescout.functions.sun import SUN_EVENTS
from venuescout.functions.text import matches

WEEKDAYS = ("Mo", "Tu", "We", "Th", "Fr", "Sa", "Su")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
HOLIDAY, SCHOOL_HOLIDAY = "PH", "SH"
ALWAYS_OPEN = "24/7"

MINUTES_PER_DAY = 24 * 60


def _one_of(names: Sequence[str]) -> str:
    return f"(?:{'|'.join(names)})"


def _delimited_list_pattern(item: str, separator: str = ",") -> str:
    return f"{item}(?:{separator}{item})*+"


_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DAY_RANGE = f"{_one_of(WEEKDAYS)}(?:-{_one_of(WEEKDAYS)})?"
_SIMPLE_RULE = f" *(?:{_delimited_list_pattern(_DAY_RANGE)} )?(?:off|{_delimited_list_pattern(f'{_CLOCK}-(?:{_CLOCK}|24:00)')}) *"

_DAY_OF_MONTH = r"(?:3[01]|[12]\d|0?[1-9])(?!\d|:\d|/)"
_DATE = f"({_one_of(MONTHS)})(?: ({_DAY_OF_MONTH}))?"
_SEASON = f"{_DATE}(?:-(?:{_DATE}|({_DAY_OF_MONTH})))?"
_NTH = "-[1-5]|[1-5](?:-[1-5])?"
_DAYS = rf"{_DAY_RANGE}(?:\[{_delimited_list_pattern(f'(?:{_NTH})')}])?"
_SUN_EVENT = _one_of(list(SUN_EVENTS))
_TIME = rf"(?:(?:[0-3]?\d|4[0-7]):[0-5]\d|{_SUN_EVENT}|\({_SUN_EVENT}[+-]{_CLOCK}\))"
_SPAN = rf"({_TIME})(?: ?- ?({_TIME})\+?|\+)"
_CLOSED = "(?:off|closed)"
_RULE = (
    f"(?:{_delimited_list_pattern(_SEASON, ', ?')}:? +)?(?:{_delimited_list_pattern(f'(?:{_DAYS}|{HOLIDAY}|{SCHOOL_HOLIDAY})', ', ?')} +)?"
    f"(?:{_CLOSED}|{_delimited_list_pattern(_SPAN, ', ?')}) *"
)

# A comma between times and a day selector starts an additional rule, which keeps the comma as a marker.
_ADDITIONAL_RULE_SEPARATOR = rf"((?:{_TIME}|\+|{_CLOSED}) *), *(?={_one_of([*WEEKDAYS, *MONTHS, HOLIDAY, SCHOOL_HOLIDAY])})"
_COMMENT = '"[^"]*"'


def is_plain(text: Column) -> Column:
    """Check whether the text contains only plain rules, with single spaces and exact case."""
    return matches(text, f"{ALWAYS_OPEN}|{_delimited_list_pattern(_SIMPLE_RULE, ';')}")


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _position_in(names: Sequence[str], name: Column) -> Column:
    return array_position(lit(list(names)), name).cast("int")


def _split_rules(text: Column) -> Column:
    normalized = replace(
        regexp_replace(text, _COMMENT, ""), lit(ALWAYS_OPEN), lit("00:00-24:00")
    )
    return _extract_all(
        regexp_replace(normalized, _ADDITIONAL_RULE_SEPARATOR, "$1;,"), "[^; ][^;]*"
    )


def _is_parseable_rule(rule: Column) -> Column:
    return matches(rule, f",?{_RULE}")


def is_parseable(text: Column) -> Column:
    """Check whether every rule matches the full syntax (a superset of plain rules) and has no comment."""
    return forall(_split_rules(text), _is_parseable_rule) & ~text.rlike(_COMMENT)


def _parse_weekdays(text: Column) -> Column:
    """Parse a weekday range into `days` and, if specified, `weeks` of the month. The last week is -1."""
    day_range = substring_index(text, "[", 1)
    nth_list = regexp_extract(text, r"\[(.*)]", 1)
    first, last = (
        _position_in(WEEKDAYS, substring_index(day_range, "-", index)) - 1
        for index in (1, -1)
    )
    days = transform(
        sequence(first, first + pmod(last - first, lit(7))), lambda day: day % 7
    )

    def expand_weeks(nth: Column) -> Column:
        return sequence(
            *(
                regexp_substr(nth, lit(pattern)).cast("int")
                for pattern in (r"^-?\d", r"^-\d|\d$")
            )
        )

    return struct(
        days.alias("days"),
        flat_map(_extract_all(nth_list, _NTH), expand_weeks).alias("weeks"),
    )


def _parse_season(text: Column) -> Column:
    """Parse a season into its inclusive start and end dates, as MMDD integers."""
    month, day, end_month, end_day, bare_end_day = (
        regexp_extract(text, _SEASON, group) for group in range(1, 6)
    )

    def to_mmdd(month_name: Column, day_text: Column, default_day: int) -> Column:
        return _position_in(MONTHS, month_name) * 100 + coalesce(
            day_text.try_cast("int"), lit(default_day)
        )

    end = when(end_month != "", to_mmdd(end_month, end_day, 31)).when(
        bare_end_day != "", to_mmdd(month, bare_end_day, 31)
    )
    return struct(
        to_mmdd(month, day, 1).alias("begins"),
        end.otherwise(to_mmdd(month, day, 31)).alias("ends"),
    )


def seasons(text: Column) -> Column:
    """Extract and parse all seasons in the text."""
    return transform(_extract_all(text, _SEASON), _parse_season)


def in_any_season(month_day: Column, season_ranges: Column) -> Column:
    """Check whether an MMDD date falls within any of the ranges returned by `seasons`."""

    def contains_date(season: Column) -> Column:
        after_start = month_day >= season.begins
        before_end = month_day <= season.ends
        return when(season.begins <= season.ends, after_start & before_end).otherwise(
            after_start | before_end
        )

    return exists(season_ranges, contains_date)


def _parse_time(text: Column) -> Column:
    """Parse a time as an offset in minutes from a solar event, or from midnight if `event` is null."""
    hours, minutes = (
        regexp_extract(text, r"(\d\d?):(\d\d)", group).try_cast("int")
        for group in (1, 2)
    )
    offset = coalesce(hours * 60 + minutes, lit(0)) * when(
        text.contains("-"), -1
    ).otherwise(1)
    return struct(
        regexp_substr(text, lit(_SUN_EVENT)).alias("event"), offset.alias("minutes")
    )


def _parse_rule(text: Column) -> Column:
    def parse_span(span_text: Column) -> Column:
        opens, closes = (regexp_extract(span_text, _SPAN, group) for group in (1, 2))
        closes = when(closes == "", "24:00").otherwise(closes)
        return struct(
            let(opens, _parse_time).alias("opens"),
            let(closes, _parse_time).alias("closes"),
        )

    return struct(
        seasons(text).alias("seasons"),
        transform(_extract_all(text, _DAYS), _parse_weekdays).alias("weekdays"),
        text.contains(HOLIDAY).alias("on_holidays"),
        text.contains(SCHOOL_HOLIDAY).alias("on_school_holidays"),
        text.startswith(",").alias("adds"),
        transform(_extract_all(text, _SPAN), parse_span).alias("spans"),
    )


def parse_rules(text: Column) -> Column:
    """Parse each rule into its day selectors and time `spans`, skipping unparseable rules."""
    return transform(F.filter(_split_rules(text), _is_parseable_rule), _parse_rule)


def day_from_weekday(weekday: Column) -> Column:
    """Build a day struct for `spans_on` from a weekday alone, which is sufficient for plain rules."""
    defaults = {
        "month_day": 0,
        "weeks": [0],
        "is_holiday": False,
        "is_school_holiday": False,
    }
    return struct(
        weekday.alias("weekday"),
        *(lit(value).alias(name) for name, value in defaults.items()),
    )


def spans_on(rules: Column, day: Column) -> Column:
    """Return the time spans that start on the given day.

    `day` is a struct of `weekday` (0 is Monday), `month_day` (an MMDD integer), `weeks` (counted from both
    ends of the month), `is_holiday` and `is_school_holiday`.
    """

    def matches_weekday(selector: Column) -> Column:
        matches_week = (size(selector.weeks) == 0) | arrays_overlap(
            selector.weeks, day.weeks
        )
        return array_contains(selector.days, day.weekday) & matches_week

    def matches_day(rule: Column) -> Column:
        is_daily = (
            (size(rule.weekdays) == 0) & ~rule.on_holidays & ~rule.on_school_holidays
        )
        matches_holiday = (rule.on_holidays & day.is_holiday) | (
            rule.on_school_holidays & day.is_school_holiday
        )
        in_season = (size(rule.seasons) == 0) | in_any_season(
            day.month_day, rule.seasons
        )
        return (
            is_daily | matches_holiday | exists(rule.weekdays, matches_weekday)
        ) & in_season

    def apply_rule(spans: Column, rule: Column) -> Column:
        return when(
            rule.adds & (size(rule.spans) > 0), concat(spans, rule.spans)
        ).otherwise(rule.spans)

    time_type = "struct<event:string,minutes:int>"
    return aggregate(
        F.filter(rules, matches_day),
        array().cast(f"array<struct<opens:{time_type},closes:{time_type}>>"),
        apply_rule,
    )


def period(opens: Column, closes: Column) -> Column:
    return struct(opens.alias("opens"), closes.alias("closes"))


def adjust_overnight_close(opens: Column, closes: Column) -> Column:
    """Roll the closing minute over to the next day if it is at or before the opening minute."""
    return when(closes > opens, closes).otherwise(closes + MINUTES_PER_DAY)


def merged(periods: Column) -> Column:
    """Sort periods (in minutes) and merge those that overlap or are adjacent."""

    def merge_period(acc: Column, item: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = period(last.opens, greatest(last.closes, item.closes))
        return when(
            item.opens <= last.closes,
            array_append(F.slice(acc, 1, size(acc) - 1), extended),
        ).otherwise(array_append(acc, item))

    return aggregate(
        sort_array(periods),
        array().cast("array<struct<opens:int,closes:int>>"),
        merge_period,
    )
