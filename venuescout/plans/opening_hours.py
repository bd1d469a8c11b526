"""Opening hours of OSM places: weekly open minutes and a calendar of open periods for booking."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    convert_timezone,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofmonth,
    exists,
    explode_outer,
    floor,
    greatest,
    inline,
    last_day,
    least,
    lit,
    make_dt_interval,
    month,
    pmod,
    size,
    struct,
    timestamp_diff,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from venuescout.functions import hours, sun
from venuescout.functions.arrays import flat_map, let, evaluate_once, total
from venuescout.functions.dates import SNAPSHOT_DATE, is_public_holiday
from venuescout.functions.hours import MINUTES_PER_DAY
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import named, repartition_by_keys
from venuescout.plans import buildings
from venuescout.plans.businesses import MAP_SOURCE, place_id
from venuescout.plans.places import PLACE_KEY
from venuescout.scratch import materialize

EVENING_STARTS, EVENING_ENDS = 18 * 60, 22 * 60
TIME_ZONE = "America/New_York"

# The two long school holidays, which fall on about the same dates every year.
SCHOOL_HOLIDAYS = "Jun 27-Sep 03, Dec 24-Jan 01"

_MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Target batch size for places with the same `opening_hours` value. Rules are parsed once per batch.
_PLACES_PER_BATCH = 500


def _places_with_hours(places: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct places that have opening hours."""
    with_hours = places.where(col("opening_hours").isNotNull()).select(
        *PLACE_KEY, "opening_hours", *columns
    )
    return repartition_by_keys(with_hours.distinct(), *PLACE_KEY)


def _weekly_periods(rules: Column) -> Column:
    """Convert plain rules to open periods in minutes since Monday 00:00. Sunday night wraps around to Monday."""

    def build_weekday_periods(weekday: Column) -> Column:
        def resolve_span(span: Column) -> Column:
            midnight = weekday * MINUTES_PER_DAY
            opens = span.opens.minutes
            closes = midnight + hours.adjust_overnight_close(opens, span.closes.minutes)
            this_week = hours.period(
                midnight + opens, least(closes, lit(_MINUTES_PER_WEEK))
            )
            wraparound = when(
                closes > _MINUTES_PER_WEEK,
                hours.period(lit(0), closes - _MINUTES_PER_WEEK),
            )
            return array_compact(array(this_week, wraparound))

        return flat_map(
            hours.spans_on(rules, hours.day_from_weekday(weekday)), resolve_span
        )

    return hours.merged(flat_map(lit(list(range(7))), build_weekday_periods))


def _evening_minutes_before(minute: Column) -> Column:
    evening_length = EVENING_ENDS - EVENING_STARTS
    elapsed_today = least(
        greatest(minute % MINUTES_PER_DAY - EVENING_STARTS, lit(0)), lit(evening_length)
    )
    return floor(minute / MINUTES_PER_DAY).cast("int") * evening_length + elapsed_today


def weekly_minutes(places: DataFrame) -> DataFrame:
    """Return `is_plain` for each place with opening hours and, if true, its weekly open and evening minutes."""
    hours_text = col("opening_hours")
    weekly_periods = col("week")
    parsed = _places_with_hours(places).withColumn(
        "rules",
        evaluate_once(when(hours.is_plain(hours_text), hours.parse_rules(hours_text))),
    )
    is_plain = col("rules").isNotNull()
    evening_minutes = total(
        weekly_periods,
        lambda period: _evening_minutes_before(period.closes)
        - _evening_minutes_before(period.opens),
        0,
    )
    return parsed.withColumn(
        "week", evaluate_once(when(is_plain, _weekly_periods(col("rules"))))
    ).select(
        *PLACE_KEY,
        is_plain.alias("is_plain"),
        total(weekly_periods, lambda period: period.closes - period.opens, 0).alias(
            "weekly_minutes"
        ),
        evening_minutes.alias("evening_minutes"),
    )


def reception_hosts(
    footprints: buildings.Footprints, candidates: DataFrame, places: DataFrame
) -> DataFrame:
    """Count the OSM candidates with evening hours per BIN and select the one with the most evening minutes."""
    evening_places = (
        weekly_minutes(places)
        .where("evening_minutes > 0")
        .withColumn("source_id", place_id())
    )
    osm_candidates = (
        candidates.where(col("source") == MAP_SOURCE)
        .select("source_id", "name", "geometry")
        .distinct()
    )
    columns = ["source_id", "name", "evening_minutes"]
    hosts = buildings.join_to_footprints(
        osm_candidates.join(evening_places, "source_id"),
        buildings.footprints_with_bin(footprints),
        columns,
    )
    per_bin = hosts.groupBy("bin").agg(
        count_distinct("source_id").alias("n_open"),
        F.min(struct(-col("evening_minutes"), *columns)).alias("best"),
    )
    return per_bin.select("bin", "n_open", *(f"best.{name}" for name in columns))


def _build_date_attributes(
    places: DataFrame,
    start_date: datetime.date,
    num_days: int,
    time_zone: str,
    school_holidays: str,
) -> Column:
    """Build an array of the date attributes shared by all places, computed once as a scalar subquery."""
    date = date_add(lit(start_date), col("id").cast("int"))
    noon = date.cast("timestamp_ntz") + make_dt_interval(hours=lit(12))
    month_day = month(date) * 100 + dayofmonth(date)
    days_left = datediff(last_day(date), date)
    attributes = struct(
        date.alias("date"),
        F.weekday(date).alias("weekday"),
        month_day.alias("month_day"),
        array(ceil(dayofmonth(date) / 7), -1 - floor(days_left / 7))
        .cast("array<int>")
        .alias("weeks"),
        is_public_holiday(date).alias("is_holiday"),
        hours.in_any_season(month_day, hours.seasons(lit(school_holidays))).alias(
            "is_school_holiday"
        ),
        sun.solar_parameters(date).alias("sun"),
        timestamp_diff(
            "minute", convert_timezone(lit(time_zone), lit("UTC"), noon), noon
        ).alias("utc_offset"),
    )
    return (
        places.sparkSession.range(num_days, numPartitions=1)
        .agg(collect_list(attributes))
        .scalar()
    )


def _batch_places_by_hours(places: DataFrame) -> DataFrame:
    """Collect a `places` array per `opening_hours` value, salting frequent values into multiple batches."""
    with_hours = materialize(_places_with_hours(places, "name", "geometry"))
    batch_counts = with_hours.groupBy("opening_hours").agg(
        ceil(count("*") / _PLACES_PER_BATCH).alias("batches")
    )
    with_batch_counts = skew_join(
        with_hours,
        materialize(batch_counts.where("batches > 1")),
        ["opening_hours"],
        "left",
    )
    place = struct(*PLACE_KEY, "name", "geometry")
    salted = with_batch_counts.withColumn(
        "batch", pmod(xxhash64(place), coalesce("batches", lit(1)))
    )
    batches = repartition_by_keys(salted, "opening_hours", "batch").groupBy(
        "opening_hours", "batch"
    )
    return batches.agg(collect_list(place).alias("places"))


def _group_places_by_schedule(places: Column, spans: Column) -> Column:
    """Group places with identical periods: a single group, or one per place if the times depend on solar events."""
    has_solar_event = exists(
        spans, lambda span: span.opens.event.isNotNull() | span.closes.event.isNotNull()
    )
    return when(
        has_solar_event, transform(places, lambda place: array(place))
    ).otherwise(array(places))


def _periods_for_day(spans: Column, day: Column, point: Column) -> Column:
    def to_local_minute(time: Column) -> Column:
        event_minute = floor(
            sun.sun_event_utc_minute(time.event, day.sun, point) + day.utc_offset + 0.5
        ).try_cast("int")
        return time.minutes + when(time.event.isNull(), 0).otherwise(event_minute)

    def resolve_span(span: Column) -> Column:
        def build_period(bounds: Column) -> Column:
            # '17:00-sunset' means closed if the sun sets by 17:00, rather than open until the next evening.
            is_empty = (bounds[1] <= bounds[0]) & coalesce(
                span.closes.event.isin("sunset", "dusk"), lit(False)
            )
            has_bounds = bounds[0].isNotNull() & bounds[1].isNotNull()
            return when(
                has_bounds & ~is_empty,
                hours.period(
                    bounds[0], hours.adjust_overnight_close(bounds[0], bounds[1])
                ),
            )

        return let(
            transform(array(span.opens, span.closes), to_local_minute), build_period
        )

    return hours.merged(array_compact(transform(spans, resolve_span)))


def build_opening_calendar(
    places: DataFrame,
    start_date: datetime.date = SNAPSHOT_DATE,
    num_days: int = 365,
    time_zone: str = TIME_ZONE,
    school_holidays: str = SCHOOL_HOLIDAYS,
) -> DataFrame:
    """Return one row per place and open period that begins within the `num_days` days from `start_date`.

    `opens_at` and `closes_at` are absolute timestamps, so `open_minutes` is correct across DST transitions.
    `status` is 'open', or 'to confirm' if the tag has a comment or only some of its rules can be parsed.
    A place with no parseable rule, such as 'by appointment', gets a single row with `status` 'unreadable'.
    """
    hours_text = col("opening_hours")
    rules = col("rules")
    day = col("day")
    spans = col("spans")

    def minute_to_timestamp(minute: Column) -> Column:
        local_time = day.date.cast("timestamp_ntz") + make_dt_interval(mins=minute)
        utc_time = convert_timezone(lit(time_zone), lit("UTC"), local_time)
        return timestamp_seconds(
            timestamp_diff("second", lit("1970-01-01").cast("timestamp_ntz"), utc_time)
        )

    timestamps = {
        f"{bound}_at": minute_to_timestamp(col("period")[bound])
        for bound in ("opens", "closes")
    }
    period_status = when(hours.is_parseable(hours_text), "open").otherwise("to confirm")
    calendar = (
        _batch_places_by_hours(places)
        .withColumn(
            "rules",
            evaluate_once(
                let(
                    hours.parse_rules(hours_text),
                    lambda parsed: when(size(parsed) > 0, parsed),
                )
            ),
        )
        .withColumn(
            "status",
            evaluate_once(when(rules.isNull(), "unreadable").otherwise(period_status)),
        )
        .withColumn(
            "days",
            when(
                rules.isNotNull(),
                _build_date_attributes(
                    places, start_date, num_days, time_zone, school_holidays
                ),
            ),
        )
        .withColumn("day", explode_outer("days"))
        .withColumn("spans", evaluate_once(hours.spans_on(rules, day)))
        .withColumn(
            "alike", explode_outer(_group_places_by_schedule(col("places"), spans))
        )
        .withColumn(
            "period",
            explode_outer(_periods_for_day(spans, day, col("alike")[0].geometry)),
        )
        .where(rules.isNull() | col("period").isNotNull())
        .select(
            "alike",
            "status",
            day.date.alias("open_date"),
            day.is_holiday.alias("is_holiday"),
            inline(array(struct(*named(timestamps)))),
        )
    )
    duration_seconds = unix_seconds("closes_at") - unix_seconds("opens_at")
    # Drop periods inside the hour skipped by the spring DST transition, as those local times do not exist.
    is_valid = duration_seconds.isNull() | (duration_seconds > 0)
    periods = calendar.withColumn(
        "open_minutes", (duration_seconds / 60).cast("int")
    ).where(is_valid)
    return periods.select(inline("alike"), *periods.drop("alike").columns).drop(
        "geometry"
    )
