"""Test weekly open minutes against a minute-by-minute count, and the opening calendar against known dates."""

from __future__ import annotations

import datetime
import random
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, udf, when

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    session_settings,
    table,
)
from venuescout.functions import hours
from venuescout.functions.geometry import POINT_TYPE
from venuescout.plans import opening_hours
from venuescout.queries import opening_hours as queries

DAYS = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]
CITY_HALL = (-74.006, 40.713)


def _places(spark, texts, point=CITY_HALL):
    rows = [("node", osm_id, text, text, point) for osm_id, text in enumerate(texts)]
    schema = f"osm_type string, osm_id bigint, opening_hours string, name string, geometry {POINT_TYPE}"
    return table(spark, schema, rows * 2)


def _parse_minutes(time_text: str, max_minute: int) -> int:
    if (
        not re.fullmatch(r"[0-9]{2}:[0-5][0-9]", time_text)
        or (minute := int(time_text[:2]) * 60 + int(time_text[3:])) > max_minute
    ):
        raise ValueError(time_text)
    return minute


def _expected_open_minutes(text: str) -> tuple[bool, int | None, int | None]:
    minutes_by_day = {}
    try:
        for rule in ("00:00-24:00" if text == "24/7" else text).split(";"):
            days, spans = (
                rule.strip(" ").split(" ")
                if " " in rule.strip(" ")
                else ("Mo-Su", rule.strip(" "))
            )
            minutes = []
            for opens, closes in (
                span.split("-") for span in spans.split(",") if spans != "off"
            ):
                start, end = _parse_minutes(opens, 1439), _parse_minutes(closes, 1440)
                minutes += range(start, end if end > start else end + 1440)
            for day_range in days.split(","):
                first, last = map(
                    DAYS.index,
                    (
                        day_range.split("-")
                        if "-" in day_range
                        else [day_range, day_range]
                    ),
                )
                minutes_by_day |= {
                    (first + offset) % 7: minutes
                    for offset in range((last - first) % 7 + 1)
                }
    except ValueError:
        return False, None, None
    open_minutes = {
        (day * 1440 + minute) % 10_080
        for day, minutes in minutes_by_day.items()
        for minute in minutes
    }
    return (
        True,
        len(open_minutes),
        sum(18 * 60 <= minute % 1440 < 22 * 60 for minute in open_minutes),
    )


def test_weekly_minutes_for_random_and_edge_case_inputs(spark):
    rng = random.Random(15)

    def generate_rule() -> str:
        days = ",".join(
            "-".join(rng.choices(DAYS, k=rng.randint(1, 2)))
            for _ in range(rng.randint(0, 2))
        )
        spans = (
            f"{rng.randrange(24):02}:30-{rng.randrange(25):02}:00"
            for _ in range(rng.randint(0, 3))
        )
        return f"{days} {','.join(spans) or 'off'}"

    texts = [
        ";".join(generate_rule() for _ in range(rng.randint(1, 3))) for _ in range(300)
    ]
    texts += [
        "24/7",
        "off",
        "Su 20:00-19:00",
        "00:00-00:00",
        "Mo 24:00-02:00",
        "Mo  09:00-10:00",
        "mo 09:00-10:00",
    ]
    texts += [
        "",
        "Mo",
        "9:00-10:00",
        "09:00-10:00;",
        "24/7; Mo off",
        "09:00-10:00; PH off",
        "09:00-24:01",
        "off\n",
    ]
    expected = [
        ("node", osm_id, *_expected_open_minutes(text))
        for osm_id, text in enumerate(texts)
    ]
    assert_same_rows(
        opening_hours.weekly_minutes(_places(spark, [*texts, None])), expected
    )


def test_weekly_minutes_and_calendar_on_sample_data(spark, sample):
    places_with_hours = {
        row
        for row in sample.rows("loaded_places", "osm_type", "osm_id", "opening_hours")
        if row[2] is not None
    }
    weekly_df = queries.weekly_opening_hours(spark, sample.folder)
    assert_same_rows(
        weekly_df,
        [(*row[:2], *_expected_open_minutes(row[2])) for row in places_with_hours],
    )

    calendar_df = queries.opening_calendar(spark, sample.folder)
    assert_same_rows(
        calendar_df.select("osm_type", "osm_id").distinct(),
        [row[:2] for row in places_with_hours],
    )
    week_by_place = calendar_df.where(
        col("open_date").between("2026-05-04", "2026-05-10")
    ).groupBy("osm_type", "osm_id")
    calendar_totals_df = week_by_place.agg(F.sum("open_minutes").alias("dated"))
    joined_df = weekly_df.where("is_plain").join(
        calendar_totals_df, ["osm_type", "osm_id"], "left"
    )
    assert joined_df.where("dated IS DISTINCT FROM weekly_minutes").isEmpty()


def test_reception_hosts_on_sample_data(spark, sample):
    places = sample.rows("loaded_places", "osm_type", "osm_id", "opening_hours")
    evening_minutes = {
        f"{osm_type}/{osm_id}": _expected_open_minutes(text)[2]
        for osm_type, osm_id, text in places
        if text
    }
    hosts_by_bin = defaultdict(set)
    for bin_id, source, source_id, name in sample.rows(
        "housed_candidates", "footprint_bin", "source", "source_id", "name"
    ):
        if source == "osm" and evening_minutes.get(source_id):
            hosts_by_bin[bin_id].add((source_id, name, evening_minutes[source_id]))
    expected = [
        (bin_id, len(rows), *min(rows, key=lambda row: (-row[2], row[0])))
        for bin_id, rows in hosts_by_bin.items()
    ]
    assert expected
    assert_same_rows(queries.reception_hosts(spark, sample.folder), expected)


def _local_periods(
    spark, text: str, start_date: str, num_days: int, point=CITY_HALL
) -> list[str]:
    periods_df = opening_hours.build_opening_calendar(
        _places(spark, [text], point), datetime.date.fromisoformat(start_date), num_days
    )
    zone = ZoneInfo("America/New_York")
    intervals = collect_sorted_rows(periods_df, "opens_at", "closes_at")
    return [
        f"{opens.astimezone(zone):%m-%d %H:%M}-{closes.astimezone(zone):%H:%M}"
        for opens, closes in intervals
    ]


def test_holidays_and_seasons(spark):
    around_thanksgiving = _local_periods(
        spark, "We-Fr 09:00-17:00; PH off", "2026-11-24", 5
    )
    assert around_thanksgiving == ["11-25 09:00-17:00", "11-27 09:00-17:00"]
    winter_periods = _local_periods(
        spark,
        "Nov-Jan 01: 10:00-12:00, 11:00-13:00; Dec 31 22:00-02:00",
        "2026-12-30",
        4,
    )
    assert winter_periods == [
        "12-30 10:00-13:00",
        "12-31 22:00-02:00",
        "01-01 10:00-13:00",
    ]


def test_day_ranges_additional_rules_nth_weekdays_open_ends_and_unknown_rules(spark):
    def make_office_hours(*dates: str) -> list[str]:
        return [f"{date} 09:00-17:00" for date in dates]

    # From Wednesday 23 December 2026 to Saturday 2 January 2027.
    all_weekdays = make_office_hours(
        "12-23", "12-24", "12-25", "12-28", "12-29", "12-30", "12-31", "01-01"
    )
    expected = {
        "Mo-Fr 09:00-17:00; Dec 24-26 off": all_weekdays[:1] + all_weekdays[3:],
        "Mo-Fr 09:00-17:00, Sa 10:00-14:00": [
            *all_weekdays,
            "12-26 10:00-14:00",
            "01-02 10:00-14:00",
        ],
        "Mo,Tu 09:00-17:00, Tu 19:00-20:00": [
            *make_office_hours("12-28", "12-29"),
            "12-29 19:00-20:00",
        ],
        "Mo-Fr 9:00-17:00": all_weekdays,
        "Sa[1] 10:00-14:00": ["01-02 10:00-14:00"],
        "We[-1],Th[2-4] 09:00-17:00": make_office_hours("12-24", "12-30"),
        "Mo-Fr 18:00+": [
            period.replace("09:00-17:00", "18:00-00:00") for period in all_weekdays
        ],
        "Mo-Fr 09:00-17:00; SH off": make_office_hours("12-23"),
        "Mo 09:00-17:00; easter off": make_office_hours("12-28"),
    }
    periods_df = opening_hours.build_opening_calendar(
        _places(spark, expected), datetime.date(2026, 12, 23), 11
    )
    zone = ZoneInfo("America/New_York")
    actual = defaultdict(list)
    for text, status, opens, closes in collect_sorted_rows(
        periods_df, "name", "status", "opens_at", "closes_at"
    ):
        assert status == ("to confirm" if "easter" in text else "open")
        actual[text].append(
            f"{opens.astimezone(zone):%m-%d %H:%M}-{closes.astimezone(zone):%H:%M}"
        )
    assert {text: sorted(periods) for text, periods in actual.items()} == {
        text: sorted(periods) for text, periods in expected.items()
    }


def test_sunrise_and_sunset_match_almanac_within_tolerance(spark):
    for date, almanac_times in {
        "2026-06-21": ("05:25", "20:31"),
        "2026-12-21": ("07:17", "16:32"),
    }.items():
        [period] = _local_periods(spark, "sunrise-sunset", date, 1)
        for actual, expected in zip(period[6:].split("-"), almanac_times):
            assert (
                abs(_parse_minutes(actual, 1440) - _parse_minutes(expected, 1440)) <= 2
            )
    assert (
        _local_periods(spark, "09:00-(sunset-01:00)", "2026-12-21", 1)[0][-5:-1]
        == "15:3"
    )
    assert _local_periods(spark, "17:00-sunset", "2026-12-21", 1) == []
    assert (
        _local_periods(spark, "sunrise-sunset", "2026-12-21", 1, point=(-74.0, 85.0))
        == []
    )


def test_calendar_handles_dst_regardless_of_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        periods_df = opening_hours.build_opening_calendar(
            _places(spark, ["24/7", "by appointment"]), datetime.date(2026, 10, 31), 2
        )
        assert collect_by_key(periods_df, "open_date", "status", "open_minutes") == {
            datetime.date(2026, 10, 31): ("open", 1440),
            datetime.date(2026, 11, 1): ("open", 1500),
            None: ("unreadable", None),
        }


def test_identical_tags_share_rule_evaluation_but_use_local_sunsets(spark, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_spans_on = hours.spans_on

    @udf("boolean")
    def count_evaluation(_weekday):
        evaluation_count.add(1)
        return True

    text = "Mo 09:00-17:00; Tu 09:00-sunset"
    monday = datetime.date(2026, 6, 1)
    points = [CITY_HALL, (-78.9, 42.9)]
    place_dfs = [_places(spark, [text], point) for point in points]
    baselines = [
        collect_sorted_rows(opening_hours.build_opening_calendar(place_df, monday, 3))
        for place_df in place_dfs
    ]
    assert baselines[0][0] == baselines[1][0] and baselines[0][1] != baselines[1][1]

    monkeypatch.setattr(
        hours,
        "spans_on",
        lambda rules, day: when(
            count_evaluation(day.weekday), original_spans_on(rules, day)
        ),
    )
    even_df, odd_df = (
        place_dfs[n].withColumn("osm_id", expr(f"explode(sequence({n}L, 1199, 2))"))
        for n in (0, 1)
    )
    expected = [
        ("node", osm_id, *row[2:])
        for osm_id in range(1200)
        for row in baselines[osm_id % 2]
    ]
    assert_same_rows(
        opening_hours.build_opening_calendar(even_df.union(odd_df), monday, 3), expected
    )
    assert 3 < evaluation_count.value < 100
