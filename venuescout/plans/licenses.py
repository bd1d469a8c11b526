"""Reports on business licenses: by building, by month, by borough, and over time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    make_date,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    year,
)

from venuescout.functions.arrays import evaluate_once
from venuescout.functions.dates import (
    SECONDS_PER_DAY,
    SNAPSHOT_DATE,
    parse_date,
    utc_date,
)
from venuescout.functions.text import populated_or_null, is_populated
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import most_frequent
from venuescout.plans import buildings, loads

ACTIVE = "Active"

# Theta sketches retain 2^14 hashes: counts are exact up to that many holders, and within about 0.8% beyond.
_SKETCH_BITS = 14


def is_active() -> Column:
    """Return whether the license status is exactly 'Active'. Other spellings do not match."""
    return col("license_status") == ACTIVE


def summarize_by_building(
    licenses: DataFrame, footprints: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return license, holder and footprint counts, the top category and a venue flag for each declared BIN."""
    licenses_with_bin = licenses.where(is_populated(col("bin")))
    license_counts = (
        licenses_with_bin.groupBy(
            "bin", populated_or_null(col("business_category")).alias("category")
        )
        .agg(count("*").alias("all"), count_if(is_active()).alias("active"))
        .groupBy("bin")
        .agg(
            F.sum("all").alias("n_licenses"),
            F.sum("active").alias("n_active"),
            most_frequent("category", "active").alias("top_category"),
        )
    )
    holder_counts = licenses_with_bin.groupBy("bin").agg(
        count_distinct(populated_or_null(col("business_unique_id"))).alias("n_holders")
    )
    footprint_counts = footprints.groupBy("bin").agg(count("*").alias("n_footprints"))
    venues = buildings.occupied_bins(footprints, candidates).withColumn(
        "is_venue", lit(True)
    )
    return (
        license_counts.join(holder_counts, "bin")
        .join(footprint_counts, "bin", "left")
        .join(venues, "bin", "left")
        .fillna({"n_footprints": 0, "is_venue": False})
        .select(
            "bin",
            "n_licenses",
            "n_active",
            "n_holders",
            "top_category",
            "n_footprints",
            "is_venue",
        )
    )


def in_force_by_month(
    licenses: DataFrame, end_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the licenses in force on the first of each month up to `end_date`, per borough and category.

    Each license emits a +1 delta in its first month and a -1 delta after its last. Only the running totals
    are exploded into months, which avoids generating a row per license and month.
    """

    def to_month_index(date: Column) -> Column:
        return year(date) * 12 + F.month(date) - 1

    def make_delta(month: Column, amount: int) -> Column:
        return struct(month.alias("month"), lit(amount).alias("amount"))

    group_keys = ["borough", "business_category"]
    term = col("term")
    month = col("month")
    issued = parse_date(col("initial_issuance_date"))
    expires = parse_date(col("expiration_date"))
    month_range = struct(
        (to_month_index(date_sub(issued, 1)) + 1).alias("first"),
        to_month_index(expires).alias("last"),
    )
    end_exclusive = least(term["last"], to_month_index(lit(end_date))) + 1
    month_window = Window.partitionBy(*group_keys).orderBy(month)
    return (
        licenses.select(*group_keys, evaluate_once(month_range).alias("term"))
        .where(term["last"].isNotNull() & (term["first"] < end_exclusive))
        .select(
            *group_keys,
            inline(array(make_delta(term["first"], 1), make_delta(end_exclusive, -1))),
        )
        .groupBy(*group_keys, month)
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {
                "n_licenses": F.sum("amount").over(month_window),
                "next": lead(month).over(month_window),
            }
        )
        .where(col("n_licenses") > 0)
        .withColumn("month", explode(sequence(month, col("next") - 1)))
        .select(
            *group_keys,
            make_date(floor(month / 12), month % 12 + 1, lit(1)).alias("month_start"),
            "n_licenses",
        )
    )


def estimate_distinct_holders(licenses: DataFrame) -> DataFrame:
    """Count licenses and estimate distinct holders by borough and category (level 0), borough (1) and overall (2).

    Subtotals union the theta sketches of their groups. A sketch retains the smallest hashes, so estimates
    are unaffected by row order or duplicates.
    """
    group_keys = ["borough", "business_category"]
    sketch = theta_sketch_agg(
        populated_or_null(col("business_unique_id")), _SKETCH_BITS
    )
    return (
        licenses.groupBy(*group_keys)
        .agg(count("*").alias("count"), sketch.alias("holders"))
        .rollup(*group_keys)
        .agg(
            bit_count(grouping_id()).alias("level"),
            F.sum("count").alias("n_licenses"),
            theta_sketch_estimate(theta_union_agg("holders", _SKETCH_BITS)).alias(
                "approx_holders"
            ),
        )
        .select("level", *group_keys, "n_licenses", "approx_holders")
    )


def status_periods(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per license from one row per `license_number` and `exported_at`.

    Consecutive runs of a status are found within each day and then merged across days. This limits each window
    partition to either one day of a license's exports or one row per day for that license.
    """
    status = col("license_status")
    exported_at = col("exported_at")
    day_keys = ["license_number", "day"]
    intraday_window = Window.partitionBy(*day_keys).orderBy(exported_at)
    status_changed = (row_number().over(intraday_window) > 1) & ~status.eqNullSafe(
        lag(status).over(intraday_window)
    )
    exports_with_runs = (
        exports.withColumn("day", utc_date(exported_at))
        .withColumns(
            {"changes": status_changed, "next": lead(exported_at).over(intraday_window)}
        )
        .withColumn("run", count_if("changes").over(intraday_window))
    )

    license_window = Window.partitionBy("license_number").orderBy("day")
    starts_run = (row_number().over(license_window) == 1) | ~col("opening").eqNullSafe(
        lag("closing").over(license_window)
    )
    daily_summary = (
        exports_with_runs.groupBy(*day_keys)
        .agg(
            F.min(exported_at).alias("start"),
            min_by(status, exported_at).alias("opening"),
            max_by(status, exported_at).alias("closing"),
            F.max("run").alias("later_runs"),
        )
        .withColumn("runs", starts_run.cast("int") + col("later_runs"))
        .select(
            *day_keys,
            (F.sum("runs").over(license_window) - col("later_runs")).alias(
                "first_version"
            ),
            lead("start").over(license_window).alias("next_day_start"),
        )
    )

    next_exported_at = coalesce("next", "next_day_start")
    is_current = bool_or(next_exported_at.isNull())
    return (
        skew_join(exports_with_runs, daily_summary, day_keys)
        .groupBy(
            "license_number",
            (col("first_version") + col("run")).cast("int").alias("version"),
            status,
        )
        .agg(
            F.min(exported_at).alias("valid_from"),
            when(~is_current, F.max(next_exported_at)).alias("valid_to"),
            is_current.alias("is_current"),
            count("*").alias("n_exports"),
        )
    )


def daily_update_counts(updates: DataFrame) -> DataFrame:
    """Count all updates and those received more than a day late, per UTC export day, borough and status.

    Supports batch and streaming input. Updates are deduplicated by `update_id` without a watermark, so each
    is counted exactly once regardless of how late it arrives.
    """
    group_keys = ["borough", "license_status"]
    delay_micros = unix_micros("received_at") - unix_micros("exported_at")
    return (
        loads.empty_as_null(
            updates, group_keys, ["update_id", "exported_at", "received_at"]
        )
        .dropDuplicates(["update_id"])
        .groupBy(utc_date(col("exported_at")).alias("export_day"), *group_keys)
        .agg(
            count("*").alias("n_updates"),
            count_if(delay_micros > SECONDS_PER_DAY * 1_000_000).alias("n_late"),
        )
    )


def active_contributions(
    licenses: DataFrame, start_delta: int, current_delta: int
) -> DataFrame:
    """Return one row per active license with a BIN, with its deltas to `active_at_start` and `active_now`."""
    active_licenses = licenses.where(is_active() & is_populated(col("bin")))
    return active_licenses.select(
        "bin",
        lit(start_delta).alias("active_at_start"),
        lit(current_delta).alias("active_now"),
    )


def active_by_bin(contributions: DataFrame) -> DataFrame:
    """Sum `active_contributions` per building, keeping buildings with an active license at the start or now."""
    active_now = col("active_now")
    totals = contributions.groupBy("bin").agg(
        *(F.sum(name).alias(name) for name in ("active_at_start", "active_now"))
    )
    return totals.where((col("active_at_start") > 0) | (active_now > 0)).withColumn(
        "went_dark", active_now == 0
    )
