"""Profile raw snapshots and OSM tags to assess the data quality of a delivery before using it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    posexplode,
    struct,
    when,
)

from venuescout.functions import geometry, wkt
from venuescout.functions.arrays import find_first, evaluate_once
from venuescout.functions.text import NOT_DETERMINED, ZERO, is_populated
from venuescout.operators.tables import most_frequent, sum_where, union_all
from venuescout.plans import loads
from venuescout.plans.businesses import fit_category, is_listed, place_subcategory
from venuescout.plans.places import CATEGORY_TAGS, COLUMN_TAGS, PLACE_KEY, tag_column
from venuescout.sources.layouts import ColumnKind, CsvLayout

_TAG_BUCKETS = 1 << 16


def wkt_report(raw: DataFrame, layout: CsvLayout) -> DataFrame:
    """Report each row's WKT status (missing, empty, ok or bad), plus its size and bounding box if ok."""
    header = next(
        header for header, name in layout.renames.items() if name == "geometry"
    )
    text, parsed = col(header), col("decoded")
    if layout.kinds[header] is ColumnKind.SHAPE:
        parse = wkt.parse_shape
        is_empty = wkt.is_empty_shape(text)
        is_present = text.isNotNull()
        sizes = [
            F.size(parsed),
            F.size(flatten(parsed)),
            F.size(geometry.vertices(parsed)),
        ]
        bbox = geometry.bounds(parsed)
    else:
        parse = wkt.parse_point
        is_empty = wkt.is_empty_point(text)
        is_present = is_populated(text)
        sizes = [lit(0), lit(0), lit(1)]
        bbox = geometry.box(parsed.x, parsed.y, parsed.x, parsed.y)
    is_valid = parsed.isNotNull()
    parsed_rows = loads.empty_as_null(raw, [layout.key, header]).withColumn(
        "decoded", evaluate_once(parse(text))
    )
    report = parsed_rows.select(
        lit(layout.source).alias("table_name"),
        col(layout.key).alias("row_key"),
        when(is_valid, "ok")
        .when(is_empty, "empty")
        .when(is_present, "bad")
        .otherwise("missing")
        .alias("status"),
        *(
            when(is_valid, size).alias(name)
            for name, size in zip(("n_polygons", "n_rings", "n_vertices"), sizes)
        ),
        bbox.alias("box"),
    )
    return report.select("*", "box.*").drop("box")


def column_profile(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, blank, placeholder and distinct values per table and string column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    spark = next(iter(snapshots.values())).sparkSession
    columns = [
        (table, column) for table, raw in snapshots.items() for column in raw.columns
    ]
    unpivoted_tables = []
    for table, raw in snapshots.items():
        column_offset = columns.index((table, raw.columns[0]))
        exploded = raw.select(
            posexplode(array(*raw.columns)).alias("position", "value")
        )
        unpivoted_tables.append(
            exploded.select((col("position") + column_offset).alias("column"), "value")
        )
    counts = union_all(unpivoted_tables).groupBy("column", "value").count()
    # Add a zero count for every column so that the columns of empty tables still appear in the result.
    counts = counts.union(
        spark.range(len(columns), numPartitions=1).selectExpr("int(id)", "NULL", "0")
    )

    value = col("value")
    non_empty_value = when(value != "", value)
    count_conditions = {
        "n_rows": lit(True),
        "n_missing": non_empty_value.isNull(),
        "n_blank": ~is_populated(non_empty_value),
        "n_placeholder": value.isin(ZERO, NOT_DETERMINED),
    }
    table_name, column_name = (
        lit(list(names))[col("column")] for names in zip(*columns)
    )
    return (
        counts.groupBy("column")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in count_conditions.items()
            ),
            count(non_empty_value).alias("n_distinct"),
            F.max(length(non_empty_value)).alias("max_length"),
        )
        .drop("column")
    )


def tag_coverage(places: DataFrame) -> DataFrame:
    """Return the element count, distinct value count and top value per tag key, including keys in `other_tags`."""
    promoted_tags = map_from_arrays(
        lit(list(COLUMN_TAGS)), array(*map(tag_column, COLUMN_TAGS))
    )
    extra_tags = from_json(coalesce("other_tags", lit("{}")), "map<string,string>")
    tags = places.select(
        inline(concat(map_entries(promoted_tags), map_entries(extra_tags)))
    ).toDF("tag_key", "value")
    return (
        tags.where(col("value").isNotNull())
        .groupBy("tag_key", "value")
        .count()
        .groupBy("tag_key")
        .agg(
            F.sum("count").alias("n_elements"),
            count("*").alias("n_values"),
            most_frequent("value", "count").alias("top_value"),
            col("tag_key").isin(*COLUMN_TAGS).alias("is_column"),
        )
    )


def frequent_tags(elements: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the tag key-value pairs that occur in at least a `min_support` fraction of all elements.

    The first pass counts pairs by hash bucket. The second counts by value, but only within buckets that meet the
    threshold. This avoids shuffling rare values such as names and phone numbers while keeping the counts exact.
    """
    min_count = elements.count() * min_support * (1 - 1e-12)
    tags = elements.select(explode("tags").alias("tag_key", "tag_value")).where(
        col("tag_value").isNotNull()
    )
    tags = tags.withColumn(
        "bucket", pmod(F.hash("tag_key", "tag_value"), lit(_TAG_BUCKETS))
    )
    frequent_buckets = tags.groupBy("bucket").count().where(col("count") >= min_count)
    counts = (
        tags.join(broadcast(frequent_buckets), "bucket", "left_semi")
        .groupBy("tag_key", "tag_value")
        .count()
    )
    return counts.where(col("count") >= min_count).withColumnRenamed(
        "count", "approx_count"
    )


def masked_candidates(places: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the places excluded as candidates only because a higher-precedence category tag masks a listed one."""
    tags = array(
        *(
            struct(lit(key).alias("key"), col(key).alias("value"))
            for key in CATEGORY_TAGS
        )
    )
    first_tag = col("first")
    masked_tag = col("masked")
    return (
        places.where(~is_listed(place_subcategory()))
        .withColumn(
            "masked", evaluate_once(find_first(tags, lambda tag: is_listed(tag.value)))
        )
        .where(masked_tag.isNotNull())
        .withColumn("first", find_first(tags, lambda tag: tag.value.isNotNull()))
        .select(
            *PLACE_KEY,
            "name",
            first_tag.key.alias("first_key"),
            first_tag.value.alias("first_value"),
            masked_tag.key.alias("masked_key"),
            masked_tag.value.alias("masked_value"),
            fit_category(masked_tag.value).alias("fit_category"),
            *carry,
        )
        .distinct()
    )
