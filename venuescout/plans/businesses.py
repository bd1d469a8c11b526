"""Conform four business registries to a common schema and select candidates for hosting an exhibition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
)

from venuescout.functions.arrays import find_first
from venuescout.functions.wkt import format_point
from venuescout.operators.regions import RegionIndex
from venuescout.operators.tables import union_all
from venuescout.plans.places import CATEGORY_TAGS
from venuescout.sources.geojson import FEATURE_KEY

Tiers = Mapping[str, Sequence[str]]

# Business subcategories that could host an exhibition, grouped by fit. Tier names sort from best to worst.
FIT_TIERS: Tiers = {
    "tier_1_high_fit": ("cafe", "gallery", "books", "florist", "garden"),
    "tier_2_strong_potential": ("bakery", "bar", "hotel", "gift", "community_centre"),
    "tier_3_worth_exploring": ("library", "museum", "coworking", "artwork"),
}

# The `source` label of each registry.
MAP_SOURCE = "osm"
LICENSE_SOURCE = "dca_license"
FOOD_SOURCE = "retail_food"
CERTIFIED_SOURCE = "sbs_certified"
SOURCES = (MAP_SOURCE, LICENSE_SOURCE, FOOD_SOURCE, CERTIFIED_SOURCE)

BUSINESS_COLUMNS = """
    geometry source source_id name dba_name category subcategory address_street address_city address_state
    address_zip borough phone website latitude longitude bin bbl
""".split()
CANDIDATE_COLUMNS = [*BUSINESS_COLUMNS, "fit_category"]


def is_listed(subcategory: Column, tiers: Tiers = FIT_TIERS) -> Column:
    """Return whether a subcategory exactly matches one in `tiers`, or null for null input."""
    return subcategory.isin(*(value for values in tiers.values() for value in values))


def fit_category(subcategory: Column, tiers: Tiers = FIT_TIERS) -> Column:
    """Return the tier of a subcategory, or null if it is not listed."""
    return coalesce(
        *(when(subcategory.isin(*values), tier) for tier, values in tiers.items())
    )


def near_miss(subcategory: Column) -> Column:
    """Return the first listed subcategory in a value like 'Cafe' or 'pub; bar', ignoring case and padding, or null."""
    tokens = transform(split(subcategory, ";"), lambda token: lower(trim(token)))
    return find_first(tokens, lambda token: is_listed(token))


def _conform_schema(
    registry: DataFrame, source: str, **column_mapping: Column | str
) -> DataFrame:
    """Select each common column from `column_mapping`, falling back to the same-named registry column, then null."""
    expressions = {
        **{name: name for name in registry.columns},
        **column_mapping,
        "source": lit(source),
    }

    def resolve_column(name: str) -> Column:
        expression = expressions.get(name, "string(NULL)")
        return (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )

    return registry.select(*map(resolve_column, BUSINESS_COLUMNS))


def place_id() -> Column:
    """Build the `source_id` of an OSM place, such as node/42."""
    return concat("osm_type", lit("/"), col("osm_id").cast("string"))


def place_category() -> Column:
    """Return the key of an OSM place's first non-null category tag, mapping "shop" to "retail"."""
    return coalesce(
        *(
            when(col(tag).isNotNull(), "retail" if tag == "shop" else tag)
            for tag in CATEGORY_TAGS
        )
    )


def place_subcategory() -> Column:
    """Return the value of an OSM place's first non-null category tag, so a bank also tagged as a bookshop is a bank."""
    return coalesce(*CATEGORY_TAGS)


def street_address(number_col: str, street_col: str) -> Column:
    """Concatenate a house number and street into an address line, returning '' if both are null."""
    return concat_ws(" ", number_col, street_col)


def conform_places(places: DataFrame) -> DataFrame:
    """Conform OSM places to the common schema."""
    return _conform_schema(
        places,
        MAP_SOURCE,
        source_id=place_id(),
        category=place_category(),
        subcategory=place_subcategory(),
        address_street=street_address("addr_housenumber", "addr_street"),
        address_city="addr_city",
        address_zip="addr_postcode",
    )


def conform_licenses(licenses: DataFrame) -> DataFrame:
    """Conform licenses to the common schema, using the license type as the subcategory."""
    return _conform_schema(
        licenses,
        LICENSE_SOURCE,
        source_id="license_number",
        name="business_name",
        dba_name="dba_trade_name",
        category="business_category",
        subcategory="license_type",
        address_street=street_address("building_number", "street1"),
        address_city="city",
        address_state="state",
        address_zip="zip_code",
        phone="contact_phone",
    )


def conform_food_stores(stores: DataFrame) -> DataFrame:
    """Conform food stores to the common schema, using the establishment type as the subcategory."""
    return _conform_schema(
        stores,
        FOOD_SOURCE,
        source_id="license_number",
        name="entity_name",
        category=lit("food_retail"),
        subcategory="establishment_type",
        address_street=street_address("street_number", "street_name"),
        address_city="city",
        address_state="state",
        address_zip="zip_code",
        latitude="geometry.y",
        longitude="geometry.x",
    )


def conform_certified(certified: DataFrame) -> DataFrame:
    """Conform certified businesses to the common schema. The subcategory is the NAICS title, or the certification if null."""
    return _conform_schema(
        certified,
        CERTIFIED_SOURCE,
        source_id="account_number",
        name="vendor_formal_name",
        dba_name="vendor_dba",
        category="naics_sector",
        subcategory=coalesce("naics_title", "certification"),
        address_street="address_line_1",
        address_city="city",
        address_state="state",
        address_zip="postcode",
        phone="telephone",
    )


def conform_all(
    places: DataFrame, licenses: DataFrame, stores: DataFrame, certified: DataFrame
) -> DataFrame:
    """Conform and union the four loaded registries without filtering, trimming or deduplicating."""
    return union_all(
        [
            conform_places(places),
            conform_licenses(licenses),
            conform_food_stores(stores),
            conform_certified(certified),
        ]
    )


def as_wkt_points(businesses: DataFrame) -> DataFrame:
    """Select the business columns needed by mapping tools, with each point formatted as WKT in `wkt`."""
    return businesses.select(
        "source",
        "source_id",
        "name",
        "subcategory",
        format_point(col("geometry")).alias("wkt"),
    )


def clip(businesses: DataFrame, boundary: DataFrame) -> DataFrame:
    """Return one row per business and boundary feature that strictly contains it, with the feature's key."""
    return RegionIndex(boundary, FEATURE_KEY).pair(businesses)


def inside(businesses: DataFrame, boundary: DataFrame) -> DataFrame:
    """Filter to businesses strictly inside the boundary, without duplicating rows where features overlap."""
    return RegionIndex(boundary, FEATURE_KEY).keep_inside(businesses)


def candidates(
    businesses: DataFrame, boundary: DataFrame, tiers: Tiers = FIT_TIERS
) -> DataFrame:
    """Return businesses inside the boundary that have a listed subcategory, with their tier in `fit_category`.

    A business inside two overlapping features appears twice. License status is ignored.
    """
    subcategory = col("subcategory")
    clipped = clip(businesses.where(is_listed(subcategory, tiers)), boundary)
    return clipped.select(
        *BUSINESS_COLUMNS, fit_category(subcategory, tiers).alias("fit_category")
    )
