"""Per-table refresh metrics, defined as aggregates that can be computed in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
)

from venuescout.functions.geometry import point_or_null
from venuescout.functions.wkt import format_point
from venuescout.operators.tables import named
from venuescout.plans.businesses import FIT_TIERS, SOURCES
from venuescout.plans.licenses import is_active
from venuescout.plans.loads import IS_REJECTED
from venuescout.plans.places import CATEGORY_TAGS

# Counts per tag, source and tier are only reported when nonzero.
_BREAKDOWN_PREFIXES = ("tag_", "source_", "fit_")

MetricValues = tuple[dict[str, int], dict[str, object]]


@dataclass(frozen=True)
class Measures:
    """Named aggregates. `counts` holds row counts, starting with the total; `details` holds additional metrics.

    Measures are `observable` if Spark can collect them during a write, which rules out distinct counts.
    """

    counts: Mapping[str, Column]
    details: Mapping[str, Column] = field(default_factory=dict)
    observable: bool = True

    def over(self, df: DataFrame) -> MetricValues:
        """Compute the count and detail metrics for `df`."""
        return self._divided(
            df.agg(*named({**self.counts, **self.details})).first().asDict()
        )

    def watching(self, df: DataFrame) -> tuple[DataFrame, Callable[[], MetricValues]]:
        """Attach an observation to `df` to collect the same metrics as `over` without a second scan.

        Return the observed DataFrame and a function that retrieves the metrics once it has been written.
        """
        observation = Observation()
        observed = df.observe(observation, *named({**self.counts, **self.details}))
        return observed, lambda: self._divided(observation.get)

    def _divided(self, values: Mapping[str, object]) -> MetricValues:
        counts = {
            name: values[name]
            for name in self.counts
            if values[name] or not name.startswith(_BREAKDOWN_PREFIXES)
        }
        return counts, {name: values[name] for name in self.details}


def loaded(name: str, **conditions: Column) -> Measures:
    """Define counts for a validated snapshot: accepted rows in total (`name`) and per condition, and rejected rows."""
    is_accepted = ~col(IS_REJECTED)
    counts = {
        label: count_if(is_accepted & condition)
        for label, condition in {name: is_accepted, **conditions}.items()
    }
    return Measures(counts, {"num_rejected": count_if(IS_REJECTED)})


def row_count(name: str) -> Measures:
    """Define a single row count metric called `name`."""
    return Measures({name: count("*")})


def centroids(name: str) -> Measures:
    """Define a row count metric, plus the westernmost centroid as a spot check."""
    sample = format_point(F.min(point_or_null(col("centroid_x"), col("centroid_y"))))
    return Measures(
        {name: count("*")}, {"sample_centroid": coalesce(sample, lit("N/A"))}
    )


def licenses() -> Measures:
    return loaded(
        "num_licenses", num_active=is_active(), num_geocoded=col("geometry").isNotNull()
    )


def food_stores() -> Measures:
    return loaded("num_stores", num_geocoded=col("geometry").isNotNull())


def places() -> Measures:
    tag_counts = {f"tag_{tag}": count(tag) for tag in CATEGORY_TAGS}
    return Measures(
        {"num_elements": count("*"), "num_named": count("name"), **tag_counts}
    )


def candidates() -> Measures:
    return Measures(
        {
            "num_businesses": count("*"),
            "num_geocoded": count("geometry"),
            "num_with_fit_category": count("fit_category"),
            "num_sources": size(collect_set("source")),
            **{
                f"source_{source}": count_if(col("source") == source)
                for source in SOURCES
            },
            **{
                f"fit_{tier}": count_if(col("fit_category") == tier)
                for tier in FIT_TIERS
            },
        }
    )


def occupied_buildings() -> Measures:
    return Measures(
        {
            "num_buildings": count("*"),
            "buildings_with_landmark": count_if("is_landmark"),
            "buildings_with_sbs": count_if("has_sbs_business"),
        },
        {"matched_bins": count_distinct("bin")},
        observable=False,
    )


def documents() -> Measures:
    return Measures(
        {
            "num_venues": count("*"),
            "num_with_businesses": count_if(col("business_count") > 0),
            "num_landmarks": count_if("is_landmark"),
            "num_listed_businesses": coalesce(
                F.sum(size("contained_businesses.fit_category")), lit(0)
            ),
        }
    )
