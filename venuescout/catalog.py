"""Warehouse table definitions: inputs, build functions and metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from venuescout.operators.cells import clip_to_cells
from venuescout.operators.grid_join import CellIndex, partition_by_tile
from venuescout.plans import buildings, businesses, loads, metrics, places, venues
from venuescout.sources import geojson, layouts
from venuescout.sources.inputs import BOUNDARY, MAP_EXTRACT, Inputs

FOOTPRINTS = layouts.FOOTPRINTS.table
LANDMARKS = layouts.LANDMARKS.table
CERTIFIED = layouts.CERTIFIED_BUSINESSES.table
LICENSES = layouts.LICENSES.table
FOOD_STORES = layouts.FOOD_STORES.table
CORPORATIONS = layouts.CORPORATIONS.table
PLACES = "osm_businesses"
FOOTPRINT_CENTROIDS = "building_footprints_centroids"
LANDMARK_CENTROIDS = "landmark_centroids"
CANDIDATES = "derived_businesses"
BUILDINGS = "derived_buildings"
VENUES = "venues"
FOOTPRINT_CELLS = "footprint_cells"
TENANCIES = "tenancies"

REGISTRIES = (PLACES, LICENSES, FOOD_STORES, CERTIFIED)
INDEXES = (FOOTPRINT_CELLS, TENANCIES)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. `build` takes one DataFrame per raw source or upstream table in `inputs`.

    Loads that can reject rows also define `check`, which takes the same inputs but flags invalid rows instead of
    dropping them. In that case, `measures` are computed on the output of `check`.

    Any stored, up-to-date `indexes` are passed to `build` as keyword arguments. They avoid recomputation and do not
    affect the result.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    measures: Callable[[], metrics.Measures]
    check: Callable[..., DataFrame] | None = None
    indexes: tuple[str, ...] = ()

    @property
    def upstream(self) -> list[str]:
        """The names of the inputs that are warehouse tables rather than raw sources."""
        return [name for name in self.inputs if name in TABLES]


def _define_snapshot_table(
    layout: layouts.CsvLayout, measures: Callable[[], metrics.Measures]
) -> TableSpec:
    check = partial(loads.check, layout=layout) if layout.kinds else None
    return TableSpec(
        layout.table,
        (layout.source,),
        partial(loads.load, layout=layout),
        measures,
        check,
    )


def _define_centroid_table(
    name: str, source_table: str, count_metric: str
) -> TableSpec:
    return TableSpec(
        name,
        (source_table,),
        buildings.with_centroid,
        partial(metrics.centroids, count_metric),
    )


def _build_candidates(boundary: DataFrame, *registries: DataFrame) -> DataFrame:
    return businesses.candidates(businesses.conform_all(*registries), boundary)


def _build_footprint_cells(footprints: DataFrame) -> DataFrame:
    return partition_by_tile(
        clip_to_cells(footprints.select(*buildings.INDEXED_COLUMNS))
    )


def _build_tenancies(
    footprints: DataFrame,
    candidates: DataFrame,
    footprint_cells: CellIndex | None = None,
) -> DataFrame:
    return venues.find_tenancies(footprint_cells or footprints, candidates)


# Listed in topological order: each table comes after its dependencies.
TABLES = {
    table.name: table
    for table in (
        _define_snapshot_table(
            layouts.FOOTPRINTS, partial(metrics.loaded, "num_buildings")
        ),
        _define_snapshot_table(
            layouts.LANDMARKS, partial(metrics.loaded, "num_landmarks")
        ),
        _define_snapshot_table(
            layouts.CERTIFIED_BUSINESSES, partial(metrics.loaded, "num_businesses")
        ),
        _define_snapshot_table(layouts.LICENSES, metrics.licenses),
        _define_snapshot_table(layouts.FOOD_STORES, metrics.food_stores),
        _define_snapshot_table(
            layouts.CORPORATIONS, partial(metrics.row_count, "num_corporations")
        ),
        TableSpec(PLACES, (MAP_EXTRACT,), places.flatten_elements, metrics.places),
        _define_centroid_table(FOOTPRINT_CENTROIDS, FOOTPRINTS, "num_buildings"),
        _define_centroid_table(LANDMARK_CENTROIDS, LANDMARKS, "num_landmarks"),
        TableSpec(
            CANDIDATES, (BOUNDARY, *REGISTRIES), _build_candidates, metrics.candidates
        ),
        TableSpec(
            FOOTPRINT_CELLS,
            (FOOTPRINTS,),
            _build_footprint_cells,
            partial(metrics.row_count, "num_pieces"),
        ),
        TableSpec(
            TENANCIES,
            (FOOTPRINTS, CANDIDATES),
            _build_tenancies,
            partial(metrics.row_count, "num_matches"),
            indexes=(FOOTPRINT_CELLS,),
        ),
        TableSpec(
            BUILDINGS,
            (FOOTPRINTS, CANDIDATES, LANDMARKS, CERTIFIED),
            buildings.occupied,
            metrics.occupied_buildings,
            indexes=(FOOTPRINT_CELLS, TENANCIES),
        ),
        TableSpec(
            VENUES,
            (BUILDINGS, CANDIDATES),
            venues.from_buildings,
            metrics.documents,
            indexes=(TENANCIES,),
        ),
    )
}

# The venues table is stored only when incremental updates need the previous documents for change detection.
STANDARD_TABLES = tuple(name for name in TABLES if name not in (VENUES, *INDEXES))


def read_source(inputs: Inputs, source: str, strict: bool = False) -> DataFrame:
    """Read a raw source in the format that `TableSpec.build` expects."""
    df = inputs.read(source)
    return (
        geojson.boundary_features(geojson.check_features(df), strict)
        if source == BOUNDARY
        else df
    )


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the given table names and all their upstream dependencies, in build order."""
    selected = set(names)
    for table in reversed(TABLES.values()):
        if table.name in selected:
            selected.update(table.upstream)
    return [name for name in TABLES if name in selected]


def with_dependents(names: Iterable[str]) -> list[str]:
    """Return the given table names and all their downstream dependents, in build order."""
    selected = set(names)
    for table in TABLES.values():
        if selected.intersection(table.upstream):
            selected.add(table.name)
    return [name for name in TABLES if name in selected]
