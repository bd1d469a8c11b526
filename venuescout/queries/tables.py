"""Table access for queries over an input folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from venuescout import catalog
from venuescout.jobs import indexes
from venuescout.jobs.refresh import refresh
from venuescout.operators.grid_join import CellIndex
from venuescout.plans import buildings, businesses, venues
from venuescout.scratch import materialize, scratch_folder
from venuescout.session import run_concurrently
from venuescout.sources import geojson
from venuescout.sources.inputs import (
    ALL_BOUNDARIES,
    BOUNDARY,
    DEFAULT_BOUNDARY,
    open_inputs,
)
from venuescout.sources.warehouse import Warehouse

WAREHOUSE_SETTING = "spark.venuescout.warehouse"
BOUNDARY_SETTING = "spark.venuescout.boundary"


class Tables:
    """Resolve catalog tables against the raw inputs in `folder`, scoped to a single query.

    A table is read from the warehouse configured by `WAREHOUSE_SETTING` if it exists there. Otherwise it is
    planned directly from the inputs, and Spark computes only the rows and columns that the query uses.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.inputs = open_inputs(
            spark, folder, spark.conf.get(BOUNDARY_SETTING, DEFAULT_BOUNDARY)
        )
        warehouse_root = spark.conf.get(WAREHOUSE_SETTING, None)
        self._warehouse = Warehouse(spark, warehouse_root) if warehouse_root else None
        self._planned: dict[str, DataFrame] = {}
        self._scratch: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a catalog table or raw source by name."""
        if name not in self._planned:
            self._planned[name] = self._plan(name)
        return self._planned[name]

    def _is_stored(self, name: str) -> bool:
        return self._warehouse is not None and self._warehouse.has(name)

    def _plan(self, name: str) -> DataFrame:
        if name not in catalog.TABLES:
            return catalog.read_source(self.inputs, name)
        if self._is_stored(name):
            return self._warehouse.read(name)
        table = catalog.TABLES[name]
        return table.build(
            *(self[upstream] for upstream in table.inputs),
            **self._stored_indexes(*table.indexes),
        )

    def _stored_indexes(self, *names: str) -> dict[str, indexes.Index]:
        return indexes.open_current(self._warehouse, names) if self._warehouse else {}

    def _computed(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Select columns for repeated reads, materializing them unless the table is already in the warehouse."""
        if self._is_stored(name):
            return self[name].select(*columns)
        if name not in self._scratch or not set(columns) <= set(
            self._scratch[name].columns
        ):
            self._scratch[name] = materialize(self[name].select(*columns))
        return self._scratch[name].select(*columns)

    def outlines(self, *columns: str) -> DataFrame:
        """Return the footprints' `objectid`, `bin`, `geometry` and `columns`, decoded once for a spatial join."""
        return self._computed(
            catalog.FOOTPRINTS, ["objectid", "bin", "geometry", *columns]
        )

    def footprints_and_candidates(self, *columns: str) -> list[DataFrame]:
        """Compute the footprint `outlines` and the candidates concurrently."""
        load_candidates = partial(
            self._computed, catalog.CANDIDATES, businesses.CANDIDATE_COLUMNS
        )
        return run_concurrently(
            self.spark, partial(self.outlines, *columns), load_candidates
        )

    def cells_and_candidates(self) -> tuple[CellIndex, DataFrame]:
        """Compute the footprint index (`cells`) and the candidates concurrently."""
        load_candidates = partial(
            self._computed, catalog.CANDIDATES, businesses.CANDIDATE_COLUMNS
        )
        return tuple(run_concurrently(self.spark, self.cells, load_candidates))

    def cells(self) -> CellIndex:
        """Return the spatial index of the footprints, for queries that only need point-in-polygon lookups."""
        stored = self._stored_indexes(catalog.FOOTPRINT_CELLS)
        return stored.get(catalog.FOOTPRINT_CELLS) or buildings.build_footprint_index(
            self.footprints
        )

    def tenancies(self) -> DataFrame:
        """Return each candidate paired with every containing footprint that has a BIN."""
        stored = self._stored_indexes(catalog.TENANCIES)
        return (
            stored[catalog.TENANCIES]
            if stored
            else venues.find_tenancies(*self.cells_and_candidates())
        )

    def new_warehouse(self, *tables: str, boundary: str | None = None) -> Warehouse:
        """Build a scratch warehouse with `tables` and their upstream tables, optionally overriding the boundary."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        inputs = replace(self.inputs, boundary=boundary or self.inputs.boundary)
        refresh(inputs, warehouse, catalog.with_upstream(tables)).checked()
        return warehouse

    @property
    def footprints(self) -> DataFrame:
        return self[catalog.FOOTPRINTS]

    @property
    def landmarks(self) -> DataFrame:
        return self[catalog.LANDMARKS]

    @property
    def licenses(self) -> DataFrame:
        return self[catalog.LICENSES]

    @property
    def certified(self) -> DataFrame:
        return self[catalog.CERTIFIED]

    @property
    def corporations(self) -> DataFrame:
        return self[catalog.CORPORATIONS]

    @property
    def places(self) -> DataFrame:
        return self[catalog.PLACES]

    @property
    def candidates(self) -> DataFrame:
        return self[catalog.CANDIDATES]

    @property
    def boundary(self) -> DataFrame:
        """The features of the boundary file that defines the search area."""
        return self[BOUNDARY]

    @cached_property
    def all_boundaries(self) -> DataFrame:
        """The features of every boundary file."""
        return geojson.boundary_features(geojson.check_features(self[ALL_BOUNDARIES]))

    @cached_property
    def businesses(self) -> DataFrame:
        """All four registries, conformed to the shared schema."""
        return businesses.conform_all(*(self[name] for name in catalog.REGISTRIES))

    @cached_property
    def venues(self) -> DataFrame:
        """The venue documents. Fields that the query does not use are never computed."""
        if self._is_stored(catalog.BUILDINGS):
            return self[catalog.VENUES]
        footprints, candidates = self.footprints_and_candidates(*venues.FOOTPRINT_FACTS)
        return venues.build_documents_from_footprints(
            footprints, candidates, self.landmarks, self.certified
        )
