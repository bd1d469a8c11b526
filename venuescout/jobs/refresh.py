"""Build warehouse tables from raw inputs: run a full refresh, resume a run, or rebuild one branch of the DAG."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, wait
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venuescout import catalog
from venuescout.catalog import TableSpec
from venuescout.jobs import indexes
from venuescout.jobs.quarantine import read_with_quarantine, write_with_quarantine
from venuescout.operators.tables import create_small_dataframe
from venuescout.plans.metrics import MetricValues, Measures
from venuescout.session import run_concurrently
from venuescout.sources import geojson
from venuescout.sources.files import unique_name
from venuescout.sources.inputs import BOUNDARY, Inputs
from venuescout.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RUNS = "_runs"


class BuildStatus(StrEnum):
    """Status of a table build. KEPT means already up to date; SKIPPED means an upstream table is unavailable."""

    BUILT = "built"
    KEPT = "kept"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class TableOutcome:
    """The result of a refresh run for one table."""

    table: str
    status: BuildStatus
    counts: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, object] = field(default_factory=dict)
    error: str | None = None

    @property
    def row_count(self) -> int | None:
        """The row count, which is always the first entry in `counts`."""
        return next(iter(self.counts.values()), None)

    @property
    def is_done(self) -> bool:
        return self.status in (BuildStatus.BUILT, BuildStatus.KEPT)


class RefreshError(RuntimeError):
    """Raised when at least one table could not be built."""


@dataclass(frozen=True)
class RefreshRun:
    """The outcomes of a refresh, with tables and indexes tracked separately."""

    outcomes: Mapping[str, TableOutcome]
    indexes: Mapping[str, TableOutcome]

    @classmethod
    def of(cls, steps: Iterable[TableOutcome]) -> RefreshRun:
        outcomes = {step.table: step for step in steps}
        return cls(
            outcomes,
            {name: outcomes.pop(name) for name in catalog.INDEXES if name in outcomes},
        )

    def checked(self) -> RefreshRun:
        """Return this run if it succeeded, otherwise raise `RefreshError` listing the failed and skipped steps."""
        incomplete_steps = [
            step
            for step in (*self.outcomes.values(), *self.indexes.values())
            if not step.is_done
        ]
        if incomplete_steps:
            raise RefreshError(
                "\n".join(
                    f"{step.table} {step.status}: {step.error}"
                    for step in incomplete_steps
                )
            )
        return self

    def metrics(self, spark: SparkSession) -> DataFrame:
        """Return one row per table and count metric."""
        rows = (
            (step.table, *metric)
            for step in self.outcomes.values()
            for metric in step.counts.items()
        )
        return create_small_dataframe(
            spark, rows, "table_name string, metric string, value bigint"
        )

    def details(self, spark: SparkSession) -> DataFrame:
        """Return one row per table and detail, such as a sample centroid or the rejected row count."""
        steps = self.outcomes.values()
        rows = (
            (step.table, name, str(value))
            for step in steps
            for name, value in step.details.items()
        )
        return create_small_dataframe(
            spark, rows, "table_name string, detail string, value string"
        )


@dataclass(frozen=True)
class _RefreshRunner:
    """Runs a single refresh. `is_ready` holds a future per table that resolves to whether the table is available."""

    inputs: Inputs
    warehouse: Warehouse
    strict: bool
    resume: bool
    run_id: str
    is_ready: Mapping[str, Future[bool]]

    def settle(self, table: TableSpec) -> TableOutcome:
        """Build a table as soon as its dependencies are ready, and record the outcome."""
        try:
            outcome = self._build(table)
        except Exception as error:
            logger.debug("building %s failed", table.name, exc_info=True)
            outcome = TableOutcome(
                table.name, BuildStatus.FAILED, error=f"{type(error).__name__}: {error}"
            )
        finally:
            if not self.is_ready[table.name].done():
                self.is_ready[table.name].set_result(False)
        logger.info(
            "%s %s: %s",
            table.name,
            outcome.status,
            outcome.error or outcome.counts | outcome.details,
        )
        outcome_path = self.warehouse.path(f"{_RUNS}/{self.run_id}/{table.name}.json")
        self.warehouse.files.create_text(outcome_path, json.dumps(asdict(outcome)))
        return outcome

    def _build(self, table: TableSpec) -> TableOutcome:
        # The boundary has no dependencies, so parse it while the upstream tables are still building.
        boundary = (
            geojson.load_boundary(self._read(BOUNDARY), self.strict)
            if BOUNDARY in table.inputs
            else None
        )
        if missing := [
            name
            for name in table.inputs
            if name in self.is_ready and not self.is_ready[name].result()
        ]:
            return TableOutcome(
                table.name, BuildStatus.SKIPPED, error=f"needs {', '.join(missing)}"
            )
        input_versions = {name: self._state(name) for name in table.inputs}
        allow_reuse = self.resume or table.name in catalog.INDEXES
        is_current = (
            allow_reuse
            and self.warehouse.notes(table.name).get("built_from") == input_versions
        )
        measures, get_metrics = table.measures(), None
        if not is_current:
            get_metrics = self._store(
                table, measures, boundary, {"built_from": input_versions}
            )
        self.is_ready[table.name].set_result(True)

        stored_df = self.warehouse.read(table.name)
        counts, details = (
            get_metrics() if get_metrics else measures.over(self._read_back(table))
        )
        details |= {
            "num_columns": len(stored_df.columns),
            **self.warehouse.notes(table.name).get(BOUNDARY, {}),
        }
        return TableOutcome(
            table.name,
            BuildStatus.KEPT if is_current else BuildStatus.BUILT,
            counts,
            details,
        )

    def _read_back(self, table: TableSpec) -> DataFrame:
        return (
            read_with_quarantine(self.warehouse, table.name)
            if table.check
            else self.warehouse.read(table.name)
        )

    def _store(
        self,
        table: TableSpec,
        measures: Measures,
        boundary: geojson.Boundary | None,
        metadata: dict[str, object],
    ) -> Callable[[], MetricValues] | None:
        """Write a table and return a getter for its metrics, or None if they cannot be observed during the write."""
        input_dfs = [
            boundary.features if name == BOUNDARY else self._read(name)
            for name in table.inputs
        ]
        if boundary:
            metadata[BOUNDARY] = boundary.report
        wait(self.is_ready[name] for name in table.indexes if name in self.is_ready)
        df = (table.check or table.build)(
            *input_dfs, **indexes.open_current(self.warehouse, table.indexes)
        )
        df, get_metrics = measures.watching(df) if measures.observable else (df, None)
        if table.check:
            write_with_quarantine(self.warehouse, table.name, df, metadata, self.strict)
        elif table.name in catalog.INDEXES:
            indexes.store(self.warehouse, table.name, df, metadata)
        else:
            self.warehouse.replace(table.name, df, metadata)
        return get_metrics

    def _read(self, name: str) -> DataFrame:
        if name in catalog.TABLES:
            return self.warehouse.read(name)
        self.inputs.verify(name)
        return self.inputs.read(name)

    def _state(self, name: str) -> int | str | None:
        if name not in catalog.TABLES:
            return self.inputs.fingerprint(name)
        version = self.warehouse.version(name)
        return version and version.number


def _list_maintained_tables(warehouse: Warehouse) -> list[str]:
    return [
        name
        for name in catalog.TABLES
        if name in catalog.STANDARD_TABLES or warehouse.has(name)
    ]


def _with_indexes(warehouse: Warehouse, tables: set[str]) -> set[str]:
    """Add required indexes. Buildings need only an existence check, so tenancies are added for venues or if already stored."""
    if (
        catalog.VENUES in tables
        or catalog.BUILDINGS in tables
        and warehouse.has(catalog.TENANCIES)
    ):
        tables = tables | {catalog.TENANCIES}
    return (
        tables | {catalog.FOOTPRINT_CELLS}
        if tables & {catalog.BUILDINGS, catalog.TENANCIES}
        else tables
    )


def refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    tables: Iterable[str] | None = None,
    strict: bool = False,
    resume: bool = False,
) -> RefreshRun:
    """Rebuild `tables` (default: all maintained tables), each after its upstream tables and indexes.

    Independent tables are built concurrently. A failure blocks only downstream tables; call `checked` on
    the result to raise it. In `strict` mode, an invalid value fails the load as well as being quarantined.
    With `resume`, completed tables whose inputs have not changed are reused.
    """
    selected = set(_list_maintained_tables(warehouse) if tables is None else tables)
    if unknown := selected - catalog.TABLES.keys():
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    selected = _with_indexes(warehouse, selected)
    runner = _RefreshRunner(
        inputs,
        warehouse,
        strict,
        resume,
        unique_name(),
        {name: Future() for name in selected},
    )
    tasks = (
        partial(runner.settle, table)
        for name, table in catalog.TABLES.items()
        if name in selected
    )
    return RefreshRun.of(run_concurrently(warehouse.spark, *tasks))


def rebuild(
    inputs: Inputs, warehouse: Warehouse, table: str, strict: bool = False
) -> RefreshRun:
    """Rebuild one table and its downstream tables, leaving all others unchanged."""
    dependents = set(catalog.with_dependents([table])).intersection(
        _list_maintained_tables(warehouse)
    )
    return refresh(inputs, warehouse, {table, *dependents}, strict)


def read_run_history(warehouse: Warehouse) -> list[RefreshRun]:
    """Return all recorded runs, oldest first. Interrupted runs include only the steps recorded before they stopped."""
    files = warehouse.files
    runs = []
    for run_dir in files.list(warehouse.path(_RUNS)):
        outcomes = (
            TableOutcome(**json.loads(files.read_text(file.path)))
            for file in files.data_files(run_dir.path)
        )
        runs.append(RefreshRun.of(outcomes))
    return runs


def build_restart_report(warehouse: Warehouse) -> DataFrame:
    """Report the previous status, latest status and row count of each table in the latest run."""
    previous, latest = (run.outcomes for run in read_run_history(warehouse)[-2:])
    rows = (
        (
            table,
            previous[table].status if table in previous else None,
            step.status,
            step.row_count,
        )
        for table, step in latest.items()
    )
    schema = "table_name string, first_run string, second_run string, row_count bigint"
    return create_small_dataframe(warehouse.spark, rows, schema)
