"""Helpers for building test inputs and comparing results. All names, addresses and numbers in tests are synthetic."""

from __future__ import annotations

import csv
import json
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venuescout.functions.geometry import POINT_TYPE, SHAPE_TYPE
from venuescout.plans import loads
from venuescout.plans.businesses import CANDIDATE_COLUMNS
from venuescout.queries import statements
from venuescout.sources.inputs import SCHEMAS
from venuescout.sources.layouts import CsvLayout

Point = tuple[float, float]
Ring = list[Point]
Shape = list[list[Ring]]


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(spark_schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def create_raw_df(
    spark: SparkSession, source: str, rows: Iterable[Mapping]
) -> DataFrame:
    return table(spark, SCHEMAS[source], rows)


def create_loaded_df(
    spark: SparkSession, layout: CsvLayout, rows: Iterable[Mapping]
) -> DataFrame:
    return loads.load(create_raw_df(spark, layout.source, rows), layout)


def footprints(
    spark: SparkSession, rows: Iterable[tuple[str, str | None, Shape | None]]
) -> DataFrame:
    return table(spark, f"objectid string, bin string, geometry {SHAPE_TYPE}", rows)


def boundary(spark: SparkSession, *shapes: Shape) -> DataFrame:
    rows = [("area.geojson", index, shape) for index, shape in enumerate(shapes)]
    return table(
        spark, f"file_name string, feature_index int, geometry {SHAPE_TYPE}", rows
    )


def create_business_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    types = {"geometry": POINT_TYPE, "latitude": "double", "longitude": "double"}
    schema = ", ".join(
        f"{name} {types.get(name, 'string')}" for name in CANDIDATE_COLUMNS
    )
    return table(spark, schema, rows)


def rectangle(xmin: float, ymin: float, xmax: float, ymax: float) -> Ring:
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]


def random_shape(rng: random.Random, size: int, span: int = 24) -> Shape:
    """Generate a multipolygon on an integer grid. Rings may cross, overlap, be degenerate or lie outside the shell."""
    x = rng.randint(-span // 2, span // 2 - size)
    y = rng.randint(-span // 2, span // 2 - size)

    def generate_ring() -> list[tuple[float, float]]:
        vertices = [
            (x + rng.randint(0, size), y + rng.randint(0, size))
            for _ in range(rng.randint(3, 6))
        ]
        return [(float(x), float(y)) for x, y in vertices + vertices[:1]]

    return [
        [generate_ring() for _ in range(rng.choice([1, 1, 2]))]
        for _ in range(rng.choice([1, 1, 2]))
    ]


def polygon_wkt(*rings: Ring) -> str:
    return (
        "POLYGON ("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def write_csv(
    path: Path, header: Sequence[str], rows: Iterable[Mapping], **dialect: object
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, **{"lineterminator": "\n", **dialect})
        writer.writeheader()
        writer.writerows(rows)


def write_parquet(path: Path, source: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[source], rows), path)


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


def plain(value: object) -> object:
    """Recursively convert structs to tuples and arrays to lists."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return list(map(plain, value)) if isinstance(value, list) else value


def _flatten(value: object) -> list:
    return (
        [leaf for item in value for leaf in _flatten(item)]
        if isinstance(value, (tuple, list))
        else [value]
    )


def _sort_key(row: Sequence) -> tuple[list[str], list[float]]:
    """Build a sort key that compares floats last, so rounding errors cannot reorder otherwise distinct rows."""
    leaves = _flatten(row)
    non_floats = [
        f"{leaf:020}" if type(leaf) is int else str(leaf)
        for leaf in leaves
        if type(leaf) is not float
    ]
    return non_floats, [leaf for leaf in leaves if type(leaf) is float]


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(plain, selected_df.toArrow().to_pylist()), key=_sort_key)


def collect_by_key(df: DataFrame, key: str, *columns: str | Column) -> dict:
    """Map each `key` value to a tuple of `columns`, or to a scalar for a single column. Keys must be unique."""
    rows = collect_sorted_rows(df, key, *columns)
    assert len(rows) == len({row[0] for row in rows}), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def evaluate(
    spark: SparkSession, data_type: str, values: Sequence, expression: Column
) -> list:
    """Evaluate `expression` over a `value` column holding `values` and return the results in input order."""
    results = collect_by_key(
        table(spark, f"position int, value {data_type}", enumerate(values)),
        "position",
        expression,
    )
    return [results[position] for position in range(len(values))]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance)
    return a == b


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 0.0
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles may differ by up to `tolerance`."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


class SqlReferenceResults:
    """Cached reference results from running the SQL files in DuckDB on a directory of raw tables."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self.database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        for dependency in statements.resolve_dependencies(name):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {dependency} AS {statements.selects()[dependency]}"
            )
        return self.database.table(name).to_arrow_table()

    def rows(self, name: str, *columns: str) -> list[tuple]:
        result = self[name].select(columns) if columns else self[name]
        return list(map(plain, result.to_pylist()))

    def check(self, actual_df: DataFrame, name: str, tolerance: float = 0.0) -> None:
        assert actual_df.columns == self[name].column_names
        assert_same_rows(actual_df, self.rows(name), tolerance)
