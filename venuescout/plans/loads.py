"""Parse raw CSV snapshots into typed tables and quarantine rows that fail validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from venuescout.functions import numbers, wkt
from venuescout.functions.arrays import evaluate_once
from venuescout.functions.geometry import point_or_null
from venuescout.functions.reuse import reused
from venuescout.functions.text import populated_or_null, is_populated
from venuescout.sources.layouts import ColumnKind, CsvLayout

IS_REJECTED = "is_rejected"
QUARANTINE_COLUMNS = ("table_name", "row_key", "problems", "raw_row")


class Parser(NamedTuple):
    """A column parser. `parse` returns null for unparseable text, which is an error unless `means_null` is true."""

    parse: Callable[[Column], Column]
    means_null: Callable[[Column], Column] = lambda text: lit(False)


def _is_blank(text: Column) -> Column:
    return ~is_populated(text)


PARSERS = {
    ColumnKind.SHAPE: Parser(wkt.parse_shape, wkt.is_empty_shape),
    ColumnKind.POINT_OR_BLANK: Parser(
        wkt.parse_point, lambda text: _is_blank(text) | wkt.is_empty_point(text)
    ),
    ColumnKind.NUMBER: Parser(numbers.parse_number),
    ColumnKind.NUMBER_OR_BLANK: Parser(numbers.parse_number, _is_blank),
    ColumnKind.GROUPED_NUMBER: Parser(numbers.parse_grouped_number),
    ColumnKind.GROUPED_INTEGER_OR_BLANK: Parser(
        numbers.parse_grouped_integer, _is_blank
    ),
}


@reused
def _null_if_empty(name: str) -> Column:
    return expr(f"IF(`{name}` = '', NULL, `{name}`) AS `{name}`")


def empty_as_null(
    raw: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` with empty strings replaced by null, followed by the unchanged `carry` columns."""
    return raw.select(*map(_null_if_empty, columns), *carry)


@reused
def _parsed_values(layout: CsvLayout) -> Column:
    return struct(
        *(
            PARSERS[kind].parse(col(header)).alias(header)
            for header, kind in layout.kinds.items()
        )
    )


def _with_parsed_values(
    raw: DataFrame, layout: CsvLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the snapshot's string columns plus a `parsed` struct holding the value of each typed column."""
    normalized = empty_as_null(raw, layout.headers, carry)
    if layout.required:
        normalized = normalized.where(col(layout.required).isNotNull())
    return (
        normalized.withColumn("parsed", evaluate_once(_parsed_values(layout)))
        if layout.kinds
        else normalized
    )


@reused
def _output_columns(layout: CsvLayout) -> list[Column]:
    columns = {
        header: col(f"parsed.{header}" if header in layout.kinds else header)
        for header in layout.headers
    }
    if "latitude" in columns:
        columns = {
            "geometry": point_or_null(columns["longitude"], columns["latitude"]),
            **columns,
        }
    return [
        column.alias(layout.renames.get(header, header))
        for header, column in columns.items()
    ]


class _ValidationCheck(NamedTuple):
    header: str
    reason: str
    is_present: Column


@reused
def _build_validation_checks(layout: CsvLayout) -> list[_ValidationCheck]:
    validations = (
        [
            _ValidationCheck(
                layout.key, "missing", populated_or_null(col(layout.key)).isNull()
            )
        ]
        if layout.needs_key
        else []
    )
    for header, kind in layout.kinds.items():
        text = col(header)
        parsed_value = col(f"parsed.{header}")
        is_invalid = (
            text.isNotNull() & parsed_value.isNull() & ~PARSERS[kind].means_null(text)
        )
        validations.append(_ValidationCheck(header, f"not {kind.value}", is_invalid))
    return validations


def _is_rejected(layout: CsvLayout) -> Column:
    return reduce(
        or_,
        (validation.is_present for validation in _build_validation_checks(layout)),
        lit(False),
    )


@reused
def _validation_columns(layout: CsvLayout, *carry: str) -> list[Column]:
    def build_error(validation: _ValidationCheck) -> Column:
        column_name = lit(validation.header).alias("column_name")
        reason = lit(validation.reason).alias("reason")
        return when(
            validation.is_present,
            struct(column_name, col(validation.header).alias("value"), reason),
        )

    is_rejected = _is_rejected(layout)
    quarantine_values = (
        lit(layout.source),
        col(layout.key),
        array_compact(array(*map(build_error, _build_validation_checks(layout)))),
        to_json(struct(*carry, *layout.headers), {"ignoreNullFields": "false"}),
    )
    quarantine_columns = (
        when(is_rejected, value).alias(name)
        for name, value in zip(QUARANTINE_COLUMNS, quarantine_values)
    )
    return [*quarantine_columns, is_rejected.alias(IS_REJECTED)]


def load(raw: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the valid rows of a snapshot as a typed table, without deduplicating."""
    return (
        _with_parsed_values(raw, layout)
        .where(~_is_rejected(layout))
        .select(*_output_columns(layout))
    )


def check(raw: DataFrame, layout: CsvLayout, carry: Sequence[str] = ()) -> DataFrame:
    """Parse and validate a snapshot in a single pass. Use `accepted` and `rejected` to split the result.

    The result has the loaded columns, the `carry` passthrough columns, `is_rejected` and the quarantine
    columns, which are null for valid rows.
    """
    return _with_parsed_values(raw, layout, carry).select(
        *_output_columns(layout), *carry, *_validation_columns(layout, *carry)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows, as `load` does, plus any passthrough columns."""
    return validated.where(~col(IS_REJECTED)).drop(IS_REJECTED, *QUARANTINE_COLUMNS)


def rejected(validated: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the invalid rows, with validation errors in `problems` and the full row as JSON in `raw_row`."""
    return validated.where(IS_REJECTED).select(*carry, *QUARANTINE_COLUMNS)


def explode_bad_values(quarantine: DataFrame) -> DataFrame:
    """Explode quarantined rows into one row per invalid value."""
    return quarantine.select("table_name", "row_key", inline("problems")).drop("reason")
