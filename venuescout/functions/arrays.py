"""Helpers for writing expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    flatten,
    get,
    lit,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Return a select expression that evaluates an expensive `value` once per row.

    Spark inlines a regular column's expression into every downstream filter on it, but does not inline generators.
    """
    return explode(array(value))


def total(
    items: Column,
    func: Callable[[Column], Column] = lambda x: x,
    zero: Column | float = 0.0,
) -> Column:
    """Sum `func` over an array, using the data type of `zero`. The result is null if any term is null."""
    return aggregate(items, lit(zero), lambda acc, x: acc + func(x))


def flat_map(items: Column, func: Callable[..., Column]) -> Column:
    """Apply `func` to each element and flatten the resulting arrays."""
    return flatten(transform(items, func))


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches `predicate`, or null if there is none."""
    return get(F.filter(items, predicate), 0)
