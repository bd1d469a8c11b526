"""Building large expressions once per application.

Every operation on a Column is a call into the JVM, and a geometric test takes hundreds of them. Columns
hold no data, so one that was built for one query serves all later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

Built = TypeVar("Built")


def reused(build: Callable[..., Built]) -> Callable[..., Built]:
    """Remember the expressions that a function of plain, hashable arguments builds."""
    remembered = cache(lambda _context, *arguments: build(*arguments))

    @wraps(build)
    def lookup(*arguments: Hashable) -> Built:
        return remembered(SparkContext.getOrCreate(), *arguments)

    return lookup


@reused
def applied(function: Callable[..., Column], *columns: str) -> Column:
    """A column function applied to the columns of these names."""
    return function(*map(col, columns))
