"""Strict conversion between text and numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    length,
    lit,
    overlay,
    printf,
    repeat,
    replace,
    substring_index,
    transform,
    when,
)

from venuescout.functions.arrays import find_first, let
from venuescout.functions.text import matches

NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# A double needs at most 17 significant digits to round-trip; decimals of up to 15 map to distinct doubles.
_MOST_DIGITS, _SAFE_DIGITS = 17, 15


def is_finite(number: Column) -> Column:
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Unlike a cast, this rejects '30d', 'NaN' and '0x1p3'."""
    number = text.try_cast("double")
    return when(matches(text, f" *{NUMBER} *") & is_finite(number), number)


def parse_grouped_number(text: Column) -> Column:
    """Parse a number with optional comma thousands separators, returning null if invalid."""
    return parse_number(replace(text, lit(",")))


def parse_grouped_integer(text: Column) -> Column:
    """Parse a grouped number and round half away from zero. Return null if invalid or on 32-bit overflow."""
    return F.round(parse_grouped_number(text)).try_cast("int")


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    integer_digits = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - integer_digits), digits, repeat(zero, integer_digits)
    )
    return overlay(padded, lit("."), greatest(integer_digits, lit(1)) + 1, 0)


def shortest_decimal(number: Column) -> Column:
    """Format a finite double as the shortest plain decimal that round-trips: -74, 40.5, 0.0001.

    The JVM's string form is used only when short, as it may otherwise have an exponent or a redundant digit.
    """
    magnitude = F.abs(number)
    jvm_text = magnitude.cast("string")
    formats = lit([f"%.{decimals}e" for decimals in range(_MOST_DIGITS)])
    candidates = transform(formats, lambda fmt: printf(fmt, magnitude))
    shortest = let(
        find_first(candidates, lambda text: text.try_cast("double") == magnitude),
        _expand_scientific_notation,
    )
    plain = when(
        (length(jvm_text) <= _SAFE_DIGITS + 1) & ~jvm_text.contains("E"), jvm_text
    ).otherwise(shortest)
    # Prefix the sign so that trimming trailing zeros preserves the leading zero.
    signed = concat(when(number < 0, "-").otherwise("+"), plain)
    return btrim(btrim(signed, lit("0")), lit("+."))
