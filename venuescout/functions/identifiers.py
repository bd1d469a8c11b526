"""Helpers for NYC building identification numbers (BIN) and borough-block-lot tax lot numbers (BBL)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring

from venuescout.functions.text import lookup, matches

# Borough names keyed by the first digit of a BBL.
BOROUGHS = {
    "1": "MANHATTAN",
    "2": "BRONX",
    "3": "BROOKLYN",
    "4": "QUEENS",
    "5": "STATEN ISLAND",
}


def borough_of(bbl: Column) -> Column:
    """Look up the borough from the first character of the untrimmed BBL, returning null if unknown."""
    return lookup(substring(bbl, 1, 1), BOROUGHS)


def is_placeholder_bin(number: Column) -> Column:
    """Check whether a BIN is a placeholder (a digit followed by six zeros) shared by unrelated buildings."""
    return matches(number, r"\d000000")
