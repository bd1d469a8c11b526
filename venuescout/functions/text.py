"""Text cleaning for registry data, and normalized keys for matching names and addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)

# Placeholders that the registries use for unknown values.
ZERO = "0"
NOT_DETERMINED = "Not determined"

LEGAL_SUFFIXES = ("llc", "inc", "corp", "ltd")
STREET_ABBREVIATIONS = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "place": "pl",
    "boulevard": "blvd",
}

_WORD = r"[\p{L}\p{N}]+"
_OUTER_WHITE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in a small constant mapping, returning null if missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def is_populated(text: Column, *placeholders: str) -> Column:
    """Check that the text is non-empty after trimming spaces and not a placeholder. Null input returns null."""
    is_non_blank = trim(text) != ""
    return is_non_blank & ~text.isin(*placeholders) if placeholders else is_non_blank


def populated_or_null(text: Column, *placeholders: str) -> Column:
    """Return the text unchanged if `is_populated`, otherwise null."""
    return when(is_populated(text, *placeholders), text)


def cleaned(text: Column) -> Column:
    """Trim Unicode whitespace, returning null if the result is '' or '0'."""
    return nullif(
        nullif(regexp_replace(text, _OUTER_WHITE_SPACE, ""), lit("")), lit(ZERO)
    )


def has_alphanumeric(text: Column) -> Column:
    """Check whether the text contains a letter or a digit."""
    return text.rlike(_WORD)


def words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def name_key(name: Column) -> Column:
    """Lowercase a business name and strip its punctuation and legal suffix. Return null if the result is empty."""
    key = regexp_replace(
        array_join(words(name), " "), rf"(?:\A| )(?:{'|'.join(LEGAL_SUFFIXES)})\z", ""
    )
    return nullif(nullif(key, lit("")), lit(ZERO))


def name_keys(*names: Column) -> Column:
    """Return the distinct non-null match keys for a business's names."""
    return array_distinct(array_compact(array(*map(name_key, names))))


def street_key(street: Column) -> Column:
    """Lowercase a street address, strip punctuation and abbreviate street types. Return null if the result is empty."""
    tokens = transform(
        words(street), lambda word: coalesce(lookup(word, STREET_ABBREVIATIONS), word)
    )
    return nullif(array_join(tokens, " "), lit(""))


def zip_key(zip_code: Column) -> Column:
    """Trim a ZIP code and drop its ZIP+4 suffix. Return null if the result is empty."""
    return nullif(substring(trim(zip_code), 1, 5), lit(""))


def phone_key(phone: Column) -> Column:
    """Return the last ten digits of a phone number, or null if it has fewer."""
    return regexp_substr(regexp_replace(phone, r"\D", ""), lit(r"\d{10}\z"))


def normalize_phone(phone: Column) -> Column:
    """Normalize a North American number to ten digits, dropping country code 1. Return null for other lengths."""
    return nullif(
        regexp_extract(regexp_replace(phone, r"\D", ""), r"\A1?(\d{10})\z", 1), lit("")
    )
