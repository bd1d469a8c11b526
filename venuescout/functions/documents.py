"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, from_json, lit, size, when

from venuescout.functions.arrays import let

_BYTE_ORDER_MARK = "\ufeff"


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object matching `schema`.

    On its own, `from_json` returns partial results for a malformed object and ignores trailing content after
    a valid one. Wrapping the text in an envelope detects both cases.
    """
    body = btrim(text, lit(_BYTE_ORDER_MARK))
    envelope = from_json(
        concat(lit('{"documents":['), body, lit('],"is_whole":true}')),
        f"documents array<{schema}>, is_whole boolean, fault string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "fault",
        },
    )

    def extract_single_document(parsed: Column) -> Column:
        is_valid = (
            parsed.is_whole & parsed.fault.isNull() & (size(parsed.documents) == 1)
        )
        return when(is_valid, parsed.documents[0])

    return let(envelope, extract_single_document)
