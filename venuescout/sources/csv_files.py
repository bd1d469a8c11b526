"""Parallel CSV reader that supports multiline values. Columns are read as strings and resolved by header name.

Nearly every line is *plain*: a complete, regularly quoted record that is parsed in place. A first pass materializes
each block's remaining *loose* lines. A prefix scan determines which blocks start inside a quoted value, and the loose
lines are reassembled into records. If a record turns out to span a line classified as plain, its blocks are reprocessed
with all lines treated as loose (following Ge et al., 2019). The result is therefore independent of block boundaries.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import tee
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    format_string,
    get,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from venuescout.functions.arrays import let, evaluate_once
from venuescout.functions.reuse import applied, reused
from venuescout.operators.tables import named, repartition_by_keys, union_all
from venuescout.scratch import materialize
from venuescout.sources.files import FileEntry, Files
from venuescout.sources.records import (
    NO_BOUNDARY,
    is_whole,
    get_splittable_files,
    read_delimited_text,
    reassemble_records,
)

# RFC 4180 quoting. Spark's defaults would treat backslashes as escapes and trim spaces on write.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quote opens a value only at the start of a field. Anywhere else, as in 12" Pizza, it is a literal character.
# Atomic groups and possessive quantifiers let Java's regex engine match values of any length.
_NO_QUOTES = '(?>[^"]*)'
_QUOTED = f'(?:"{_NO_QUOTES}")++'
_FIELD_START = f'(?:{_QUOTED})?+(?!")'
_REGULARLY_QUOTED = f"\\A{_NO_QUOTES}(?:(?<![^,]){_QUOTED}(?![^,]){_NO_QUOTES})*+\\z"
_REGULAR_FIELD = f'\\G(?:"({_NO_QUOTES}(?:""{_NO_QUOTES})*+)"|((?>[^,]*))),'

# Sentinel that replaces the delimiters in a line with quotes. If such a line already contains it, the line is loose.
_FIELD_SEPARATOR = "\x00"

# Markers appended after each line ending in a block's loose lines. `_GAP` means that plain lines followed.
_ADJACENT, _GAP = "+", "|"

# Record boundary types.
_HEADER, _RECORD = -1, 1

_NUM_BUCKETS = 1 << 16
_HEADER_READ_THREADS = 32


class MissingHeaderError(ValueError):
    """Raised when a file is missing a required column."""


def require_columns(
    path: str, available: Sequence[str], required: Sequence[str]
) -> None:
    if missing := [column for column in required if column not in available]:
        raise MissingHeaderError(f"{path} lacks the columns {', '.join(missing)}")


def column_name(header: str) -> str:
    """A header in lower case with its words joined by '_': 'DBA/Trade Name' is dba_trade_name."""
    return "_".join(re.findall(r"[a-z0-9]+", header.lower()))


class _Header(NamedTuple):
    """A parsed CSV header. `line_end` is LF unless the header ends in a bare CR."""

    names: tuple[str, ...]
    first_line: str
    line_end: str


def _read_header(fs: Files, file: FileEntry) -> _Header:
    with fs.lines(file.path) as lines:
        parser_lines, raw_lines = tee(line.removeprefix("\ufeff") for line in lines)
        reader = csv.reader(parser_lines)
        try:
            names = tuple(map(column_name, next(reader, [])))
        except csv.Error as error:
            raise MissingHeaderError(
                f"{file.path} does not begin with a CSV header: {error}"
            ) from error
        header_lines = [next(raw_lines) for _ in range(reader.line_num)] or [""]
    return _Header(
        names,
        header_lines[0].rstrip("\r\n"),
        "\r" if header_lines[-1].endswith("\r") else "\n",
    )


def _strip_carriage_return(text: Column) -> Column:
    stripped = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return when(text.endswith("\r"), stripped).otherwise(text)


def _is_regularly_quoted() -> Column:
    return col("record").rlike(_REGULARLY_QUOTED) & ~col("record").contains(
        _FIELD_SEPARATOR
    )


@reused
def _is_complete_record(count: int) -> Column:
    """Check that quotes in `record` enclose entire fields or, if it has no quotes, that it has `count` or more fields."""
    has_enough_fields = octet_length(
        substring_index("record", ",", count - 1)
    ) < octet_length("record")
    return when(col("record").contains('"'), _is_regularly_quoted()).otherwise(
        has_enough_fields
    )


def _block_bucket() -> Column:
    return pmod(xxhash64("file", "block"), lit(_NUM_BUCKETS))


@reused
def _concat_loose_lines(line_end: str) -> Column:
    """Concatenate a block's loose `lines` with line endings and markers. A leading gap is encoded as a blank line."""

    def is_gap(prev_number: Column, index: Column | int) -> Column:
        return coalesce(get("lines", index).number, col("last") + 1) > prev_number + 1

    def mark_line(line: Column, index: Column) -> Column:
        return concat(
            line.text,
            lit(line_end),
            when(is_gap(line.number, index + 1), _GAP).otherwise(_ADJACENT),
        )

    return concat_ws(
        "",
        when(is_gap(col("first") - 1, 0), line_end + _GAP),
        transform("lines", mark_line),
    )


@reused
def _parts(line_end: str) -> Column:
    """Split a block's `text` into terminated records and a trailing remainder, given its initial `quoted` state."""
    field_regex = f"{_FIELD_START}(?>[^,{line_end}]*)"
    record_regex = f"\\G({field_regex}(?:,{field_regex})*+){line_end}."
    text = concat(when(col("quoted"), '"').otherwise(""), "text")
    return array_append(
        regexp_extract_all(text, lit(record_regex)),
        regexp_replace(text, record_regex, ""),
    )


def _split_blocks(
    blocks: DataFrame, line_end: str
) -> tuple[DataFrame, bool, list[int]]:
    """Materialize blocks with `parts`. Also return whether any ends in an open quote, and buckets with spanned gaps."""
    gap, observation = line_end + _GAP, Observation()
    needs_reparse = array_join("parts", "").contains(gap) | (col("block") == 0) & col(
        "text"
    ).startswith(gap)
    split_blocks = blocks.withColumn("parts", _parts(line_end)).observe(
        observation,
        bool_or(element_at("parts", -1) != "").alias("ends_quoted"),
        collect_set(when(needs_reparse, _block_bucket())).alias("in_doubt"),
    )
    return (
        materialize(split_blocks),
        bool(observation.get["ends_quoted"]),
        observation.get["in_doubt"],
    )


def _resolve_quote_states(blocks: DataFrame, line_end: str) -> DataFrame:
    """Resolve each block's actual initial `quoted` state. The prefix scan processes only two flags per block."""
    ends_quoted = element_at("parts", -1) != ""
    assumed_quoted = blocks.withColumns({"opens": ends_quoted, "quoted": lit(True)})
    opens_quote, stays_quoted, toggle_parity = map(col, ("opens", "stays", "swapped"))
    block_window = Window.partitionBy("file").orderBy("block")
    # A block either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    toggles = opens_quote & ~stays_quoted
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    base_state = last(
        when(opens_quote == stays_quoted, opens_quote != toggle_parity),
        ignorenulls=True,
    ).over(preceding)
    states = (
        assumed_quoted.withColumn("parts", _parts(line_end))
        .select("file", "block", opens_quote, ends_quoted.alias("stays"))
        .withColumn("swapped", count_if(toggles).over(block_window) % 2 == 1)
        .select(
            "file",
            "block",
            (base_state.eqNullSafe(True) != (toggle_parity != toggles)).alias("quoted"),
        )
    )
    return blocks.select("file", "block", "text").join(states, ["file", "block"])


def _assemble_loose_records(
    lines: DataFrame, is_plain: Column, line_end: str, has_multiple_blocks: bool
) -> tuple[DataFrame, list[int]]:
    """Assemble loose lines into (`file`, `record`) rows. Also return buckets whose plain lines may be misclassified."""
    numbered = lines.withColumns(
        {"number": monotonically_increasing_id(), "text": when(~is_plain, col("text"))}
    )
    loose = F.expr(
        "sort_array(collect_list(struct(number, text)) FILTER (WHERE text IS NOT NULL)) AS lines"
    )
    blocks = numbered.groupBy("file", "block").agg(
        loose, F.min("number").alias("first"), F.max("number").alias("last")
    )
    if has_multiple_blocks:
        blocks = repartition_by_keys(blocks, _block_bucket())
    blocks = blocks.select(
        "file",
        "block",
        evaluate_once(_concat_loose_lines(line_end)).alias("text"),
        lit(False).alias("quoted"),
    )
    blocks, crosses_blocks, reparse_buckets = _split_blocks(blocks, line_end)
    if crosses_blocks:
        blocks, _, reparse_buckets = _split_blocks(
            _resolve_quote_states(blocks, line_end), line_end
        )

    index = col("index")
    is_header = F.expr("block = 0 AND index = 0")
    parts = blocks.selectExpr(
        "file",
        "block",
        "quoted",
        "size(parts) AS count",
        "posexplode(parts) AS (index, text)",
    )
    start_boundary = (
        when(is_header, _HEADER)
        .when((index > 0) | ~col("quoted"), _RECORD)
        .otherwise(NO_BOUNDARY)
    )
    end_boundary = when(index < col("count") - 1, _RECORD).otherwise(NO_BOUNDARY)
    # Strip the synthetic opening quote from a part that continues from the previous block.
    part_text = substr("text", when(start_boundary == NO_BOUNDARY, 2).otherwise(1))
    part_columns = named(
        {"opens": start_boundary, "closes": end_boundary, "text": part_text}
    )
    records = parts.where("text != ''").select("file", "block", *part_columns)
    if crosses_blocks:
        records = (
            records.where(is_whole())
            .drop("block")
            .unionByName(reassemble_records(records))
        )
    record = _strip_carriage_return(
        replace("text", lit(line_end + _ADJACENT), lit(line_end))
    )
    data_records = records.where(col("opens") == _RECORD).select(
        "file", record.alias("record")
    )
    return data_records.where("record != ''"), reparse_buckets


@reused
def _parse_regular_record() -> Column:
    """Parse `record` into values, or null if its quoting is irregular. Avoids lambdas so that codegen still applies."""
    separated = regexp_replace(
        concat("record", lit(",")), _REGULAR_FIELD, f"{_FIELD_SEPARATOR}$1$2"
    )
    unquoted = substr(
        replace(separated, lit('""'), lit('"')).cast("binary"), lit(2)
    ).cast("string")
    without_quotes = when(~col("record").contains('"'), split("record", ","))
    return without_quotes.when(
        _is_regularly_quoted(), split(unquoted, _FIELD_SEPARATOR)
    )


@reused
def _parse_any_record() -> Column:
    """Parse any `record` into values, or null on an unterminated quote. Partially quoted fields are kept verbatim."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.rlike(f"\\A{_QUOTED}\\z"), unquoted
        ).otherwise(field)

    def parse_fields(fields: Column) -> Column:
        return when(
            octet_length(concat_ws(",", fields)) == octet_length("record"),
            transform(fields, unquote),
        )

    return let(
        regexp_extract_all(
            concat("record", lit(",")), lit(f"\\G({_FIELD_START}[^,]*+),")
        ),
        parse_fields,
    )


@reused
def _validate_field_count(count: int, is_loose: bool) -> Column:
    """Project `values` if it has `count` fields, else raise. On the plain path, incomplete lines are dropped instead."""
    error_template = (
        f"MALFORMED_RECORD: %s has a record without exactly {count} whole fields: %s"
    )
    error_expr = raise_error(
        format_string(error_template, "file", left("record", lit(200)))
    )
    valid_values = when(size("values") == count, array("values"))
    return explode(
        valid_values.when(is_loose | _is_complete_record(count), error_expr)
    ).alias("fields")


def _scan(
    spark: SparkSession,
    files: Sequence[FileEntry],
    header: _Header,
    columns: Sequence[str],
) -> DataFrame:
    lines = read_delimited_text(spark, files, header.line_end).withColumn(
        "record", applied(_strip_carriage_return, "text")
    )
    count = len(header.names)
    has_multiple_blocks = bool(get_splittable_files(spark, files))
    may_be_plain = ~col("record").isin("", header.first_line)
    while True:
        loose, reparse_buckets = _assemble_loose_records(
            lines,
            may_be_plain & _is_complete_record(count),
            header.line_end,
            has_multiple_blocks,
        )
        if not reparse_buckets:
            break
        may_be_plain &= ~_block_bucket().isin(reparse_buckets)
    plain = (
        lines.where(may_be_plain)
        .withColumn("values", _parse_regular_record())
        .select(_validate_field_count(count, False))
    )
    loose = loose.withColumn(
        "values", coalesce(_parse_regular_record(), _parse_any_record())
    ).select(_validate_field_count(count, True))
    fields = {name: f"fields[{header.names.index(name)}]" for name in columns}
    return plain.union(loose).selectExpr(
        *(f"IF({expr} = '', NULL, {expr}) AS `{name}`" for name, expr in fields.items())
    )


def read_csv(
    spark: SparkSession, files: Sequence[FileEntry], columns: Sequence[str]
) -> DataFrame:
    """Read the given CSV columns as strings in parallel, with the same behavior regardless of file size.

    Empty fields become null and blank lines are skipped. Line endings may be LF or CRLF, or CR throughout. Fields that
    are not fully enclosed in quotes are kept verbatim. The read fails on a record with the wrong number of fields or an
    unterminated quoted value.
    """
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READ_THREADS) as pool:
        for file, header in zip(
            files, pool.map(partial(_read_header, Files(spark)), files)
        ):
            require_columns(file.path, header.names, columns)
            files_by_header[header].append(file)
    return union_all(
        _scan(spark, file_group, header, columns)
        for header, file_group in files_by_header.items()
    )
