"""JSON array, JSON Lines and CSV exports for downstream systems, written in parallel by the executors."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from venuescout.session import use_small_batches
from venuescout.sources.csv_files import CSV_OPTIONS
from venuescout.sources.files import Files
from venuescout.sources.json_files import read_json_array
from venuescout.sources.releases import list_released_files, replacing_folder

TARGET_FILE_BYTES = 32 << 20

_RENAME_THREADS = 32
_OBJECT_SEPARATOR = b",\n"


def camel_case_type(data_type: DataType) -> DataType:
    """Recursively convert the field names in `data_type` from snake_case to camelCase."""
    if isinstance(data_type, ArrayType):
        return ArrayType(camel_case_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields = []
    for field in data_type:
        first, *rest = field.name.split("_")
        fields.append(
            StructField(
                first + "".join(map(str.title, rest)), camel_case_type(field.dataType)
            )
        )
    return StructType(fields)


def with_field_names(rows: DataFrame, schema: DataType) -> DataFrame:
    """Rename all columns and nested fields by position to match `schema`."""
    return rows.select(struct("*").cast(schema).alias("row")).select("row.*")


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files with headers, preserving commas, quotes, spaces and line breaks in values."""
    with replacing_folder(rows.sparkSession, folder) as staging_dir:
        rows.write.csv(staging_dir, header=True, **CSV_OPTIONS)


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Overwrite a folder with UTF-8 JSON Lines files, keeping null fields."""
    with replacing_folder(rows.sparkSession, folder) as staging_dir:
        rows.write.json(staging_dir, ignoreNullFields=False)


def _concat_json_objects(objects: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(objects)], objects.cast(pa.binary()))
    return pc.binary_join(list_array, _OBJECT_SEPARATOR)[0].as_buffer()


def _line_to_record_batch(
    text: bytearray, suffix: bytes | pa.Buffer = b""
) -> pa.RecordBatch:
    """Wrap one output line in a record batch. Takes ownership of the `text` buffer without copying it."""
    text += suffix
    offsets = pa.py_buffer(np.array([0, len(text)], np.int32))
    return pa.record_batch(
        {"text": pa.StringArray.from_buffers(1, offsets, pa.py_buffer(text))}
    )


def _arrays_of_size(
    file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = bytearray(b"[")
    remaining_bytes = file_bytes
    for objects in (batch["text"] for batch in batches):
        while len(objects):
            if remaining_bytes <= 0:
                yield _line_to_record_batch(buffer, b"]")
                buffer = bytearray(b"[")
                remaining_bytes = file_bytes
            if remaining_bytes < file_bytes:
                buffer += _OBJECT_SEPARATOR
            end_offsets = np.cumsum(pc.binary_length(objects))
            num_objects = min(
                np.searchsorted(end_offsets, remaining_bytes) + 1, len(objects)
            )
            buffer += _concat_json_objects(objects[:num_objects])
            remaining_bytes = remaining_bytes - end_offsets[num_objects - 1]
            objects = objects[num_objects:]
    yield _line_to_record_batch(buffer, b"]")


def _encode_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _line_to_record_batch(bytearray(b"["))
    for index, batch in enumerate(filter(len, batches)):
        yield _line_to_record_batch(
            bytearray(b"," if index else b""), _concat_json_objects(batch["text"])
        )
    yield _line_to_record_batch(bytearray(b"]"))


def _to_json_objects(rows: DataFrame) -> DataFrame:
    return rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).cast("binary").alias("text")
    )


def _write_arrays(lines: DataFrame, folder: str, lines_per_file: int) -> list[str]:
    """Write JSON text to a new folder and return the file paths. Always writes at least one file."""
    fs = Files(lines.sparkSession)
    with use_small_batches(lines.sparkSession):
        lines.write.options(maxRecordsPerFile=lines_per_file, compression="none").text(
            folder
        )
    if not fs.totals(fs.last_match(f"{folder}/part-*"))[1]:
        # Spark runs no tasks for a DataFrame that it knows is empty.
        lines.sparkSession.sql("SELECT '[]'").write.mode("overwrite").text(
            folder, compression="none"
        )
    return [file.path for file in fs.data_files(folder)]


def write_json_arrays(
    rows: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Overwrite a folder with UTF-8 ``part-*.json`` files, each a single JSON array of objects, keeping null fields.

    Most readers load an entire array into memory, so each task rolls over to a new file after `file_bytes`. A task
    with no rows writes an empty array.
    """
    arrays = _to_json_objects(rows).mapInArrow(
        partial(_arrays_of_size, file_bytes), "text string"
    )
    with replacing_folder(rows.sparkSession, folder) as staging_dir, ThreadPoolExecutor(
        _RENAME_THREADS
    ) as pool:
        paths = _write_arrays(arrays, staging_dir, lines_per_file=1)
        list(
            pool.map(
                Files(rows.sparkSession).rename,
                paths,
                (f"{path.removesuffix('.txt')}.json" for path in paths),
            )
        )


def write_json_file(rows: DataFrame, path: str) -> None:
    """Write a single UTF-8 file containing one JSON array of objects, keeping null fields.

    Rows are serialized in parallel, but a file has only one writer, so a final task streams them out batch by batch.
    """
    fs = Files(rows.sparkSession)
    lines = (
        _to_json_objects(rows)
        .repartition(1)
        .mapInArrow(_encode_json_array, "text string")
    )
    with fs.temporary_folder(fs.qualified(path).rpartition("/")[0]) as staging_dir:
        [part_path] = _write_arrays(lines, f"{staging_dir}/parts", lines_per_file=0)
        fs.rename(part_path, path)


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON array file or export of any size as one row per object. Fails if a file is malformed."""
    files = list_released_files(spark, path)
    if not files:
        raise FileNotFoundError(f"{path} holds no files")
    if empty_paths := [file.path for file in files if not file.size]:
        raise ValueError(f"MALFORMED_RECORD: {empty_paths[0]} is empty")
    return read_json_array(
        spark, files, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
