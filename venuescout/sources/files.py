"""File listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_FOLDER_PREFIX = "venuescout"


def unique_name() -> str:
    """Generate a unique file or folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def is_unique_name(name: str) -> bool:
    return re.fullmatch(r"\d{8}T\d{12}-[0-9a-f]{12}", name) is not None


class FileEntry(NamedTuple):
    """Metadata for a file or folder in a listing."""

    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Files:
    """File system operations using the session's Hadoop configuration. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme and without a trailing slash."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def list(self, path: str) -> list[FileEntry]:
        """List a folder's entries sorted by name. A file lists only itself; a missing path returns an empty list."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
                status.isDirectory(),
            )
            for status in fs.listStatus(hadoop_path)
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the other matches from the JVM."""
        fs, hadoop_path = self._resolve(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def totals(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of `path`."""
        fs, hadoop_path = self._resolve(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def data_files(self, path: str) -> Iterator[FileEntry]:
        """Recursively yield the files at `path`, skipping marker and hidden files as Spark does."""
        for entry in self.list(path):
            if not entry.name.startswith(("_", ".")):
                yield from self.data_files(entry.path) if entry.is_folder else [entry]

    def row_groups(self, path: str) -> int:
        """Count the row groups in a Parquet file, which limit how many ways Spark can split it."""
        _, hadoop_path = self._resolve(path)
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
            self._configuration, hadoop_path
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def _new_folder(self, parent: str, prefix: str = _FOLDER_PREFIX) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{unique_name()}"
        self.make_folder(folder)
        return folder

    def folder_until_exit(self, parent: str) -> str:
        """Create a folder under `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        fs, hadoop_path = self._resolve(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(
        self, parent: str, prefix: str = _FOLDER_PREFIX
    ) -> Iterator[str]:
        """Create a folder under `parent` and delete it when the context exits."""
        folder = self._new_folder(parent, prefix)
        fs, hadoop_path = self._resolve(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open an optionally compressed UTF-8 file and read its lines lazily, preserving line endings."""
        fs, hadoop_path = self._resolve(path)
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)
        codec = codec_factory.getCodec(hadoop_path)
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        reader = self._java("java.util.Scanner")(stream, "UTF-8")
        try:
            yield iter(
                lambda: reader.findWithinHorizon(r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]+", 0),
                None,
            )
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        with self.lines(path) as lines:
            return "".join(lines)

    def create_text(self, path: str, text: str) -> None:
        """Create a new file by renaming a temporary file, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.{unique_name()}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, failing if the destination exists."""
        (fs, src_path), (_, dst_path) = self._resolve(path), self._resolve(new_path)
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise FileExistsError(new_path)

    def rename_over(self, path: str, new_path: str) -> None:
        """Rename a file, overwriting any existing destination file. Atomic on local file systems and HDFS."""
        (fs, src_path), (_, dst_path) = self._resolve(path), self._resolve(new_path)
        if fs.isDirectory(dst_path):
            raise IsADirectoryError(new_path)
        if fs.getScheme() == "file":
            # Hadoop's local overwrite is not atomic: it deletes the destination first and moves the checksum separately.
            if not fs.pathToFile(src_path).renameTo(fs.pathToFile(dst_path)):
                raise OSError(f"{path} could not be renamed to {new_path}")
            return
        options = self._java("org.apache.hadoop.fs.Options$Rename")
        overwrite = self._gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        context.rename(src_path, dst_path, overwrite)

    def copy(self, path: str, new_path: str) -> None:
        """Copy a file without overwriting the destination."""
        src_dst_args = (*self._resolve(path), *self._resolve(new_path))
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            *src_dst_args, False, False, self._configuration
        )
