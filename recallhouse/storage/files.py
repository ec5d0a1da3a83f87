"""Utilities for listing and opening files of any name or size from within tasks.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and load a
whole file into one row. This module uses PyArrow file systems instead (local mounts, HDFS, S3,
Google Cloud Storage and Azure), with credentials from the executors' environment.
"""

import io
import os
import posixpath
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from recallhouse.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

_FILES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)
_FILES_DDL = "path string, name string, size bigint, modified timestamp"

_BUFFER_BYTES = 2**20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and a path within it."""
    remote_match = re.fullmatch(r"(?!file:)(\w+://[^/]*)(.*)", location, re.DOTALL)
    if not remote_match:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    filesystem, root = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", remote_match[1])
    )
    return filesystem, root.rstrip("/") + remote_match[2]


def open_file(location: str) -> BinaryIO:
    """Open a file as a buffered, seekable binary stream."""
    filesystem, path = resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Recursively list ``path, name, size, modified`` of files whose base name matches ``pattern``.

    ``name`` is relative to ``location``. Subdirectories are listed on executors. If ``location``
    is a single file, only that file is listed. A location that does not exist raises an error.
    """
    location = location.rstrip("/")
    filesystem, root = resolve_filesystem(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        location = root

    def to_metadata_table(entries: list[fs.FileInfo]) -> pa.Table:
        rows = [
            {
                "path": location + entry.path[len(root) :],
                "name": entry.path[len(root) + 1 :] or posixpath.basename(root),
                "size": entry.size,
                "modified": entry.mtime,
            }
            for entry in entries
            if entry.is_file and fnmatchcase(entry.base_name, pattern)
        ]
        return pa.Table.from_pylist(rows, _FILES_SCHEMA)

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        executor_fs, _ = resolve_filesystem(location)
        for batch in batches:
            for subdir in batch["folder"].to_pylist():
                entries = executor_fs.get_file_info(
                    fs.FileSelector(subdir, recursive=True)
                )
                yield from to_metadata_table(entries).to_batches()

    root_info = filesystem.get_file_info(root)
    root_entries = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(root))
    )
    files_df = spark.createDataFrame(to_metadata_table(root_entries), _FILES_DDL)
    subdirs = [
        entry.path for entry in root_entries if entry.type == fs.FileType.Directory
    ]
    if not subdirs:
        return files_df
    nested_df = spark.createDataFrame(pa.table({"folder": subdirs})).mapInArrow(
        list_recursively, _FILES_DDL
    )
    return files_df.union(nested_df)
