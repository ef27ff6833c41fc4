"""Distributed listing and reading of folders with many small files.

Spark's readers hold the entire file listing in one process and assign about 32 files to a task, however small they
are. Here the listing is a DataFrame, partitioned into thousands of files per task. The folder must be mounted on
every node; other paths fall back to Spark's readers, since only they have the cluster's connectors and credentials.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from assaymill.operators.joins import union_all
from assaymill.session import LISTED_FILES
from assaymill.sources.filesystem import escape_glob, get_fs_and_path
from assaymill.sources.workspace import checkpoint_with_metrics

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SMALL_FILE_BYTES = 1024 * 1024
_FILES_PER_TASK = 10_000
_BATCH_BYTES = 8 * 1024 * 1024
# Match Spark's readers on which files are skipped, which are decompressed and which path characters are escaped.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def detect_small_files_folder(spark: SparkSession, path: str) -> str | None:
    """Return the local path of a mounted folder with more than ``LISTED_FILES`` small files, otherwise None.

    Counting stops once the threshold is exceeded.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if (
        uri.getScheme() != "file"
        or escape_glob(path) != path
        or not os.path.isdir(folder := uri.getPath())
    ):
        return None
    return (
        folder
        if any(islice(_walk_small_files(folder), LISTED_FILES.of(spark), None))
        else None
    )


def read_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file's ``path`` and ``content``. Content is null for large or compressed files."""
    folders = spark.createDataFrame(pa.table({"name": [folder]}))
    parallelism = spark.sparkContext.defaultParallelism
    files_by_depth = []
    file_count = 0
    while True:
        listing = folders.mapInArrow(_list_folders, "name string, is_folder boolean")
        entries, metrics = checkpoint_with_metrics(
            listing, files="count_if(NOT is_folder)"
        )
        files_by_depth.append(entries.filter("NOT is_folder").select("name"))
        file_count += metrics["files"]
        if metrics["files"] == metrics["rows"]:
            break
        folders = entries.filter("is_folder").repartition(parallelism)
    paths = union_all(files_by_depth).repartition(
        max(parallelism, file_count // _FILES_PER_TASK), "name"
    )
    contents = paths.mapInArrow(_read_files, "path string, content binary")
    return contents.selectExpr("path", "string(content) AS content")


def to_reader_glob(path: str) -> str:
    """Convert a URI-encoded ``path`` to a glob that matches only that file in Spark's readers."""
    return escape_glob(unquote(path))


def _iter_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as entries:
        yield from (
            entry for entry in entries if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name)
        )


def _is_small(path: str) -> bool:
    return (
        not path.lower().endswith(_COMPRESSED_EXTENSIONS)
        and os.path.getsize(path) <= _MAX_SMALL_FILE_BYTES
    )


def _walk_small_files(folder: str) -> Iterator[str]:
    for entry in _iter_visible_entries(folder):
        if entry.is_dir():
            yield from _walk_small_files(entry.path)
        elif entry.is_file() and _is_small(entry.path):
            yield entry.path


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["name"].to_pylist())
    entries = (
        entry
        for folder in folders
        for entry in _iter_visible_entries(folder)
        if entry.is_file() or entry.is_dir()
    )
    while chunk := [
        {"name": entry.path, "is_folder": entry.is_dir()}
        for entry in islice(entries, _FILES_PER_TASK)
    ]:
        yield pa.RecordBatch.from_pylist(chunk)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, contents, buffered_bytes = [], [], 0
        for count, path in enumerate(batch["name"].to_pylist(), 1):
            paths.append(
                "file:" + _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
            )
            contents.append(_read_content(path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or count == len(batch):
                yield pa.record_batch(
                    {"path": paths, "content": pa.array(contents, pa.binary())}
                )
                paths, contents, buffered_bytes = [], [], 0


def _read_content(path: str) -> bytes | None:
    if not _is_small(path):
        return None
    with open(path, "rb", buffering=0) as stream:
        return stream.read()
