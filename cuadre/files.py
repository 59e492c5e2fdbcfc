"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# The hex id makes up most of a document's size, and Spark's default codec can't compress it.
DOCUMENT_CODEC = "zstd"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {what} does not exist: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively list file sizes in bytes, keyed by full path. Hidden files are included."""
    fs, hadoop_path = _resolve(spark, path)
    file_sizes, pending_dirs = {}, [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                file_sizes[status.getPath().toString()] = status.getLen()
    return file_sizes


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, unless it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        temp_path = f"{hadoop_path.getParent().toString()}/{unique_name('_draft')}"
        write_text(spark, temp_path, text)
        if not fs.rename(_resolve(spark, temp_path)[1], hadoop_path):
            raise OSError(f"Could not create {path}")


def read_or_init_number(spark: SparkSession, path: str, number: int) -> int:
    """Read the integer stored in a file, initializing it to ``number`` if the file is missing."""
    write_if_absent(spark, path, str(number))
    return int(read_text(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def unique_name(label: str) -> str:
    """Generate a unique name suitable for a folder or a database."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


@contextmanager
def own_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it when the block exits successfully.

    On error the folder is kept, because its contents may be needed for recovery or inspection.
    """
    path = f"{parent}/{unique_name(label)}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
