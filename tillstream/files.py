"""Small-file I/O through Spark's Hadoop FileSystem API. Existing files are never overwritten."""

from __future__ import annotations

import json
import os
import time
import uuid
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(
    spark: SparkSession, folder: str, min_age: timedelta | None = None
) -> list[str]:
    """List the sorted names directly under `folder`, optionally only those unmodified for at least `min_age`."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    if min_age is not None:
        cutoff_ms = 1000 * (time.time() - min_age.total_seconds())
        entries = (
            entry for entry in entries if entry.getModificationTime() <= cutoff_ms
        )
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file; raise `FileExistsError` if it already exists.

    With concurrent writers, exactly one succeeds on HDFS and POSIX file systems. This is not guaranteed on
    object stores without atomic rename.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, hadoop_path)
                )
            )
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def version_name(number: int) -> str:
    """Return a version's file name, zero-padded so that names sort in version order."""
    return f"{number:010d}.json"


def create_version(
    spark: SparkSession, folder: str, number: int, content: dict[str, Any]
) -> None:
    """Write a JSON version file; raise `FileExistsError` if another writer already created that version."""
    create_text(spark, f"{folder}/{version_name(number)}", json.dumps(content))


def read_version(spark: SparkSession, folder: str, number: int) -> dict[str, Any]:
    """Read and parse a JSON version file."""
    return json.loads(read_text(spark, f"{folder}/{version_name(number)}"))


def latest_version(spark: SparkSession, folder: str) -> tuple[int, dict[str, Any]]:
    """Return the latest version's number and content, or `(0, {})` if none exists. Earlier versions may be missing."""
    fs, pattern = get_fs_and_path(spark, f"{folder}/*.json")
    sorted_entries = fs.globStatus(pattern)
    if not sorted_entries:
        return 0, {}
    name = sorted_entries[-1].getPath().getName()
    return int(name.removesuffix(".json")), json.loads(
        read_text(spark, f"{folder}/{name}")
    )


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
