"""List folders and create marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from typing import Any

from pyspark.sql import SparkSession


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return a folder's entry names, or a single file's name; empty if the path does not exist."""
    fs, path = _open(spark, folder)
    if not fs.exists(path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(path)}


def leave_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file. Fails if it already exists, e.g. from a concurrent writer."""
    fs, path = _open(spark, f"{folder}/{name}")
    fs.create(path, False).close()


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve and return an output path that reruns may overwrite.

    A sibling marker file records the reservation. Existing data without a marker, such as an input
    table, is not job output and is never overwritten.
    """
    folder = posixpath.dirname(path) or "."
    name = posixpath.basename(path)
    existing_names = list_folder(spark, folder)
    marker = f"_{name}.output"
    if marker not in existing_names:
        if name in existing_names:
            raise FileExistsError(
                f"{path} was not written by a job, so it is not replaced"
            )
        leave_marker(spark, folder, marker)
    return path


def _open(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
