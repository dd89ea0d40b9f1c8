"""File utilities for any Hadoop-compatible file system that Spark can access."""

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or of all files under a folder, or 0 if the path doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder. It is deleted when the application exits, but its parent is not."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def keep_temporary_folder(spark: SparkSession, path: str) -> None:
    """Cancel delete-on-exit for a folder created by ``make_temporary_folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by ``make_temporary_folder``. Any other path is ignored."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Check whether two paths are equal, or one contains the other, after canonicalization."""
    first = _canonicalize_path(spark, first)
    second = _canonicalize_path(spark, second)
    return first.startswith(second) or second.startswith(first)


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    canonical_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.toString()
    )
    return canonical_path.rstrip("/") + "/"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path. PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
