"""Directory utilities for any Hadoop file system. This package never deletes a directory."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if it is only accessible through Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash a file or directory's path, size and modification time for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return hashlib.sha256(f"{path} {size} {mtime}".encode()).hexdigest()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory to ``new_path``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}.")


def replace_partitions(spark: SparkSession, table: str, draft: str) -> None:
    """Replace a table's partitions with the fully written, two-level ones staged in ``draft``.

    This is a dynamic partition overwrite. Spark's implementation deletes each old partition before
    moving the new one in, so a crash between those steps loses data. Here, old partitions are
    archived under ``_replaced``, and the next writer resumes an interrupted replacement.
    """
    rename(spark, draft, f"{table}/_incoming")
    finish_partition_replacement(spark, table)


def finish_partition_replacement(spark: SparkSession, table: str) -> None:
    """Move any partitions still pending from ``replace_partitions`` into the table."""
    incoming_dir = f"{table}/_incoming"
    archive_dir = f"{table}/_replaced/{uuid.uuid4().hex}"
    if not exists(spark, incoming_dir):
        return
    fs, pattern = _resolve_hadoop_path(spark, f"{incoming_dir}/*/*")
    for status in fs.globStatus(pattern):
        partition = "/".join(status.getPath().toString().split("/")[-2:])
        if exists(spark, f"{table}/{partition}"):
            rename(spark, f"{table}/{partition}", f"{archive_dir}/{partition}")
        rename(spark, f"{incoming_dir}/{partition}", f"{table}/{partition}")
    rename(spark, incoming_dir, f"{archive_dir}/_emptied")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    # Dotted access would trigger a classpath lookup for each segment of the class name.
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
