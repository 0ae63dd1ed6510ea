"""Utilities for small text files and directory listings on any Hadoop file system: local, HDFS or an object store.

These are for metadata only (models, thresholds, reports, commit markers). Row data is read and written by Spark.
"""

from __future__ import annotations

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path elements, keeping any URI scheme intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass checksum sidecar files so that a local threshold file is still readable after a manual edit.
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        fs = fs.getRawFileSystem()
    return fs, jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    names = (
        status.getPath().getName()
        for status in (fs.listStatus(jvm_path) if fs.exists(jvm_path) else [])
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist, creating parent directories as needed."""
    (fs, src_path), (_, dst_path) = hadoop_path(spark, path), hadoop_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{path} could not be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, overwriting any existing file and creating parent directories as needed."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file, or concatenate a directory's part files in name order."""
    fs, jvm_path = hadoop_path(spark, path)
    if fs.getFileStatus(jvm_path).isDirectory():
        return "".join(
            read_text(spark, join_path(path, name)) for name in list_names(spark, path)
        )
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()
