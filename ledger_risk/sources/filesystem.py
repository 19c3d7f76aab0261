"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the URI scheme or host."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def iter_dirs_containing(
    spark: SparkSession, parent: str, file_name: str
) -> Iterator[str]:
    """Yield the names of directories in ``parent`` that contain ``file_name``, in descending order.

    ``parent`` is listed once, and each directory is checked lazily.
    """
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped_parent}/*")
    entries = fs.globStatus(pattern) or []
    for index in reversed(range(len(entries))):
        name = entries[index].getPath().getName()
        if exists(spark, f"{parent}/{name}/{file_name}"):
            yield name


def rename_dir(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Only use on paths generated and written by this run."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.delete(path, True)


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file. Fail without overwriting if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
