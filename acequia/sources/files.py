"""Utilities for small file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from acequia.runtime import compute_scalar


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that PyArrow can resolve on any executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(r"\As3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toString())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if the file or directory does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory tree by file path, size and modification time, without reading contents."""
    require_exists(spark, path)
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return f"{path} {compute_scalar(files_df, F.bit_xor(F.xxhash64('path', 'length', 'modificationTime')))}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, creating any missing parents. The destination must not exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(destination):
        raise FileExistsError(new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Cannot move {path} to {new_path}")
