"""Reading a photo file store (any Hadoop-compatible folder) as a table.

``list_store`` gives the listing (path below the root, size, modification
time) without reading file bytes: Spark's ``binaryFile`` source prunes the
``content`` column when it is not selected. ``read_store`` adds the bytes and
has the same columns as the ``stage_files`` table, so every photo job can run
on a live store as well as on a stored listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, root: str, pattern: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(root)


def relative_path(path_col, root: str):
    """The part of a listed path below ``root`` (scheme and leading folders removed)."""
    tail = root.rstrip("/").split("://", 1)[-1].lstrip("/")
    stripped = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    return F.substring(stripped, len(tail) + 2, 1 << 30) if tail else stripped


def list_store(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``relative_path, size_bytes, last_modified`` of every file below ``root``."""
    files = _files(spark, root, pattern)
    return files.select(relative_path(F.col("path"), root).alias("relative_path"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"))


def read_store(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``relative_path, content, last_modified`` of every file below ``root`` (the stage_files layout)."""
    files = _files(spark, root, pattern)
    return files.select(relative_path(F.col("path"), root).alias("relative_path"), "content",
                        F.col("modificationTime").alias("last_modified"))
