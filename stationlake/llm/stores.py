"""Plain files in the shared store, read and written from tasks by byte range."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from stationlake.session import run_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The full URI of a new folder under the shared folder, which exists afterwards."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_dir(spark, purpose))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a Hadoop-style URI names."""
    uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]://", "s3://", uri))
    return fs.FileSystem.from_uri(uri)


def merged_ranges(ranges: list[tuple[int, int]], gap: int = 64 << 10, most: int = 16 << 20) -> Iterator[tuple[int, int, int]]:
    """Few reads for many sorted ``(offset, length)``: ``(offset, length, how many ranges)``.

    Ranges at most ``gap`` bytes apart share a read of at most ``most`` bytes;
    a longer range is read alone.
    """
    start = end = count = 0
    for offset, length in ranges:
        if count and (offset - end > gap or offset + length - start > most):
            yield start, end - start, count
            count = 0
        if not count:
            start = end = offset
        end, count = max(end, offset + length), count + 1
    if count:
        yield start, end - start, count
