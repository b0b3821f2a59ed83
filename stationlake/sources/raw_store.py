"""Raw payload storage: bytes in, the same bytes out, on any store Spark can address.

The URI scheme picks the store through Hadoop's file-system layer: ``file://``
for local or shared disks, ``s3a://`` for S3, ``abfss://`` for Azure Blob
Storage (given the matching connector on the cluster). Payloads are kept in
Parquet with a ``binary`` column, so empty bodies and bytes that are not
valid JSON survive untouched, and keys stay text.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def write_raw(df: DataFrame, uri: str) -> None:
    """Append payload rows (``response_id``, ``geohash``, ``status``, ``body``) under ``uri``."""
    df.select(*RAW_SCHEMA.fieldNames()).write.mode("append").parquet(uri)


def read_raw(spark: SparkSession, uri: str) -> DataFrame:
    """Read payload rows back with their declared schema; nothing is inferred."""
    return spark.read.schema(RAW_SCHEMA).parquet(uri)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system, for plain files, and the path in it that a Hadoop-style URI names."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]://", "s3://", uri)))


def empty_files(uri: str, suffix: str) -> list[str]:
    """Names of the files in a folder that hold no bytes."""
    store, folder = open_store(uri)
    return [f.base_name for f in store.get_file_info(fs.FileSelector(folder)) if f.size == 0 and f.base_name.endswith(suffix)]


def stream_loose_files(spark: SparkSession, uri: str, glob: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """Loose payload files (one answer per file) as a stream of ``path``, ``modificationTime``, ``length`` and ``content``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(uri)
