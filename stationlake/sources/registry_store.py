"""Versioned registry storage and the reader for registry JSON exports.

A registry is never overwritten in place. Each write goes into a new version
folder ``v<sequence>``; Spark's committer writes ``_SUCCESS`` only once every
file is in place, and readers take the newest version that has it. A failed or
running write therefore leaves the previous version readable. One writer per
registry root is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import contract as C
from stationlake.functions.timeparse import iso_instant
from stationlake.schemas import REGISTRY_RECORD, STATION_FIELDS, TABLES

_VERSION = re.compile(r"^v(\d{10})$")

# JSON written by this library keeps null keys and six fractional digits in UTC.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(sequence, path, complete)`` of every version under ``root``, oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if status.isDirectory() and m:
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), status.getPath().toString(), done))
    return sorted(out)


def registry_records(df: DataFrame) -> DataFrame:
    """Registry rows in stored form: the longitude always as ``lon`` (legacy ``long`` folded in)."""
    lon = F.coalesce("lon", "long") if "long" in df.columns else F.col("lon")
    return df.select("lat", lon.alias("lon"), "station_meta", "added_to_registry")


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write a registry as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    existing = versions(spark, root)
    seq = (existing[-1][0] + 1) if existing else 1
    target = f"{root.rstrip('/')}/v{seq:010d}"
    writer = registry_records(df).write.mode("errorifexists")
    if fmt == "json":
        writer.options(**JSON_OPTIONS).json(target)
    else:
        writer.parquet(target)
    return target


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete registry version; an empty registry when there is none."""
    complete = [p for _, p, done in versions(spark, root) if done]
    if not complete:
        return spark.createDataFrame([], REGISTRY_RECORD)
    reader = spark.read.schema(REGISTRY_RECORD)
    if fmt == "json":
        return reader.options(**JSON_OPTIONS).json(complete[-1])
    return reader.parquet(complete[-1])


def registry_exports(spark: SparkSession, path: str) -> DataFrame:
    """The table of registry exports at ``path``; no rows when nothing is stored there."""
    fs, location = _fs(spark, path)
    if not fs.exists(location):
        return spark.createDataFrame([], TABLES["registry_files"])
    return spark.read.schema(TABLES["registry_files"]).parquet(path)


# ---------------------------------------------------------------------------
def _number(v):
    """A JSON number or decimal text as a double; null otherwise (booleans included)."""
    return F.when(C.float_ok(v), C.float_value(v))


def parse_registry_files(files: DataFrame) -> DataFrame:
    """Registry JSON exports as typed records, one row per item, with an ``error`` per item.

    A body that is not an object with an ``items`` array gives one row with
    ``pos`` null and error ``bad_file``. Items: ``lat`` and ``lon`` (else the
    legacy ``long``) as numbers or decimal text; an optional ``station_meta``
    whose geohash and area are strings and other fields strings or null; an
    optional ``added_to_registry`` in ISO text. Errors: ``missing_field``,
    ``bad_type``, ``out_of_range``; rows with an error carry no record fields.
    """
    v = C.parse_body(F.col("body"))
    items_v = F.when(C.is_object(v), C.field(v, "items"))
    items = C.as_array(items_v)
    df = files.withColumn("_items", items)
    bad = df.where(F.col("_items").isNull()).select(
        "file_id", F.lit(None).cast("int").alias("pos"), F.lit("bad_file").alias("error")
    )
    el = df.where(F.col("_items").isNotNull()).select("file_id", F.posexplode("_items").alias("pos", "_e"))
    e = F.col("_e")
    is_obj = C.is_object(e)
    lat_v, lon_v, long_v = C.field(e, "lat"), C.field(e, "lon"), C.field(e, "long")
    lon_pick = F.when(lon_v.isNotNull() & ~F.is_variant_null(lon_v), lon_v).otherwise(F.coalesce(long_v, lon_v))
    lat, lon = _number(lat_v), _number(lon_pick)
    meta = C.field(e, "station_meta")
    meta_present = meta.isNotNull() & ~F.is_variant_null(meta)
    meta_obj = C.is_object(meta)
    meta_errs = [C.field_error(meta, name, kind, nullable) for name, kind, nullable in C.STATION_CONTRACT]
    meta_ok = ~meta_present | (meta_obj & ~F.exists(F.array(*meta_errs), lambda x: x.isNotNull()))
    added = C.field(e, "added_to_registry")
    added_present = added.isNotNull() & ~F.is_variant_null(added)
    added_ts = iso_instant(F.variant_get(added, "$", "string"))
    added_ok = ~added_present | ((F.schema_of_variant(added) == "STRING") & added_ts.isNotNull())
    error = (
        F.when(~is_obj, F.lit("bad_type"))
        .when(lat_v.isNull() | (lon_v.isNull() & long_v.isNull()), F.lit("missing_field"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_type"))
        .when(~(lat.between(-90, 90) & lon.between(-180, 180)), F.lit("out_of_range"))
        .when(~meta_ok | ~added_ok, F.lit("bad_type"))
    )
    typed = el.withColumn("error", error)
    ok = F.col("error").isNull()
    cols = [
        F.when(ok, lat).alias("lat"),
        F.when(ok, lon).alias("lon"),
        *[F.when(ok & meta_present, C.field_value(meta, n, "string")).alias(n) for n in STATION_FIELDS],
        F.when(ok & added_present, added_ts).alias("added_to_registry"),
    ]
    good = typed.select("file_id", F.col("pos").cast("int").alias("pos"), *cols, "error")
    return good.unionByName(bad, allowMissingColumns=True)
