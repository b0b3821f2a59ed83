"""Registry operators: cache state, one record per point, insert-if-absent and resolution.

A registry record is a point (``lat``, ``lon``) with an optional station and
the time it was resolved. Identity is exact numeric equality of the point:
``-0.0`` equals ``0.0`` (points are normalised by adding ``0.0``) and there is
no tolerance. Every operator keys its shuffle on the point, which is spread
evenly however skewed stations are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import valid_point
from stationlake.schemas import STATION_FIELDS, STATION_META

CACHED, STATION_ONLY, TIME_ONLY, UNRESOLVED = "cached", "station_only", "time_only", "unresolved"
STATES = [CACHED, STATION_ONLY, TIME_ONLY, UNRESOLVED]


def is_cached():
    return F.col("station_meta").isNotNull() & F.col("added_to_registry").isNotNull()


def cache_state():
    has_station, has_time = F.col("station_meta").isNotNull(), F.col("added_to_registry").isNotNull()
    return (
        F.when(has_station & has_time, F.lit(CACHED))
        .when(has_station, F.lit(STATION_ONLY))
        .when(has_time, F.lit(TIME_ONLY))
        .otherwise(F.lit(UNRESOLVED))
    )


def longitude(df: DataFrame):
    """The record's longitude: ``lon``, else the legacy ``long``."""
    return F.coalesce("lon", "long") if "long" in df.columns else F.col("lon")


def records(registry: DataFrame, valid_only: bool = False) -> DataFrame:
    """Stored rows as records with a normalised point; rows without a longitude are dropped."""
    out = registry.select(
        (F.col("lat") + 0.0).alias("lat"), (longitude(registry) + 0.0).alias("lon"), "station_meta", "added_to_registry"
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return out.where(valid_point("lat", "lon")) if valid_only else out


def preference():
    """Record order within a point: cached first, then later resolution, then smaller geohash (nulls last)."""
    return [
        is_cached().desc(),
        F.col("added_to_registry").desc_nulls_last(),
        F.col("station_meta.geohash").asc_nulls_last(),
    ]


def dedupe(recs: DataFrame) -> DataFrame:
    """One record per point by :func:`preference`, with ``n_records`` the rows at the point."""
    w = Window.partitionBy("lat", "lon")
    return (
        recs.withColumn("_k", F.row_number().over(w.orderBy(*preference())))
        .withColumn("n_records", F.count(F.lit(1)).over(w))
        .where(F.col("_k") == 1)
        .drop("_k")
    )


def register(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Insert-if-absent: add every valid point of ``points`` that is not stored, as an uncached record.

    ``stored`` holds one record per point. Existing records always win; a point
    registered many times is added once. Adds ``is_new``.
    """
    fresh = (
        points.select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
        .where(valid_point("lat", "lon"))
        .distinct()
        .join(stored.select("lat", "lon"), ["lat", "lon"], "left_anti")
        .select("lat", "lon", F.lit(None).cast(STATION_META).alias("station_meta"), F.lit(None).cast("timestamp").alias("added_to_registry"))
    )
    return stored.select("lat", "lon", "station_meta", "added_to_registry").withColumn("is_new", F.lit(False)).unionByName(
        fresh.withColumn("is_new", F.lit(True))
    )


def flatten(df: DataFrame) -> DataFrame:
    """Replace ``station_meta`` by its five fields."""
    return df.select(*[c for c in df.columns if c != "station_meta"], *[F.col(f"station_meta.{c}").alias(c) for c in STATION_FIELDS])


def station_keys(registry: DataFrame) -> DataFrame:
    """Distinct non-null station keys of records that have a station, with ``n_records``; exact text."""
    with_key = registry.where(F.col("station_meta").isNotNull() & F.col("station_meta.geohash").isNotNull())
    return with_key.groupBy(F.col("station_meta.geohash").alias("geohash")).agg(F.count(F.lit(1)).alias("n_records"))
