"""Registry jobs: cache states, deduplication, registration, resolution, audits and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import distance_km, valid_point
from stationlake.operators import nearest as nn
from stationlake.operators import payloads as P
from stationlake.operators import registry as R
from stationlake.operators.readings import HOUR_US
from stationlake.plans.common import tables, ts_lit, valid_locations
from stationlake.schemas import STATION_FIELDS, STATION_META
from stationlake.session import prepare, run_dir, settle
from stationlake.sources.tables import table_path
from stationlake.sources import registry_store as store

# DuckDB restatements shared by the reference SQL below.
SQL_RECORDS = """recs AS (
  SELECT lat + 0.0 AS lat, coalesce(lon, long) + 0.0 AS lon, station_meta, added_to_registry,
         station_meta IS NOT NULL AND added_to_registry IS NOT NULL AS cached
  FROM registry WHERE coalesce(lon, long) IS NOT NULL AND lat IS NOT NULL
)"""
SQL_DEDUPED = """deduped AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY cached DESC, added_to_registry DESC NULLS LAST,
                                 station_meta.geohash ASC NULLS LAST) AS k,
           count(*) OVER (PARTITION BY lat, lon) AS n_records
    FROM recs) WHERE k = 1
)"""


def with_cache_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry row labelled with its cache state."""
    (registry,) = tables(spark, base_dir, "registry")
    return registry.select(
        "lat", R.longitude(registry).alias("lon"), F.col("station_meta.geohash").alias("geohash"), "added_to_registry",
        R.is_cached().alias("cached"), R.cache_state().alias("state"),
    )


WITH_CACHE_STATE_SQL = """
SELECT lat, coalesce(lon, long) AS lon, station_meta.geohash AS geohash, added_to_registry,
       station_meta IS NOT NULL AND added_to_registry IS NOT NULL AS cached,
       CASE WHEN station_meta IS NOT NULL AND added_to_registry IS NOT NULL THEN 'cached'
            WHEN station_meta IS NOT NULL THEN 'station_only'
            WHEN added_to_registry IS NOT NULL THEN 'time_only' ELSE 'unresolved' END AS state
FROM registry"""


def dedupe_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One registry record per exact point, by a fixed preference."""
    (registry,) = tables(spark, base_dir, "registry")
    d = R.dedupe(R.records(registry))
    return d.select(
        "lat", "lon", F.col("station_meta.geohash").alias("geohash"), F.col("station_meta.area").alias("area"),
        "added_to_registry", R.is_cached().alias("cached"), "n_records",
    )


DEDUPE_LOCATIONS_SQL = f"""
WITH {SQL_RECORDS}, {SQL_DEDUPED}
SELECT lat, lon, station_meta.geohash AS geohash, station_meta.area AS area, added_to_registry, cached, n_records FROM deduped"""


def resolution_latency(locations: DataFrame, registry: DataFrame) -> DataFrame:
    """Hours from each valid point's first registration to its resolution; null while its record isn't cached."""
    point = [(F.col(c) + 0.0).alias(c) for c in ("lat", "lon")]
    asked = valid_locations(locations).select(*point, "requested_at").groupBy("lat", "lon").agg(F.min("requested_at").alias("registered_at"))
    resolved = R.dedupe(R.records(registry)).where(R.is_cached()).select("lat", "lon", F.col("added_to_registry").alias("resolved_at"))
    waited = (F.unix_micros("resolved_at") - F.unix_micros("registered_at")) / HOUR_US
    return asked.join(resolved, ["lat", "lon"], "left").select("lat", "lon", "registered_at", "resolved_at", waited.alias("latency_hours"))


def registry_resolution_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each registered point waited for its station, points still waiting included."""
    return resolution_latency(*tables(spark, base_dir, "locations", "registry"))


REGISTRY_RESOLUTION_LATENCY_SQL = f"""
WITH {SQL_RECORDS}, {SQL_DEDUPED},
p AS (SELECT lat + 0.0 AS lat, lon + 0.0 AS lon, min(requested_at) AS registered_at FROM locations
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY 1, 2)
SELECT p.lat, p.lon, registered_at, added_to_registry AS resolved_at,
       (epoch_us(added_to_registry) - epoch_us(registered_at)) / 3600000000.0 AS latency_hours
FROM p LEFT JOIN (SELECT * FROM deduped WHERE cached) d ON d.lat = p.lat AND d.lon = p.lon"""


def station_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct station keys the registry points at: the set an ingest polls."""
    (registry,) = tables(spark, base_dir, "registry")
    return R.station_keys(registry)


STATION_KEYS_SQL = """
SELECT station_meta.geohash AS geohash, count(*) AS n_records FROM registry
WHERE station_meta IS NOT NULL AND station_meta.geohash IS NOT NULL GROUP BY 1"""


def registry_cache_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows and distinct points per cache state; all four states always listed."""
    (registry,) = tables(spark, base_dir, "registry")
    lon = R.longitude(registry)
    point = F.when(lon.isNotNull(), F.struct((F.col("lat") + 0.0).alias("a"), (lon + 0.0).alias("b")))
    counts = registry.groupBy(R.cache_state().alias("state")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(point).alias("n_points")
    )
    states = spark.createDataFrame([(s,) for s in R.STATES], "state string")
    return states.join(counts, "state", "left").select(
        "state", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_points", F.lit(0)).alias("n_points")
    )


REGISTRY_CACHE_AUDIT_SQL = """
WITH r AS (
  SELECT CASE WHEN station_meta IS NOT NULL AND added_to_registry IS NOT NULL THEN 'cached'
              WHEN station_meta IS NOT NULL THEN 'station_only'
              WHEN added_to_registry IS NOT NULL THEN 'time_only' ELSE 'unresolved' END AS state,
         lat + 0.0 AS a, coalesce(lon, long) + 0.0 AS b FROM registry
), s AS (SELECT unnest(['cached', 'station_only', 'time_only', 'unresolved']) AS state)
SELECT s.state, count(r.state) AS n_rows, count(DISTINCT CASE WHEN r.b IS NOT NULL THEN (r.a, r.b) END) AS n_points
FROM s LEFT JOIN r ON r.state = s.state GROUP BY s.state"""


def request_savings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls needed with and without the registry: distinct station keys against two calls per point."""
    (registry,) = tables(spark, base_dir, "registry")
    recs = R.records(registry, valid_only=True)
    n_points = recs.select(F.count_distinct("lat", "lon").alias("n_points"))
    keys = registry.where(F.col("station_meta").isNotNull()).select(F.count_distinct("station_meta.geohash").alias("n_station_keys"))
    out = n_points.crossJoin(keys)
    return out.select(
        "n_points", "n_station_keys", (F.col("n_points") * 2).alias("calls_without_registry"),
        F.col("n_station_keys").alias("calls_with_registry"),
        F.when(F.col("n_points") > 0, 1 - F.col("n_station_keys") / (F.col("n_points") * 2.0)).alias("saved_fraction"),
    )


REQUEST_SAVINGS_REPORT_SQL = """
WITH p AS (SELECT count(DISTINCT (lat + 0.0, coalesce(lon, long) + 0.0)) AS n_points FROM registry
           WHERE lat IS NOT NULL AND coalesce(lon, long) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(coalesce(lon, long))
             AND lat BETWEEN -90 AND 90 AND coalesce(lon, long) BETWEEN -180 AND 180),
k AS (SELECT count(DISTINCT station_meta.geohash) AS n_station_keys FROM registry WHERE station_meta IS NOT NULL)
SELECT n_points, n_station_keys, n_points * 2 AS calls_without_registry, n_station_keys AS calls_with_registry,
       CASE WHEN n_points > 0 THEN 1 - n_station_keys / (n_points * 2.0) END AS saved_fraction
FROM p, k"""


# ---------------------------------------------------------------------------
def register_locations(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert-if-absent of valid location points into the deduplicated registry, stored as its next version and read back."""
    registry, locations = tables(spark, base_dir, "registry", "locations")
    stored = R.dedupe(R.records(registry, valid_only=True))
    root = root or run_dir(spark, "registry")
    store.write_version(R.register(stored, locations), root)
    known = stored.select("lat", "lon", F.lit(False).alias("is_new"))
    return store.read_latest(spark, root).join(known, ["lat", "lon"], "left").select(
        "lat", "lon", F.col("station_meta.geohash").alias("geohash"), "added_to_registry", F.coalesce("is_new", F.lit(True)).alias("is_new")
    )


REGISTER_LOCATIONS_SQL = f"""
WITH {SQL_RECORDS}, valid AS (SELECT * FROM recs WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
{SQL_DEDUPED.replace('FROM recs', 'FROM valid')},
newp AS (SELECT DISTINCT lat + 0.0 AS lat, lon + 0.0 AS lon FROM locations
         WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT lat, lon, station_meta.geohash AS geohash, added_to_registry, false AS is_new FROM deduped
UNION ALL
SELECT n.lat, n.lon, NULL, NULL, true FROM newp n ANTI JOIN deduped d ON d.lat = n.lat AND d.lon = n.lon"""


def resolve_registry(spark: SparkSession, base_dir: str, as_of: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Every uncached record gets its nearest station and ``as_of``; cached records pass untouched."""
    registry, stations = tables(spark, base_dir, "registry", "stations")
    recs = R.dedupe(R.records(registry, valid_only=True)).drop("n_records")
    out = R.resolve(recs, stations, ts_lit(as_of))
    state = F.when(F.col("resolved_now"), "resolved").otherwise("cached")
    return R.flatten(out).select("lat", "lon", *STATION_FIELDS, "added_to_registry", state.alias("state"))


def _sql_resolve() -> str:
    from stationlake.plans.spatial import sql_centi

    return f"""
WITH {SQL_RECORDS}, valid AS (SELECT * FROM recs WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
{SQL_DEDUPED.replace('FROM recs', 'FROM valid')},
near AS (
  SELECT d.lat, d.lon, s.geohash, s.area, s.region, s.country, s.olson_time_zone,
         row_number() OVER (PARTITION BY d.lat, d.lon ORDER BY {sql_centi('d.', 's.')}, s.station_id) AS r
  FROM deduped d CROSS JOIN stations s WHERE NOT d.cached
)
SELECT lat, lon, station_meta.geohash AS geohash, station_meta.area AS area, station_meta.region AS region,
       station_meta.country AS country, station_meta.olson_time_zone AS olson_time_zone, added_to_registry, 'cached' AS state
FROM deduped WHERE cached
UNION ALL
SELECT lat, lon, geohash, area, region, country, olson_time_zone, TIMESTAMPTZ '2026-04-01 00:00:00+00', 'resolved' FROM near WHERE r = 1"""


RESOLVE_REGISTRY_SQL = _sql_resolve()


def stale_registry_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored stations that are no longer the nearest catalogue station, or no longer in the catalogue."""
    registry, stations = tables(spark, base_dir, "registry", "stations")
    recs = R.dedupe(R.records(registry, valid_only=True)).where(F.col("station_meta").isNotNull())
    best = nn.with_station_fields(nn.nearest_station(recs.select("lat", "lon"), stations, ["lat", "lon"]), stations, ["geohash"])
    by_key = stations.groupBy("geohash").agg(F.min(F.struct("station_id", "lat", "lon")).alias("s"))
    joined = recs.select("lat", "lon", F.col("station_meta.geohash").alias("stored_geohash")).join(
        best.select("lat", "lon", F.col("geohash").alias("nearest_geohash"), F.col("station_id").alias("nearest_station_id"), "distance_km"),
        ["lat", "lon"],
    ).join(by_key, F.col("stored_geohash") == F.col("geohash"), "left")
    return joined.where(~F.col("stored_geohash").eqNullSafe(F.col("nearest_geohash"))).select(
        "lat", "lon", "stored_geohash", "nearest_geohash", "nearest_station_id", "distance_km",
        distance_km("lat", "lon", "s.lat", "s.lon").alias("stored_distance_km"), F.col("s").isNotNull().alias("in_catalogue"),
    )


def _sql_stale() -> str:
    from stationlake.plans.spatial import sql_centi

    return f"""
WITH {SQL_RECORDS}, valid AS (SELECT * FROM recs WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
{SQL_DEDUPED.replace('FROM recs', 'FROM valid')},
d AS (SELECT * FROM deduped WHERE station_meta IS NOT NULL),
near AS (
  SELECT d.lat, d.lon, s.geohash, s.station_id, {sql_centi('d.', 's.')} / 100 AS distance_km,
         row_number() OVER (PARTITION BY d.lat, d.lon ORDER BY {sql_centi('d.', 's.')}, s.station_id) AS r
  FROM d CROSS JOIN stations s
),
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY station_id) AS rn FROM stations) WHERE rn = 1)
SELECT d.lat, d.lon, d.station_meta.geohash AS stored_geohash, n.geohash AS nearest_geohash, n.station_id AS nearest_station_id,
       n.distance_km, {sql_centi('d.', 's1.')} / 100 AS stored_distance_km, s1.station_id IS NOT NULL AS in_catalogue
FROM d JOIN near n ON n.lat = d.lat AND n.lon = d.lon AND n.r = 1
LEFT JOIN s1 ON s1.geohash = d.station_meta.geohash
WHERE d.station_meta.geohash IS DISTINCT FROM n.geohash"""


STALE_REGISTRY_STATIONS_SQL = _sql_stale()


# ---------------------------------------------------------------------------
def observations_for_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored reading of the station keys the registry points at."""
    registry, readings = tables(spark, base_dir, "registry", "readings")
    keys = R.station_keys(registry).select("geohash")
    return readings.join(keys, "geohash", "left_semi").select(*readings.columns)


OBSERVATIONS_FOR_KEYS_SQL = """
SELECT * FROM readings WHERE geohash IN (
  SELECT station_meta.geohash FROM registry WHERE station_meta IS NOT NULL AND station_meta.geohash IS NOT NULL)"""


def unknown_station_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry station keys with no stored reading at all, and whether the catalogue knows them."""
    registry, readings, stations = tables(spark, base_dir, "registry", "readings", "stations")
    keys = R.station_keys(registry)
    missing = keys.join(readings.select("geohash"), "geohash", "left_anti")
    known = stations.select("geohash").distinct().withColumn("in_catalogue", F.lit(True))
    return missing.join(known, "geohash", "left").select(
        "geohash", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"), "n_records"
    )


UNKNOWN_STATION_KEYS_SQL = """
WITH k AS (SELECT station_meta.geohash AS geohash, count(*) AS n_records FROM registry
           WHERE station_meta IS NOT NULL AND station_meta.geohash IS NOT NULL GROUP BY 1)
SELECT geohash, geohash IN (SELECT geohash FROM stations) AS in_catalogue, n_records
FROM k WHERE geohash NOT IN (SELECT geohash FROM readings)"""


# ---------------------------------------------------------------------------
def read_registry_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry JSON exports as typed records with a verdict per item; a missing location is an empty registry."""
    prepare(spark)
    files = store.registry_exports(spark, table_path(base_dir, "registry_files"))
    return store.parse_registry_files(files).select(
        "file_id", "pos", "lat", "lon", *STATION_FIELDS, "added_to_registry", "error"
    )


def registry_station_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each point was first mapped, and every later change of its station across versions."""
    (files,) = tables(spark, base_dir, "registry_files")
    items = store.parse_registry_files(files).where(F.col("error").isNull() & F.col("pos").isNotNull())
    items = items.join(files.select("file_id", "written_at"), "file_id").withColumn("lat", F.col("lat") + 0.0).withColumn("lon", F.col("lon") + 0.0)
    w = Window.partitionBy("lat", "lon").orderBy("written_at", "file_id", "pos")
    prev = items.withColumn("_n", F.row_number().over(w)).withColumn("prev_geohash", F.lag("geohash").over(w))
    first = F.col("_n") == 1
    changed = ~first & ~F.col("geohash").eqNullSafe(F.col("prev_geohash"))
    return prev.where(first | changed).select(
        "lat", "lon", "file_id", "pos", "written_at",
        F.when(first, F.lit(None).cast("string")).otherwise(F.col("prev_geohash")).alias("prev_geohash"),
        "geohash", F.when(first, "first").otherwise("changed").alias("kind"),
    )


def merge_exports(files: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Merge all registry exports into one record per point and store it as the next version under ``root``.

    A point's record is one whole item: a cached one first, then the later resolution, the smaller
    geohash, the later file. Files and items that can't be read are added to ``rejected`` under ``root`` with
    their error; with ``strict`` they end the run before anything is stored.
    """
    source = F.struct("file_id", "written_at").alias("file_id")
    parsed = settle(store.parse_registry_files(files.select(source, "body")).select("file_id.*", "pos", "lat", "lon", *STATION_FIELDS, "added_to_registry", "error"), "registry")
    rejected = parsed.where("error IS NOT NULL").select("file_id", "written_at", "pos", "error")
    if strict and (first := rejected.first()):
        raise ValueError(f"registry export {first.file_id}, item {first.pos}: {first.error}")

    cached = F.col("geohash").isNotNull() & F.col("added_to_registry").isNotNull()
    later = lambda time: F.coalesce(-F.unix_micros(time), F.lit((1 << 63) - 1)).alias(f"by_{time}")
    order = [(~cached).alias("uncached"), later("added_to_registry"), F.col("geohash").isNull().alias("no_key"), "geohash", later("written_at"), (-F.col("file_id")).alias("by_file"), "pos"]
    record = F.struct(*order, "file_id", *[c for c in STATION_FIELDS if c != "geohash"], "added_to_registry")
    points = parsed.where("error IS NULL").groupBy((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
    merged = points.agg(F.min(record).alias("r"), F.count(F.lit(1)).alias("n_items"))
    merged = settle(merged.select("lat", "lon", *[f"r.{c}" for c in STATION_FIELDS], "r.added_to_registry", (~F.col("r.uncached")).alias("cached"), "r.file_id", "n_items"), "registry")

    rejected.write.mode("append").parquet(f"{root.rstrip('/')}/rejected")
    meta = F.when(F.col("geohash").isNotNull(), F.struct(*STATION_FIELDS)).cast(STATION_META)
    store.write_version(merged.select("lat", "lon", meta.alias("station_meta"), "added_to_registry"), root)
    return merged


def merge_registry_files(spark: SparkSession, base_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Rebuild the stored registry from all its JSON exports."""
    prepare(spark)
    return merge_exports(store.registry_exports(spark, table_path(base_dir, "registry_files")), root or run_dir(spark, "registry"), strict)


def write_registry_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the registry as a new version, then read back the newest complete version."""
    (registry,) = tables(spark, base_dir, "registry")
    root = root or run_dir(spark, "registry")
    store.write_version(registry, root)
    back = store.read_latest(spark, root)
    return back.select(
        "lat", "lon", F.col("station_meta").isNotNull().alias("has_station"),
        *[F.col(f"station_meta.{c}").alias(c) for c in STATION_FIELDS], "added_to_registry",
    )


WRITE_REGISTRY_SNAPSHOT_SQL = """
SELECT lat, coalesce(lon, long) AS lon, station_meta IS NOT NULL AS has_station, station_meta.geohash AS geohash,
       station_meta.area AS area, station_meta.region AS region, station_meta.country AS country,
       station_meta.olson_time_zone AS olson_time_zone, added_to_registry
FROM registry"""


def register_and_resolve_locations(spark: SparkSession, base_dir: str, as_of: str = "2026-04-01T00:00:00Z", root: str | None = None) -> DataFrame:
    """A registry update run: load, register new locations, resolve uncached records, store a new version.

    The stored registry is first written as a version (standing in for the
    registry a deployment already holds), then loaded back the way a run loads
    it. The updated registry is written as the next version, and the result is
    read back from it.
    """
    registry, locations, stations = tables(spark, base_dir, "registry", "locations", "stations")
    root = root or run_dir(spark, "registry")
    store.write_version(registry, root)
    loaded = store.read_latest(spark, root)
    stored = R.dedupe(R.records(loaded, valid_only=True)).drop("n_records")
    registered = R.register(stored, locations).drop("is_new")
    updated = R.resolve(registered, stations, ts_lit(as_of))
    store.write_version(updated.drop("resolved_now"), root)
    newest = store.read_latest(spark, root)
    flags = updated.select("lat", "lon", "resolved_now")
    return R.flatten(newest).join(flags, ["lat", "lon"]).select("lat", "lon", *STATION_FIELDS, "added_to_registry", "resolved_now")


def resolve_registry_remote(spark: SparkSession, base_dir: str, as_of: str = "2026-04-01T00:00:00Z", root: str | None = None) -> DataFrame:
    """Resolve uncached records from stored nearest-station answers instead of a local catalogue.

    For each point the latest valid status-200 answer wins (latest fetch, then
    larger request id). Records without one keep their stored values and are
    reported as ``unresolved``. The result is stored as a new registry version.
    """
    registry, nearest = tables(spark, base_dir, "registry", "nearest_responses")
    recs = R.dedupe(R.records(registry, valid_only=True)).drop("n_records")
    answers = P.judge_stations(nearest.where(F.col("status") == 200)).where(F.col("error").isNull())
    meta = F.struct(*[F.col(c) for c in STATION_FIELDS]).cast(STATION_META)
    latest = answers.groupBy((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).agg(
        F.max(F.struct("fetched_at", "request_id", meta.alias("m"))).alias("_a")
    )
    joined = recs.join(latest, ["lat", "lon"], "left")
    cached = R.is_cached()
    found = F.col("_a").isNotNull()
    out = joined.select(
        "lat", "lon",
        F.when(~cached & found, F.col("_a.m")).otherwise(F.col("station_meta")).alias("station_meta"),
        F.when(~cached & found, ts_lit(as_of)).otherwise(F.col("added_to_registry")).alias("added_to_registry"),
        F.when(cached, "cached").when(found, "resolved").otherwise("unresolved").alias("state"),
    )
    root = root or run_dir(spark, "registry")
    store.write_version(out, root)
    return R.flatten(out).select("lat", "lon", *STATION_FIELDS, "added_to_registry", "state")
