"""Frost exposure and daily weather of registered places; registry exports merged; versions of readings."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from stationlake.plans import registry
from stationlake.session import run_dir
from stationlake.sources import registry_store as store
from stationlake.sources.tables import read_table


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def exports(spark, *files):
    rows = [(i, at(day), (json.dumps({"items": items}) if isinstance(items, list) else items).encode()) for i, day, items in files]
    return spark.createDataFrame(rows, "file_id long, written_at timestamp, body binary")


def test_merged_exports_keep_the_best_record_of_every_point(spark):
    # Made-up registry records.
    item = lambda lat, lon, key=None, added=None, **more: {"lat": lat, "lon": lon, "station_meta": key and {"geohash": key, "area": "x", "region": None, "country": None, "olson_time_zone": None}, "added_to_registry": added} | more
    old, new = "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z"
    files = exports(
        spark,
        (1, 1, [item(1, 2, "b", new), item(-0.0, 5), item(7, 8, "k")]),
        (2, 2, [item(1, 2, "a", new), item(1, 2, None, "2026-01-03T00:00:00Z"), item(0, 5), item(7, 8, "c", old), item(99, 0)]),
        (3, 3, "not json"),
    )
    root = run_dir(spark, "registry")
    merged = registry.merge_exports(files, root)
    got = {(r.lat, r.lon): (r.geohash, r.cached, r.file_id, r.n_items) for r in merged.collect()}
    assert got == {(1.0, 2.0): ("a", True, 2, 3), (0.0, 5.0): (None, False, 2, 2), (7.0, 8.0): ("c", True, 2, 2)}
    stored = store.read_latest(spark, root)
    assert stored.columns == ["lat", "lon", "station_meta", "added_to_registry"]
    assert {(r.lat, r.lon): r.station_meta and r.station_meta.geohash for r in stored.collect()} == {k: v[0] for k, v in got.items()}
    rejected = spark.read.parquet(f"{root}/rejected")
    assert sorted((r.file_id, r.pos, r.error) for r in rejected.select("file_id", F.coalesce("pos", F.lit(-1)).alias("pos"), "error").collect()) == [(2, 4, "out_of_range"), (3, -1, "bad_file")]
    with pytest.raises(ValueError):
        registry.merge_exports(files, root, strict=True)
    assert len(store.versions(spark, root)) == 1
