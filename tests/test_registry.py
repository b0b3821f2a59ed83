"""Registry rules on small made-up registries."""

import datetime as dt

from pyspark.sql import functions as F

from stationlake.operators import registry as R
from stationlake.schemas import TABLES
from stationlake.sources import registry_store as store

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
META = ("gc0001", "Devon", "sw", "England", "Europe/London")


def _registry(spark, rows):
    return spark.createDataFrame(rows, TABLES["registry"])


def test_dedupe_prefers_cached_and_joins_signed_zero(spark):
    reg = _registry(spark, [(51.4769, 0.0, None, None, None), (51.4769, -0.0, None, META, T0), (51.0, None, 0.5, None, T0), (51.0, None, None, None, None)])
    d = {(r["lat"], r["lon"]): r for r in R.dedupe(R.records(reg)).collect()}
    assert set(d) == {(51.4769, 0.0), (51.0, 0.5)}
    assert d[(51.4769, 0.0)]["station_meta"]["geohash"] == "gc0001" and d[(51.4769, 0.0)]["n_records"] == 2


def test_register_is_insert_if_absent_and_idempotent(spark):
    reg = R.dedupe(R.records(_registry(spark, [(51.0, 0.0, None, META, T0)]))).drop("n_records")
    pts = spark.createDataFrame([(51.0, -0.0), (52.0, 1.0), (52.0, 1.0), (95.0, 0.0), (float("nan"), 1.0)], "lat double, lon double")
    once = R.register(reg, pts)
    twice = R.register(once.drop("is_new"), pts)
    assert sorted((r["lat"], r["lon"], r["is_new"]) for r in once.collect()) == [(51.0, 0.0, False), (52.0, 1.0, True)]
    assert sorted((r["lat"], r["lon"]) for r in twice.collect()) == [(51.0, 0.0), (52.0, 1.0)]


def test_versions_skip_incomplete_and_keep_legacy_longitude(spark, tmp_path):
    root = str(tmp_path / "registry")
    assert store.read_latest(spark, root).count() == 0
    store.write_version(_registry(spark, [(50.72, None, -3.53, META, T0)]), root)
    (tmp_path / "registry" / "v0000000099").mkdir()
    back = store.read_latest(spark, root).collect()
    assert [(r["lat"], r["lon"]) for r in back] == [(50.72, -3.53)]


def test_registry_file_items(spark):
    # Made-up registry exports: legacy longitude, missing longitude, cut-off text and another top key.
    bodies = [
        '{"items": [{"lat": 57.1, "long": -2.25, "station_meta": {"geohash": "qq00zz", "area": "Harbour", "region": null, "country": "Scotland", "olson_time_zone": null}, "added_to_registry": "2025-01-31T05:00:00+01:00"}]}',
        '{"items": [{"lat": 50.0}]}',
        '{"items": [{"lat": 50.0, "lon"',
        '{"records": []}',
        '{"items": []}',
    ]
    files = spark.createDataFrame([(i, "p", None, b) for i, b in enumerate(bodies)], TABLES["registry_files"])
    got = {(r["file_id"], r["pos"]): (r["lon"], r["geohash"], r["error"]) for r in store.parse_registry_files(files).collect()}
    assert got == {(0, 0): (-2.25, "qq00zz", None), (1, 0): (None, None, "missing_field"), (2, None): (None, None, "bad_file"), (3, None): (None, None, "bad_file")}
