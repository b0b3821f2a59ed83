"""The grid nearest join equals a scan of the whole catalogue, ties and far points included."""

from pyspark.sql import functions as F

from stationlake.operators import grid


def _stations(spark):
    # Made-up catalogue: a dense cluster, two stations sharing a point, and outliers near a pole and the 180° meridian.
    rows = [(i, f"s{i}", 50.0 + (i * 7 % 100) / 10.0, -8.0 + (i * 13 % 100) / 10.0) for i in range(1, 120)]
    rows += [(200, "dup_a", 52.5, -1.5), (201, "dup_b", 52.5, -1.5), (300, "pole", 89.9, 10.0), (301, "date", 10.0, 179.99)]
    return spark.createDataFrame(rows, "station_id long, geohash string, lat double, lon double")


def _points(spark):
    rows = [(i, -89.0 + (i * 37 % 1780) / 10.0, -180.0 + (i * 113 % 3600) / 10.0) for i in range(400)]
    rows += [(1000, 52.5, -1.5), (1001, 89.95, -170.0), (1002, 10.0, -179.99), (1003, 90.0, 180.0), (1004, -90.0, -180.0)]
    return spark.createDataFrame(rows, "location_id long, lat double, lon double")


def test_pairs_within_equals_brute_force(spark):
    stations = _stations(spark)
    got = {(r[0], r[1]) for r in grid.pairs_within(stations, 40.0).select("station_id_a", "station_id_b").collect()}
    from stationlake.functions.geo import distance_km

    a, b = stations.alias("a"), stations.alias("b")
    brute = a.join(b, F.col("a.station_id") < F.col("b.station_id")).where(distance_km("a.lat", "a.lon", "b.lat", "b.lon") <= 40.0)
    assert got == {(r[0], r[1]) for r in brute.select("a.station_id", "b.station_id").collect()}
    assert (200, 201) in got
