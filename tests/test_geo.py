import math

from pyspark.sql import functions as F

from stationlake.functions.geo import coordinate_error, distance_km, valid_point


def test_golden_distances(spark):
    rows = spark.createDataFrame(
        [(51.4769, 0.0, -33.8688, 151.2093), (0.0, 0.0, 0.0, 180.0), (51.0, 0.0, 51.0, 0.0), (None, 0.0, 1.0, 1.0), (float("nan"), 0.0, 1.0, 1.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in rows.select(distance_km("a", "b", "c", "d")).collect()]
    assert got[:3] == [16987.86, 20015.09, 0.0]
    assert got[3] is None and got[4] is None


def test_distance_is_symmetric(spark):
    rows = spark.range(200).select(
        ((F.col("id") * 37 % 180) - 90.0 + 0.123).alias("a"), ((F.col("id") * 91 % 360) - 180.0 + 0.5).alias("b"),
        ((F.col("id") * 53 % 180) - 90.0 + 0.77).alias("c"), ((F.col("id") * 17 % 360) - 180.0 + 0.25).alias("d"),
    )
    for r in rows.select(distance_km("a", "b", "c", "d").alias("x"), distance_km("c", "d", "a", "b").alias("y")).collect():
        assert r["x"] == r["y"]


def test_validation_rules(spark):
    pts = spark.createDataFrame(
        [(90.0, 180.0), (90.0001, 0.0), (float("nan"), 0.0), (-33.8688, 151.2093), (None, 1.0), (-90.0, -180.0), (0.0, -0.0)],
        "lat double, lon double",
    )
    got = [(r[0], r[1]) for r in pts.select(valid_point("lat", "lon"), coordinate_error("lat", "lon")).collect()]
    assert got == [
        (True, None), (False, "out_of_range"), (False, "nan_coordinate"), (True, None), (False, "null_coordinate"), (True, None), (True, None),
    ]
    assert not math.isnan(16987.86)
