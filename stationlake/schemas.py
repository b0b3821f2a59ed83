"""Explicit schemas of every table the library reads or writes.

Nothing is ever inferred: station keys such as ``004211`` or ``5521e3`` would
otherwise be read back as numbers, and JSON readers would silently drop keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATION_META = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("olson_time_zone", T.StringType()),
    ]
)

# The five station fields, in contract order.
STATION_FIELDS = ["geohash", "area", "region", "country", "olson_time_zone"]

# The ten observation fields, in contract order.
OBSERVATION_FIELDS = [
    "datetime",
    "humidity",
    "mslp",
    "pressure_tendency",
    "temperature",
    "visibility",
    "weather_code",
    "wind_direction",
    "wind_gust",
    "wind_speed",
]

# The nine measures of a reading (every observation field but its time).
MEASURES = OBSERVATION_FIELDS[1:]

TABLES: dict[str, T.StructType] = {
    "stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("geohash", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("area", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("olson_time_zone", T.StringType()),
        ]
    ),
    "locations": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("label", T.StringType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "registry": T.StructType(
        [
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("long", T.DoubleType()),
            T.StructField("station_meta", STATION_META),
            T.StructField("added_to_registry", T.TimestampType()),
        ]
    ),
    "registry_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "nearest_responses": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.BinaryType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "history_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("geohash", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.BinaryType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "readings": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("geohash", T.StringType()),
            T.StructField("datetime", T.TimestampType()),
            T.StructField("humidity", T.LongType()),
            T.StructField("mslp", T.LongType()),
            T.StructField("pressure_tendency", T.StringType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("visibility", T.LongType()),
            T.StructField("weather_code", T.LongType()),
            T.StructField("wind_direction", T.StringType()),
            T.StructField("wind_gust", T.DoubleType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
}

# Registry record as it is stored by this library (the longitude is always ``lon``).
REGISTRY_RECORD = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("station_meta", STATION_META),
        T.StructField("added_to_registry", T.TimestampType()),
    ]
)

# A typed reading, the row shape of silver.
SILVER_COLUMNS = ["geohash", *OBSERVATION_FIELDS]

SILVER = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("mslp", T.LongType()),
        T.StructField("pressure_tendency", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("visibility", T.LongType()),
        T.StructField("weather_code", T.LongType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("wind_gust", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)
