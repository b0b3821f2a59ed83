"""How complete the landed readings are: hourly series, uptime and the polls that can still fill gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators import registry as R
from stationlake.operators.readings import HOUR_US, current_readings, micros
from stationlake.plans.common import tables, ts_lit
from stationlake.plans.weather import SQL_CURRENT


def hourly_series(readings: DataFrame, max_gap: int = 3) -> DataFrame:
    """Every station's temperature on an unbroken hourly grid: ``geohash, hour, temperature, source``.

    ``source`` is observed, interpolated (the closest observed hours before and
    after are at most ``max_gap`` hours apart) or missing. Neighbours are looked for
    within a station's day. Hours close to midnight also take part in the
    adjacent day, so no task holds a whole station.
    """
    current = current_readings(readings, ["temperature"]).withColumn("hour", F.date_trunc("hour", "datetime"))
    latest = F.max(F.when(F.col("temperature").isNotNull(), F.struct("datetime", "temperature")))
    hours = current.groupBy("geohash", "hour").agg(latest["temperature"].alias("observed"))
    spans = hours.groupBy("geohash").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = spans.select("geohash", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    whole = grid.join(hours, ["geohash", "hour"], "left")

    reach = max(max_gap - 1, 0)
    shifted = F.array(*[F.to_date(F.timestamp_micros(micros("hour") + by * HOUR_US)) for by in (-reach, 0, reach)])
    near = whole.withColumn("day", F.explode(F.array_distinct(shifted)))
    order = Window.partitionBy("geohash", "day").orderBy("hour")
    value = F.when(F.col("observed").isNotNull(), F.struct((micros("hour") / HOUR_US).cast("long").alias("at"), F.col("observed").alias("t")))
    placed = near.select(
        "geohash", "hour", "day", "observed", (micros("hour") / HOUR_US).cast("long").alias("at"),
        F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("a"),
        F.first(value, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("b"),
    ).where(F.col("day") == F.to_date("hour"))
    between = F.when(F.col("b.at") - F.col("a.at") <= max_gap, F.col("a.t") + (F.col("b.t") - F.col("a.t")) * (F.col("at") - F.col("a.at")) / (F.col("b.at") - F.col("a.at")))
    source = F.when(F.col("observed").isNotNull(), "observed").when(between.isNotNull(), "interpolated").otherwise("missing")
    return placed.select("geohash", "hour", F.coalesce("observed", between).alias("temperature"), source.alias("source"))


def hourly_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperatures of every station, gaps of up to three hours interpolated."""
    (readings,) = tables(spark, base_dir, "readings")
    return hourly_series(readings)


HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH {SQL_CURRENT},
h AS (SELECT geohash, time_bucket(INTERVAL 1 hour, datetime) AS hour, arg_max(temperature, datetime) FILTER (temperature IS NOT NULL) AS t FROM current GROUP BY ALL),
s AS (SELECT geohash, unnest(generate_series(min(hour), max(hour), INTERVAL 1 hour)) AS hour FROM h GROUP BY geohash),
g AS (SELECT s.geohash, s.hour, h.t FROM s LEFT JOIN h USING (geohash, hour)),
n AS (SELECT *,
    last_value(CASE WHEN t IS NOT NULL THEN {{'h': hour, 't': t}} END IGNORE NULLS) OVER (PARTITION BY geohash ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
    first_value(CASE WHEN t IS NOT NULL THEN {{'h': hour, 't': t}} END IGNORE NULLS) OVER (PARTITION BY geohash ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM g),
i AS (SELECT *, CASE WHEN b.h - a.h <= INTERVAL 3 hour THEN a.t + (b.t - a.t) * epoch(hour - a.h) / epoch(b.h - a.h) END AS between_t FROM n)
SELECT geohash, hour, coalesce(t, between_t) AS temperature,
       CASE WHEN t IS NOT NULL THEN 'observed' WHEN between_t IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS source FROM i"""


def uptime_by_month(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station and month with any reading at all: the clock hours with a reading, out of all hours of the month.

    A station's day is one number with a bit for each hour, so repeated and
    revised readings count once and partial results merge before the shuffle.
    """
    hours = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("datetime"))).alias("hours")
    days = readings.groupBy("geohash", F.to_date("datetime").alias("day")).agg(hours)
    delivered = days.groupBy("geohash", F.trunc("day", "month").alias("month")).agg(F.sum(F.bit_count("hours")).alias("delivered"))
    months = delivered.agg(F.collect_set("month")).first()[0]
    keys = stations.select("geohash").unionByName(delivered.select("geohash")).distinct()
    whole = keys.withColumn("month", F.explode(F.array(*map(F.lit, months)).cast("array<date>")))
    expected = (F.day(F.last_day("month")) * 24).cast("long")
    return whole.join(delivered, ["geohash", "month"], "left").select(
        "geohash", "month", F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered_hours"), expected.alias("expected_hours"), (F.coalesce("delivered", F.lit(0)) / expected).alias("uptime")
    )


def station_uptime_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's hours that every station delivered, months without any delivery included."""
    return uptime_by_month(*tables(spark, base_dir, "stations", "readings"))


STATION_UPTIME_BY_MONTH_SQL = """
WITH r AS (SELECT DISTINCT geohash, date_trunc('hour', timezone('UTC', datetime)) AS hour FROM readings),
d AS (SELECT geohash, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT geohash FROM stations UNION SELECT geohash FROM readings),
m AS (SELECT DISTINCT month, CAST(day(last_day(month)) * 24 AS BIGINT) AS expected_hours FROM d)
SELECT k.geohash, m.month, coalesce(d.n, 0) AS delivered_hours, m.expected_hours, coalesce(d.n, 0) / m.expected_hours AS uptime
FROM k CROSS JOIN m LEFT JOIN d ON d.geohash = k.geohash AND d.month = m.month"""


def missing_hours(keys: DataFrame, readings: DataFrame, as_of: str, hours: int = 48) -> DataFrame:
    """The ``keys`` that lack readings in some of the last ``hours`` (at most 62) up to ``as_of``, and when to poll them.

    Each station's hours are one number with a bit per hour, merged by a bitwise
    aggregate. An hour excludes its start and includes its end.
    """
    end, length = ts_lit(as_of), hours * HOUR_US
    since = micros("datetime") - (F.unix_micros(end) - length)
    slot = F.ceil(since / HOUR_US) - 1
    bit = F.when(since > 0, F.call_function("shiftleft", F.lit(1).cast("long"), slot.cast("int")))
    known = readings.where((F.col("fetched_at") <= end) & (F.col("datetime") <= end))
    heard = known.groupBy("geohash").agg(F.bit_or(bit).alias("seen"), F.max("datetime").alias("last_datetime"))
    missing = F.bitwise_not(F.coalesce("seen", F.lit(0).cast("long"))).bitwiseAND(F.lit((1 << hours) - 1))
    open_hours = keys.join(heard, "geohash", "left").withColumn("missing", missing).where("missing != 0")
    first = F.bit_count(F.col("missing").bitwiseAND(-F.col("missing")) - 1)
    oldest = F.unix_micros(end) - length + first * F.lit(HOUR_US)
    return open_hours.select(
        "geohash", F.bit_count("missing").cast("long").alias("missing_hours"), F.timestamp_micros(oldest).alias("oldest_missing"),
        F.timestamp_micros(oldest + length).alias("poll_before"), "last_datetime",
    )


def backfill_poll_plan(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31T00:00:00Z") -> DataFrame:
    """Registry stations with missing readings that the service's 48-hour history still holds."""
    registry, readings = tables(spark, base_dir, "registry", "readings")
    return missing_hours(R.station_keys(registry).select("geohash"), readings, as_of)


BACKFILL_POLL_PLAN_SQL = """
WITH a AS (SELECT TIMESTAMPTZ '2026-03-31 00:00:00+00' AS t),
k AS (SELECT DISTINCT station_meta.geohash AS geohash FROM registry WHERE station_meta.geohash IS NOT NULL),
r AS (SELECT geohash, datetime FROM readings, a WHERE fetched_at <= t AND datetime <= t),
s AS (SELECT t - to_hours(48 - i) AS start FROM a, range(48) x(i)),
m AS (SELECT k.geohash, s.start FROM k CROSS JOIN s WHERE NOT EXISTS
        (SELECT 1 FROM r WHERE r.geohash = k.geohash AND r.datetime > s.start AND r.datetime <= s.start + INTERVAL 1 hour))
SELECT m.geohash, count(*) AS missing_hours, min(start) AS oldest_missing, min(start) + INTERVAL 48 hour AS poll_before,
       (SELECT max(datetime) FROM r WHERE r.geohash = m.geohash) AS last_datetime
FROM m GROUP BY m.geohash"""
