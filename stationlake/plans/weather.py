"""Jobs over landed readings: current conditions, gaps, runs, rollups and checks.

Every job starts from the ``readings`` table. Most first reduce it to current
readings (one row per station and reading time, from the latest poll), see
:func:`stationlake.operators.readings.current_readings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators import grid
from stationlake.operators.readings import HOUR_US, current_readings, in_window, micros, runs, with_previous, with_run_start
from stationlake.plans.common import tables, ts_lit

# DuckDB restatement of "current readings", shared by the reference SQL below.
SQL_CURRENT = """current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash, datetime ORDER BY fetched_at DESC, fetch_id DESC) AS _rn
    FROM readings) WHERE _rn = 1
)"""

SQL_DAY = "CAST(timezone('UTC', {c}) AS DATE)"


def _day(c: str) -> str:
    return SQL_DAY.format(c=c)


def _current(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    (readings,) = tables(spark, base_dir, "readings")
    return current_readings(readings, keep)


# ---------------------------------------------------------------------------
def recent_history(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31T00:00:00Z", hours: int = 48) -> DataFrame:
    """Each station's current readings in the ``hours`` before ``as_of``, newest first (``pos`` 1)."""
    (readings,) = tables(spark, base_dir, "readings")
    end = ts_lit(as_of)
    window = in_window(readings, end - F.expr(f"INTERVAL {int(hours)} HOURS"), end)
    cur = current_readings(window)
    pos = F.row_number().over(Window.partitionBy("geohash").orderBy(F.col("datetime").desc()))
    return cur.select(
        "geohash", "datetime", pos.cast("int").alias("pos"), "temperature", "humidity", "mslp", "pressure_tendency",
        "wind_direction", "wind_speed", "wind_gust", "visibility", "weather_code",
    )


RECENT_HISTORY_SQL = f"""
WITH {SQL_CURRENT}
SELECT geohash, datetime, CAST(row_number() OVER (PARTITION BY geohash ORDER BY datetime DESC) AS INTEGER) AS pos,
       temperature, humidity, mslp, pressure_tendency, wind_direction, wind_speed, wind_gust, visibility, weather_code
FROM current
WHERE datetime > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 48 HOUR AND datetime <= TIMESTAMPTZ '2026-03-31 00:00:00+00'"""


def latest_reading_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest current reading of every station key.

    One aggregate: the maximum of a struct led by ``datetime``, ``fetched_at``
    and ``fetch_id`` is the current reading at the newest time. It runs as a
    partial aggregate before the shuffle, so the hot station costs one row per task.
    """
    (readings,) = tables(spark, base_dir, "readings")
    cols = ["temperature", "humidity", "mslp", "pressure_tendency", "wind_direction", "wind_speed", "wind_gust", "visibility", "weather_code"]
    best = readings.groupBy("geohash").agg(F.max(F.struct("datetime", "fetched_at", "fetch_id", *cols)).alias("r"))
    return best.select("geohash", "r.datetime", *[F.col(f"r.{c}").alias(c) for c in cols], "r.fetched_at")


LATEST_READING_PER_STATION_SQL = f"""
WITH {SQL_CURRENT}
SELECT geohash, datetime, temperature, humidity, mslp, pressure_tendency, wind_direction, wind_speed, wind_gust,
       visibility, weather_code, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY datetime DESC) AS k FROM current) WHERE k = 1"""


def station_freshness(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31T00:00:00Z", stale_hours: int = 3) -> DataFrame:
    """For every catalogue station, its last reading time before ``as_of`` and whether it is stale."""
    stations, readings = tables(spark, base_dir, "stations", "readings")
    end = ts_lit(as_of)
    last = readings.where(F.col("datetime") <= end).groupBy("geohash").agg(
        F.max("datetime").alias("last_datetime"), F.max("fetched_at").alias("last_fetched_at")
    )
    out = stations.select("station_id", "geohash").join(last, "geohash", "left")
    hours = F.floor((micros(end) - micros("last_datetime")) / F.lit(HOUR_US))
    return out.select(
        "station_id", "geohash", "last_datetime", "last_fetched_at", hours.alias("hours_since"),
        (F.col("last_datetime").isNull() | (F.col("last_datetime") < end - F.expr(f"INTERVAL {int(stale_hours)} HOURS"))).alias("stale"),
    )


STATION_FRESHNESS_SQL = """
WITH last AS (
  SELECT geohash, max(datetime) AS last_datetime, max(fetched_at) AS last_fetched_at
  FROM readings WHERE datetime <= TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY geohash
)
SELECT s.station_id, s.geohash, l.last_datetime, l.last_fetched_at,
       (epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(l.last_datetime)) // 3600000000 AS hours_since,
       l.last_datetime IS NULL OR l.last_datetime < TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 3 HOUR AS stale
FROM stations s LEFT JOIN last l ON l.geohash = s.geohash"""


# ---------------------------------------------------------------------------
def _distinct_times(spark: SparkSession, base_dir: str) -> DataFrame:
    (readings,) = tables(spark, base_dir, "readings")
    return readings.select("geohash", "datetime").distinct()


def hourly_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive reading times of a station more than an hour apart."""
    prev = with_previous(_distinct_times(spark, base_dir), "geohash", "datetime", [])
    gap_us = micros("datetime") - micros("prev_datetime")
    return prev.where(gap_us > F.lit(HOUR_US)).select(
        "geohash",
        F.col("prev_datetime").alias("gap_start"),
        F.col("datetime").alias("gap_end"),
        (F.ceil(gap_us / F.lit(float(HOUR_US))) - 1).alias("missing_hours"),
    )


HOURLY_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT geohash, datetime FROM readings),
p AS (SELECT geohash, lag(datetime) OVER (PARTITION BY geohash ORDER BY datetime) AS gap_start, datetime AS gap_end FROM d)
SELECT geohash, gap_start, gap_end,
       CAST(ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0) AS BIGINT) - 1 AS missing_hours
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000"""


def station_reporting_sessions(spark: SparkSession, base_dir: str, max_gap_hours: int = 3) -> DataFrame:
    """Session windows of each station's reporting: runs with no silence longer than ``max_gap_hours``."""
    prev = with_previous(_distinct_times(spark, base_dir), "geohash", "datetime", [])
    starts = F.col("prev_datetime").isNull() | ((micros("datetime") - micros("prev_datetime")) > F.lit(max_gap_hours * HOUR_US))
    labelled = with_run_start(prev, "geohash", "datetime", starts, "session_start")
    return labelled.groupBy("geohash", "session_start").agg(
        F.max("datetime").alias("session_end"), F.count(F.lit(1)).alias("n_readings")
    )


STATION_REPORTING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT geohash, datetime FROM readings),
p AS (SELECT *, lag(datetime) OVER (PARTITION BY geohash ORDER BY datetime) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(datetime) - epoch_us(prev) > 3 * 3600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY geohash ORDER BY datetime) AS sid FROM p)
SELECT geohash, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_readings
FROM s GROUP BY geohash, sid"""


def late_reading_report(spark: SparkSession, base_dir: str, late_hours: int = 48) -> DataFrame:
    """Readings landed more than ``late_hours`` after they were taken, by station and landing day."""
    (readings,) = tables(spark, base_dir, "readings")
    return late_readings(readings, late_hours)


def late_readings(readings: DataFrame, late_hours: int = 48) -> DataFrame:
    delay_us = micros("fetched_at") - micros("datetime")
    late = readings.where(delay_us > F.lit(late_hours * HOUR_US))
    return late.groupBy("geohash", F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("n_late_rows"),
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.max(F.floor(delay_us / F.lit(HOUR_US))).alias("max_delay_hours"),
    )


LATE_READING_REPORT_SQL = f"""
SELECT geohash, {_day('fetched_at')} AS fetch_day, count(*) AS n_late_rows, count(DISTINCT fetch_id) AS n_fetches,
       max((epoch_us(fetched_at) - epoch_us(datetime)) // 3600000000) AS max_delay_hours
FROM readings WHERE epoch_us(fetched_at) - epoch_us(datetime) > 48 * 3600000000
GROUP BY geohash, fetch_day"""


def rolling_24h_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature at every current reading, by time range.

    Each station-day is a window partition holding that day's readings plus a
    copy of the previous day's (a 24-hour frame never reaches further back), so
    the hot station is spread over its days.
    """
    cur = _current(spark, base_dir, ["temperature"]).select("geohash", "datetime", "temperature")
    own = cur.withColumn("_bucket", F.to_date("datetime")).withColumn("_own", F.lit(True))
    halo = cur.withColumn("_bucket", F.date_add(F.to_date("datetime"), 1)).withColumn("_own", F.lit(False))
    w = Window.partitionBy("geohash", "_bucket").orderBy(micros("datetime")).rangeBetween(-(24 * HOUR_US - 1), 0)
    both = own.unionByName(halo)
    return both.select(
        "geohash", "datetime", "temperature", "_own",
        F.avg("temperature").over(w).alias("mean_24h"), F.count("temperature").over(w).alias("n_values"),
    ).where(F.col("_own")).drop("_own")


ROLLING_24H_TEMPERATURE_SQL = f"""
WITH {SQL_CURRENT}
SELECT c.geohash, c.datetime, c.temperature, avg(o.temperature) AS mean_24h, count(o.temperature) AS n_values
FROM current c JOIN current o ON o.geohash = c.geohash AND o.datetime <= c.datetime AND o.datetime > c.datetime - INTERVAL 24 HOUR
GROUP BY c.geohash, c.datetime, c.temperature"""


def pressure_tendency_check(spark: SparkSession, base_dir: str, hours: int = 3) -> DataFrame:
    """Reported pressure tendency against the change in pressure over the preceding ``hours``.

    The reading ``hours`` earlier is found by an equi-join on (station, time),
    which spreads evenly however skewed the stations are.
    """
    cur = _current(spark, base_dir, ["mslp", "pressure_tendency"]).where(F.col("mslp").isNotNull())
    earlier = cur.select(
        "geohash", (F.col("datetime") + F.expr(f"INTERVAL {int(hours)} HOURS")).alias("datetime"), F.col("mslp").alias("_prev_mslp")
    )
    joined = cur.join(earlier, ["geohash", "datetime"])
    change = F.col("mslp") - F.col("_prev_mslp")
    derived = F.when(change >= 1, "R").when(change <= -1, "F").otherwise("S")
    reported = F.upper(F.trim("pressure_tendency"))
    return joined.select(
        "geohash", "datetime", change.alias("change"), derived.alias("derived"), reported.alias("reported"),
        (reported == derived).alias("agrees"),
    )


PRESSURE_TENDENCY_CHECK_SQL = f"""
WITH {SQL_CURRENT}, c AS (SELECT * FROM current WHERE mslp IS NOT NULL)
SELECT a.geohash, a.datetime, a.mslp - b.mslp AS change,
       CASE WHEN a.mslp - b.mslp >= 1 THEN 'R' WHEN a.mslp - b.mslp <= -1 THEN 'F' ELSE 'S' END AS derived,
       upper(trim(a.pressure_tendency)) AS reported,
       upper(trim(a.pressure_tendency)) = CASE WHEN a.mslp - b.mslp >= 1 THEN 'R' WHEN a.mslp - b.mslp <= -1 THEN 'F' ELSE 'S' END AS agrees
FROM c a JOIN c b ON b.geohash = a.geohash AND b.datetime = a.datetime - INTERVAL 3 HOUR"""


def warm_streaks(spark: SparkSession, base_dir: str, threshold: float = 10.0, min_hours: int = 3) -> DataFrame:
    """Runs of consecutive hourly current readings at or above ``threshold`` °C."""
    cur = _current(spark, base_dir, ["temperature"]).select("geohash", "datetime", "temperature")
    member = F.col("temperature").isNotNull() & (F.col("temperature") >= F.lit(float(threshold)))
    return runs(cur, "geohash", "datetime", member, HOUR_US, [F.max("temperature").alias("max_temperature")], min_hours)


def _runs_sql(member: str, agg: str, min_rows: int) -> str:
    return f"""
WITH {SQL_CURRENT},
p AS (SELECT *, {member} AS m,
             lag({member}) OVER (PARTITION BY geohash ORDER BY datetime) AS pm,
             lag(datetime) OVER (PARTITION BY geohash ORDER BY datetime) AS pd FROM current),
s AS (SELECT *, sum(CASE WHEN m AND NOT (coalesce(pm, false) AND epoch_us(datetime) - epoch_us(pd) = 3600000000) THEN 1 ELSE 0 END)
                OVER (PARTITION BY geohash ORDER BY datetime) AS rid FROM p)
SELECT geohash, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS n_hours, {agg}
FROM s WHERE m GROUP BY geohash, rid HAVING count(*) >= {min_rows}"""


WARM_STREAKS_SQL = _runs_sql("coalesce(temperature >= 10.0, false)", "max(temperature) AS max_temperature", 3)


def fog_episodes(spark: SparkSession, base_dir: str, limit: int = 1000, min_hours: int = 2) -> DataFrame:
    """Runs of consecutive hourly current readings with visibility under ``limit`` metres."""
    cur = _current(spark, base_dir, ["visibility"]).select("geohash", "datetime", "visibility")
    member = F.col("visibility").isNotNull() & (F.col("visibility") < F.lit(limit))
    return runs(cur, "geohash", "datetime", member, HOUR_US, [F.min("visibility").alias("min_visibility")], min_hours)


FOG_EPISODES_SQL = _runs_sql("coalesce(visibility < 1000, false)", "min(visibility) AS min_visibility", 2)


def temperature_anomalies(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Current readings more than ``z_limit`` sample standard deviations from their station's mean."""
    cur = _current(spark, base_dir, ["temperature"]).where(F.col("temperature").isNotNull()).select("geohash", "datetime", "temperature")
    stats = cur.groupBy("geohash").agg(
        F.avg("temperature").alias("station_mean"), F.stddev_samp("temperature").alias("station_stddev"), F.count(F.lit(1)).alias("_n")
    ).where((F.col("_n") >= 2) & (F.col("station_stddev") > 0))
    z = (F.col("temperature") - F.col("station_mean")) / F.col("station_stddev")
    return cur.join(stats, "geohash").select("geohash", "datetime", "temperature", "station_mean", "station_stddev", z.alias("z")).where(
        F.abs(F.col("z")) > F.lit(float(z_limit))
    )


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {SQL_CURRENT}, c AS (SELECT * FROM current WHERE temperature IS NOT NULL),
s AS (SELECT geohash, avg(temperature) AS m, stddev_samp(temperature) AS sd, count(*) AS n FROM c GROUP BY geohash)
SELECT c.geohash, c.datetime, c.temperature, s.m AS station_mean, s.sd AS station_stddev, (c.temperature - s.m) / s.sd AS z
FROM c JOIN s ON s.geohash = c.geohash
WHERE s.n >= 2 AND s.sd > 0 AND abs((c.temperature - s.m) / s.sd) > 3"""


# ---------------------------------------------------------------------------
def station_neighbours(spark: SparkSession, base_dir: str, radius_km: float = 25.0) -> DataFrame:
    """All unordered pairs of catalogue stations within ``radius_km`` of each other."""
    (stations,) = tables(spark, base_dir, "stations")
    return grid.pairs_within(stations, radius_km)


def _sql_pairs(radius: float) -> str:
    from stationlake.plans.spatial import sql_centi

    return f"""pairs AS (
  SELECT a.station_id AS station_id_a, b.station_id AS station_id_b, {sql_centi('a.', 'b.')} / 100 AS distance_km
  FROM stations a JOIN stations b ON a.station_id < b.station_id
  WHERE {sql_centi('a.', 'b.')} / 100 <= {radius}
)"""


STATION_NEIGHBOURS_SQL = f"""
WITH {_sql_pairs(25.0)}
SELECT station_id_a, station_id_b, distance_km FROM pairs"""


def neighbour_consistency_check(spark: SparkSession, base_dir: str, radius_km: float = 25.0, max_diff: float = 8.0) -> DataFrame:
    """Hours at which two neighbouring stations disagree on temperature by more than ``max_diff``.

    Station pairs come from the catalogue grid join; readings meet them through
    equi-joins on the station key and then on (station, time).
    """
    stations, readings = tables(spark, base_dir, "stations", "readings")
    pairs = grid.pairs_within(stations, radius_km)
    keys = stations.select("station_id", "geohash")
    pairs = (
        pairs.join(keys.withColumnRenamed("station_id", "station_id_a").withColumnRenamed("geohash", "geohash_a"), "station_id_a")
        .join(keys.withColumnRenamed("station_id", "station_id_b").withColumnRenamed("geohash", "geohash_b"), "station_id_b")
    )
    cur = current_readings(readings, ["temperature"]).where(F.col("temperature").isNotNull()).select("geohash", "datetime", "temperature")
    a = cur.select(F.col("geohash").alias("geohash_a"), "datetime", F.col("temperature").alias("temperature_a"))
    b = cur.select(F.col("geohash").alias("geohash_b"), "datetime", F.col("temperature").alias("temperature_b"))
    side_a = a.join(pairs.select("station_id_a", "station_id_b", "geohash_a", "geohash_b"), "geohash_a")
    both = side_a.join(b, ["geohash_b", "datetime"])
    diff = F.abs(F.col("temperature_a") - F.col("temperature_b"))
    return both.select("station_id_a", "station_id_b", "datetime", "temperature_a", "temperature_b", diff.alias("abs_diff")).where(
        F.col("abs_diff") > F.lit(float(max_diff))
    )


NEIGHBOUR_CONSISTENCY_CHECK_SQL = f"""
WITH {_sql_pairs(25.0)}, {SQL_CURRENT}, c AS (SELECT * FROM current WHERE temperature IS NOT NULL)
SELECT p.station_id_a, p.station_id_b, ca.datetime, ca.temperature AS temperature_a, cb.temperature AS temperature_b,
       abs(ca.temperature - cb.temperature) AS abs_diff
FROM pairs p
JOIN stations sa ON sa.station_id = p.station_id_a
JOIN stations sb ON sb.station_id = p.station_id_b
JOIN c ca ON ca.geohash = sa.geohash
JOIN c cb ON cb.geohash = sb.geohash AND cb.datetime = ca.datetime
WHERE abs(ca.temperature - cb.temperature) > 8.0"""


# ---------------------------------------------------------------------------
def daily_station_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and min, mean and max of temperature, humidity and wind per station, over current readings."""
    return daily_metrics(_current(spark, base_dir))


def daily_metrics(rows: DataFrame) -> DataFrame:
    """Per station and UTC day: count plus min/mean/max of temperature, humidity and wind speed, and max gust."""
    return rows.groupBy("geohash", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.avg("humidity").alias("mean_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.min("wind_speed").alias("min_wind_speed"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max("wind_gust").alias("max_wind_gust"),
    )


SQL_DAILY_METRICS = """
SELECT geohash, {day} AS day, count(*) AS n_readings,
       min(temperature) AS min_temperature, avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
       min(humidity) AS min_humidity, avg(humidity) AS mean_humidity, max(humidity) AS max_humidity,
       min(wind_speed) AS min_wind_speed, avg(wind_speed) AS mean_wind_speed, max(wind_speed) AS max_wind_speed,
       max(wind_gust) AS max_wind_gust
FROM {src} GROUP BY geohash, day"""

DAILY_STATION_METRICS_SQL = f"WITH {SQL_CURRENT}" + SQL_DAILY_METRICS.format(day=_day("datetime"), src="current")


def monthly_station_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature, humidity and wind summary per station key, over current readings."""
    cur = _current(spark, base_dir, ["temperature", "humidity", "wind_speed"])
    return cur.groupBy("geohash", F.trunc(F.to_date("datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("mean_humidity"),
        F.avg("wind_speed").alias("mean_wind_speed"),
    )


MONTHLY_STATION_CLIMATOLOGY_SQL = f"""
WITH {SQL_CURRENT}
SELECT geohash, CAST(date_trunc('month', {_day('datetime')}) AS DATE) AS month, count(*) AS n_readings,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS mean_humidity, avg(wind_speed) AS mean_wind_speed
FROM current GROUP BY geohash, month"""


def daily_region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily readings and mean temperature by region, country and for the whole network (grouping sets)."""
    stations, readings = tables(spark, base_dir, "stations", "readings")
    first = stations.groupBy("geohash").agg(F.min(F.struct("station_id", "country", "region")).alias("s"))
    cur = current_readings(readings, ["temperature"])
    rows = cur.join(first, "geohash").select(
        F.col("s.station_id").alias("station_id"), F.col("s.country").alias("country"), F.col("s.region").alias("region"),
        F.to_date("datetime").alias("day"), "temperature",
    )
    g = rows.groupingSets(
        [["country", "region", "day"], ["country", "day"], ["day"]], "country", "region", "day"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("station_id").alias("n_stations"),
        F.avg("temperature").alias("mean_temperature"),
    )
    # grouping_id bits, highest first: country, region, day.
    level = F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 2, "country").otherwise("all")
    return g.select(level.alias("level"), "country", "region", "day", "n_readings", "n_stations", "mean_temperature")


DAILY_REGION_ROLLUP_SQL = f"""
WITH {SQL_CURRENT},
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY station_id) AS rn FROM stations) WHERE rn = 1),
r AS (SELECT s1.station_id, s1.country, s1.region, {_day('c.datetime')} AS day, c.temperature FROM current c JOIN s1 ON s1.geohash = c.geohash)
SELECT 'region' AS level, country, region, day, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations, avg(temperature) AS mean_temperature
FROM r GROUP BY country, region, day
UNION ALL
SELECT 'country', country, NULL, day, count(*), count(DISTINCT station_id), avg(temperature) FROM r GROUP BY country, day
UNION ALL
SELECT 'all', NULL, NULL, day, count(*), count(DISTINCT station_id), avg(temperature) FROM r GROUP BY day"""


def wind_rose(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the wind blows from each compass point in each speed band, per station."""
    cur = _current(spark, base_dir, ["wind_direction", "wind_speed"]).where(
        F.col("wind_direction").isNotNull() & F.col("wind_speed").isNotNull()
    )
    speed = F.col("wind_speed")
    band = F.when(speed < 2, "0-2").when(speed < 5, "2-5").when(speed < 10, "5-10").otherwise("10+")
    counts = cur.groupBy("geohash", F.upper(F.trim("wind_direction")).alias("direction"), band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("geohash"))
    return counts.withColumn("share", F.col("n") / total)


WIND_ROSE_SQL = f"""
WITH {SQL_CURRENT},
c AS (SELECT geohash, upper(trim(wind_direction)) AS direction,
             CASE WHEN wind_speed < 2 THEN '0-2' WHEN wind_speed < 5 THEN '2-5' WHEN wind_speed < 10 THEN '5-10' ELSE '10+' END AS band
      FROM current WHERE wind_direction IS NOT NULL AND wind_speed IS NOT NULL),
g AS (SELECT geohash, direction, band, count(*) AS n FROM c GROUP BY ALL)
SELECT geohash, direction, band, n, n / sum(n) OVER (PARTITION BY geohash) AS share FROM g"""


def weather_code_daily_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent weather code of each station and day; ties to the smaller code."""
    cur = _current(spark, base_dir, ["weather_code"]).where(F.col("weather_code").isNotNull())
    counts = cur.groupBy("geohash", F.to_date("datetime").alias("day"), "weather_code").agg(F.count(F.lit(1)).alias("c"))
    per_day = counts.groupBy("geohash", "day").agg(
        F.max(F.struct("c", (-F.col("weather_code")).alias("neg"))).alias("best"), F.sum("c").alias("n_with_code")
    )
    return per_day.select(
        "geohash", "day", (-F.col("best.neg")).alias("mode_code"), F.col("best.c").alias("mode_count"), "n_with_code"
    )


WEATHER_CODE_DAILY_MODE_SQL = f"""
WITH {SQL_CURRENT},
g AS (SELECT geohash, {_day('datetime')} AS day, weather_code, count(*) AS c FROM current WHERE weather_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY geohash, day ORDER BY c DESC, weather_code) AS k,
             sum(c) OVER (PARTITION BY geohash, day) AS n_with_code FROM g)
SELECT geohash, day, weather_code AS mode_code, c AS mode_count, CAST(n_with_code AS BIGINT) AS n_with_code FROM r WHERE k = 1"""


def windiest_stations_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` stations by strongest gust on each day."""
    cur = _current(spark, base_dir, ["wind_gust"]).where(F.col("wind_gust").isNotNull())
    daily = cur.groupBy(F.to_date("datetime").alias("day"), "geohash").agg(F.max("wind_gust").alias("max_wind_gust"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("max_wind_gust").desc(), "geohash"))
    return daily.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("day", "rank", "geohash", "max_wind_gust")


WINDIEST_STATIONS_TOP_K_SQL = f"""
WITH {SQL_CURRENT},
g AS (SELECT {_day('datetime')} AS day, geohash, max(wind_gust) AS max_wind_gust FROM current WHERE wind_gust IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY max_wind_gust DESC, geohash) AS INTEGER) AS rank FROM g)
SELECT day, rank, geohash, max_wind_gust FROM r WHERE rank <= 5"""


def duplicate_reading_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station readings delivered by several polls with differing values."""
    (readings,) = tables(spark, base_dir, "readings")
    version = F.struct(
        "humidity", "mslp", "pressure_tendency", (F.col("temperature") + 0.0).alias("temperature"), "visibility", "weather_code",
        "wind_direction", (F.col("wind_gust") + 0.0).alias("wind_gust"), (F.col("wind_speed") + 0.0).alias("wind_speed"),
    )
    return (
        readings.groupBy("geohash", "datetime")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("fetch_id").alias("n_fetches"),
            F.count_distinct(version).alias("n_versions"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .where(F.col("n_versions") >= 2)
    )


DUPLICATE_READING_CONFLICTS_SQL = """
SELECT geohash, datetime, count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT {'h': humidity, 'm': mslp, 'p': pressure_tendency, 't': temperature + 0.0, 'v': visibility,
                       'c': weather_code, 'd': wind_direction, 'g': wind_gust + 0.0, 's': wind_speed + 0.0}) AS n_versions,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY geohash, datetime
HAVING count(DISTINCT {'h': humidity, 'm': mslp, 'p': pressure_tendency, 't': temperature + 0.0, 'v': visibility,
                       'c': weather_code, 'd': wind_direction, 'g': wind_gust + 0.0, 's': wind_speed + 0.0}) >= 2"""
