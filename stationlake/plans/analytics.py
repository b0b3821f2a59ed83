"""Approximate summaries, spatial clustering and learned models over readings and locations."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators import grid
from stationlake.operators import nearest as nn
from stationlake.operators import payloads as P
from stationlake.operators.components import connected_components
from stationlake.operators.readings import HOUR_US, current_readings
from stationlake.plans.common import tables, ts_lit, valid_locations
from stationlake.session import settle

#: Days of a station's readings that one window spans; the day before and the hour after are repeated for it.
SPAN_DAYS = 8


def approx_distinct_stations_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting station keys per UTC day (relative std. error ``rsd``)."""
    (readings,) = tables(spark, base_dir, "readings")
    return readings.groupBy(F.to_date("datetime").alias("day")).agg(
        F.approx_count_distinct("geohash", rsd).cast("double").alias("n_stations_est")
    )


def approx_temperature_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per station over current readings.

    ``percentile_approx`` returns observed values with rank error at most
    ``1/accuracy`` of the station's count, from a mergeable sketch built
    partially before the shuffle.
    """
    cur = current_readings(tables(spark, base_dir, "readings")[0], ["temperature"]).where(F.col("temperature").isNotNull())
    q = cur.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return q.select("geohash", "n_values", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_heavy_hitter_stations(spark: SparkSession, base_dir: str, share: float = 0.0075) -> DataFrame:
    """Station keys carrying at least ``share`` of all readings rows, to find skew before joins and polls.

    The per-key count is a partial aggregate: each task sends one row per key
    it saw, so the cost is one scan whatever the skew, and the counts are exact.
    """
    (readings,) = tables(spark, base_dir, "readings")
    counts = readings.groupBy("geohash").agg(F.count(F.lit(1)).alias("c"))
    total = readings.agg(F.count(F.lit(1)).alias("n_total"))
    return counts.crossJoin(total).select(
        "geohash", F.col("c").cast("double").alias("est_rows"), (F.col("c") / F.col("n_total")).alias("share_est")
    ).where(F.col("share_est") >= F.lit(share))


def approx_nearest_station_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest station from the finest grid cell search, within 0.1 km or 1% of the true nearest.

    A point is settled at the first level where its best candidate is within
    that margin of the block bound; points whose best candidate is beyond
    200 km (and any the grid cannot settle) go through the exact search.
    """
    locations, stations = tables(spark, base_dir, "locations", "stations")
    best = grid.nearest_k_grid(valid_locations(locations).select("location_id", "lat", "lon").distinct(), stations, ["location_id"], 1, approximate=True)
    return best.select("location_id", "station_id", "distance_km")


def idw_temperature_at_locations(spark: SparkSession, base_dir: str, at: str = "2026-03-15T12:00:00Z", k: int = 3) -> DataFrame:
    """Temperature at every valid location at ``at``, by inverse squared distance over the ``k`` nearest reporting stations."""
    locations, stations, readings = tables(spark, base_dir, "locations", "stations", "readings")
    end = ts_lit(at)
    recent = readings.where((F.col("datetime") > end - F.expr("INTERVAL 1 HOURS")) & (F.col("datetime") <= end))
    cur = current_readings(recent, ["temperature"]).where(F.col("temperature").isNotNull())
    reports = cur.groupBy("geohash").agg(F.max(F.struct("datetime", "temperature")).alias("r")).select("geohash", F.col("r.temperature").alias("t"))
    reporting = settle(stations.join(reports, "geohash").select("station_id", "lat", "lon", "t"), "interpolation")
    valid = valid_locations(locations).select("location_id", "lat", "lon")
    if reporting.isEmpty():
        return valid.select("location_id", F.lit(0).alias("n_stations"), F.lit(None).cast("double").alias("temperature_idw"))
    ranked = nn.nearest_k_stations(valid, reporting.drop("t"), ["location_id"], k)
    used = ranked.join(reporting.select("station_id", "t"), "station_id")
    d2 = F.col("distance_km") * F.col("distance_km")
    per = used.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("distance_km") == 0, 1).otherwise(0)).alias("n0"),
        F.avg(F.when(F.col("distance_km") == 0, F.col("t"))).alias("t0"),
        F.sum(F.when(F.col("distance_km") > 0, F.col("t") / d2)).alias("num"),
        F.sum(F.when(F.col("distance_km") > 0, 1 / d2)).alias("den"),
    )
    value = F.when(F.col("n0") > 0, F.col("t0")).otherwise(F.col("num") / F.col("den"))
    return valid.join(per, "location_id", "left").select(
        "location_id", F.coalesce("n", F.lit(0)).cast("int").alias("n_stations"), value.alias("temperature_idw")
    )


# ---------------------------------------------------------------------------
def station_proximity_components(spark: SparkSession, base_dir: str, link_km: float = 10.0) -> DataFrame:
    """Clusters of catalogue stations linked by chains of stations within ``link_km``, however long the chain."""
    (stations,) = tables(spark, base_dir, "stations")
    labels = connected_components(grid.pairs_within(stations, link_km), "station_id_a", "station_id_b")
    grouped = stations.select("station_id").join(labels.withColumnRenamed("id", "station_id"), "station_id", "left").select(
        "station_id", F.coalesce("component", "station_id").alias("component_id")
    )
    return grouped.withColumn("component_size", F.count(F.lit(1)).over(Window.partitionBy("component_id")))


def location_kmeans_regions(spark: SparkSession, base_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """K-means partition of the distinct valid location points into ``k`` service regions.

    Spark ML's k-means (k-means|| initialisation) gives the starting centres;
    Lloyd rounds then continue until no point changes cluster, so every centre
    is the mean of its points and every point sits with a nearest centre. Only
    the ``k`` centres travel to the driver each round.
    """
    from pyspark.ml.clustering import KMeans

    (locations,) = tables(spark, base_dir, "locations")
    points = valid_locations(locations).select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(features)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]

    def assign(df, cs):
        arr = F.array(*[F.struct(
            ((F.col("lat") - F.lit(a)) * (F.col("lat") - F.lit(a)) + (F.col("lon") - F.lit(b)) * (F.col("lon") - F.lit(b))).alias("d"),
            F.lit(i).alias("id"),
        ) for i, a, b in cs])
        return df.withColumn("cluster_id", F.array_min(arr)["id"])

    before, members = None, ()
    while members != before:
        before, out = members, assign(points, centres)
        rows = out.groupBy("cluster_id").agg(F.avg("lat"), F.avg("lon"), F.bit_xor(F.xxhash64("lat", "lon"))).collect()
        centres = sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)
        members = sorted((int(r[0]), r[3]) for r in rows)
    lookup = spark.createDataFrame(centres, "cluster_id int, centre_lat double, centre_lon double")
    return out.join(lookup, "cluster_id").select("lat", "lon", F.col("cluster_id").cast("int"), "centre_lat", "centre_lon")


# ---------------------------------------------------------------------------
def hourly_examples(readings: DataFrame, keep: list[str], before: list[int]) -> DataFrame:
    """Current readings with a temperature exactly one hour later, ``actual``.

    Also has ``temperature_m<h>``, the temperature exactly ``h`` hours earlier (at most 24), for each ``h`` of ``before``.
    Readings are moved once: a station's readings of ``SPAN_DAYS`` meet in one window, with those around them that they ask for.
    """
    at = F.unix_micros("datetime")
    span = lambda hours: F.floor((at + hours * HOUR_US) / (SPAN_DAYS * 24 * HOUR_US))
    spans = F.explode(F.array_distinct(F.array(span(0), span(24), span(-1)))).alias("span")
    measures = ["temperature", *keep]
    placed = readings.where("geohash IS NOT NULL AND datetime IS NOT NULL").select("geohash", at.alias("at"), span(0).alias("own"), spans, "fetched_at", "fetch_id", *measures)
    latest = F.max(F.struct("fetched_at", "fetch_id", *measures)).alias("r")
    current = placed.repartition("geohash", "span").groupBy("geohash", "span", "at", "own").agg(latest).where("r.temperature IS NOT NULL")
    current = current.select("geohash", "span", "at", "own", *[F.col(f"r.{c}").alias(c) for c in measures])
    window = Window.partitionBy("geohash", "span").orderBy("at")
    in_hours = lambda h: F.max("temperature").over(window.rangeBetween(h * HOUR_US, h * HOUR_US))
    near = current.select("*", in_hours(1).alias("actual"), *[in_hours(-h).alias(f"temperature_m{h}") for h in before])
    return near.where("span = own AND actual IS NOT NULL").withColumn("datetime", F.timestamp_micros("at")).drop("span", "own", "at")


def forecast_next_hour_temperature(spark: SparkSession, base_dir: str, split: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Predict each station's temperature one hour ahead; train before ``split``, score from it on.

    Features use only the reading itself and earlier ones: its temperature,
    the station's temperatures 1, 2, 3 and 24 hours before (filled with the
    current value when missing), the hour of day, humidity, wind and pressure.
    A linear regression learns the next-hour change.
    """
    (readings,) = tables(spark, base_dir, "readings")
    ex = settle(hourly_examples(readings, ["humidity", "wind_speed", "mslp"], [1, 2, 3, 24]), "forecast")
    hour = F.hour("datetime") + F.minute("datetime") / 60.0
    two_pi = 2 * 3.141592653589793
    feats = ex.select(
        "geohash", "datetime", "temperature", "actual",
        (F.col("actual") - F.col("temperature")).alias("label"),
        *[(F.coalesce(F.col(f"temperature_m{h}"), F.col("temperature")) - F.col("temperature")).alias(f"d{h}") for h in (1, 2, 3, 24)],
        F.sin(hour * two_pi / 24).alias("hs"), F.cos(hour * two_pi / 24).alias("hc"),
        F.coalesce(F.least(F.col("humidity"), F.lit(100)), F.lit(80)).cast("double").alias("hum"),
        F.coalesce("wind_speed", F.lit(0.0)).alias("wind"),
        F.coalesce(F.col("mslp"), F.lit(1000)).cast("double").alias("p"),
    )
    cols = ["temperature", "d1", "d2", "d3", "d24", "hs", "hc", "hum", "wind", "p"]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    cut = ts_lit(split)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(data.where(F.col("datetime") < cut))
    scored = model.transform(data.where(F.col("datetime") >= cut))
    return scored.select("geohash", "datetime", (F.col("temperature") + F.col("prediction")).alias("predicted"), "actual")


def impute_missing_humidity(spark: SparkSession, base_dir: str, holdout_month: str = "2026-03-01") -> DataFrame:
    """Fill missing humidity with each station's training median (robust to stored outliers such as 900).

    Training data are current readings with humidity outside the hold-out
    month; the hold-out readings are scored too, to measure the fill.
    """
    cur = current_readings(tables(spark, base_dir, "readings")[0], ["humidity"])
    month = F.trunc(F.to_date("datetime"), "month")
    hold = month == F.to_date(F.lit(holdout_month))
    train = cur.where(F.col("humidity").isNotNull() & ~hold)
    per_station = train.groupBy("geohash").agg(F.percentile_approx("humidity", 0.5, 10_000).alias("m"))
    overall = train.agg(F.percentile_approx("humidity", 0.5, 10_000).alias("g"))
    target = cur.where(F.col("humidity").isNull() | hold)
    filled = F.coalesce("m", "g")
    return target.join(per_station, "geohash", "left").crossJoin(overall).select(
        "geohash", "datetime", F.col("humidity").isNull().alias("was_null"),
        F.greatest(F.lit(0), F.least(F.lit(100), F.round(filled))).cast("long").alias("humidity_filled"),
    )


def reading_anomaly_model(spark: SparkSession, base_dir: str, limit: float = 5.0) -> DataFrame:
    """Score every current reading by how far it lies from its station's normal, in robust units.

    Per station and measure, the model is the median and the median absolute
    deviation (scaled to a standard deviation); a reading's score is its
    largest robust z over temperature, humidity, pressure and wind speed, and
    readings scoring above ``limit`` are flagged.
    """
    measures = ["temperature", "humidity", "mslp", "wind_speed"]
    cur = current_readings(tables(spark, base_dir, "readings")[0], measures).select("geohash", "datetime", *measures)
    med = cur.groupBy("geohash").agg(*[F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_med") for m in measures])
    dev = cur.join(med, "geohash")
    mad = dev.groupBy("geohash").agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, 10_000).alias(f"{m}_mad") for m in measures])
    model = med.join(mad, "geohash")
    scored = cur.join(model, "geohash")
    zs = [F.abs(F.col(m) - F.col(f"{m}_med")) / (F.col(f"{m}_mad") * 1.4826) for m in measures]
    zs = [F.when(F.col(f"{m}_mad") > 0, z) for m, z in zip(measures, zs)]
    score = F.greatest(*zs)
    return scored.select("geohash", "datetime", *measures, score.alias("score"), F.coalesce(score > F.lit(limit), F.lit(False)).alias("is_anomaly"))


# ---------------------------------------------------------------------------
def observations_near_remote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remote flagship: stored nearest answers, then stored history answers, both validated.

    Each distinct valid point takes its latest status-200 nearest answer; a
    valid answer names its station, whose latest valid status-200 history
    answer gives one row per reading.
    """
    nearest, history = tables(spark, base_dir, "nearest_responses", "history_responses")
    from stationlake.functions.geo import valid_point

    asked = nearest.where(valid_point("lat", "lon") & (F.col("status") == 200)).withColumn("lat", F.col("lat") + 0.0).withColumn("lon", F.col("lon") + 0.0)
    latest = asked.withColumn(
        "_k", F.row_number().over(Window.partitionBy("lat", "lon").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc()))
    ).where(F.col("_k") == 1)
    stations = P.judge_stations(latest).where(F.col("error").isNull()).select("lat", "lon", "geohash", "area")
    judged = P.judge_history(history.where(F.col("status") == 200)).where(F.col("error").isNull())
    newest = judged.withColumn(
        "_k", F.row_number().over(Window.partitionBy("geohash").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc()))
    ).where(F.col("_k") == 1)
    rows = P.history_rows(newest, ["response_id", "geohash"])
    return stations.join(rows, "geohash").select("lat", "lon", "geohash", "area", "response_id", "pos", "datetime", "temperature", "humidity")

