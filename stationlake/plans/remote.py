"""Jobs that ask the station service: station histories, nearest stations and the hourly ingest.

With a ``base_url`` requests go to the live service. Without one, recorded
answers (``history_responses``, ``nearest_responses``) stand in for it and pass
through the same code; a key's latest recorded answer is the service's answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import layers as L
from stationlake.operators import payloads as P
from stationlake.operators import registry as R
from stationlake.plans.common import tables
from stationlake.schemas import TABLES
from stationlake.session import prepare, run_dir
from stationlake.sources import fetch
from stationlake.sources.day_store import exists, merge_silver
from stationlake.sources.tables import read_table, table_path


def _recorded(answers: DataFrame, response_id: str):
    """A transport over the latest answer of each ``path``."""
    latest = F.max(F.struct("fetched_at", F.col(response_id).alias("response_id"), "status", "body")).alias("a")
    return fetch.recorded_transport(answers.groupBy("path").agg(latest).select("path", "a.*"), run_dir(answers.sparkSession, "recorded"))


def _history_transport(spark: SparkSession, base_dir: str, base_url: str | None):
    if base_url:
        return fetch.http_transport(base_url)
    (history,) = tables(spark, base_dir, "history_responses")
    return _recorded(history.withColumn("path", fetch.history_path(F.col("geohash"))), "response_id")


def fetch_station_histories(spark: SparkSession, base_dir: str, base_url: str | None = None, log: str | None = None) -> DataFrame:
    """One history request per distinct station key the registry points at, with the raw answer."""
    (registry,) = tables(spark, base_dir, "registry")
    answers = fetch.fetch_histories(R.station_keys(registry), _history_transport(spark, base_dir, base_url), log or run_dir(spark, "answers"))
    return answers.select("geohash", "status", "body", "fetched_at")


def fetch_nearest_stations(spark: SparkSession, base_dir: str, base_url: str | None = None, log: str | None = None) -> DataFrame:
    """One nearest-station request per distinct valid location point, with the raw answer."""
    locations, nearest = tables(spark, base_dir, "locations", "nearest_responses")
    path = fetch.nearest_path(F.col("lat") + 0.0, F.col("lon") + 0.0)
    transport = fetch.http_transport(base_url) if base_url else _recorded(nearest.withColumn("path", path), "request_id")
    return fetch.fetch_nearest(locations, transport, log or run_dir(spark, "answers")).select("lat", "lon", "status", "body", "fetched_at")


def ingest_keys(spark: SparkSession, keys: DataFrame, make_transport, lake: str, run: int = 0) -> DataFrame:
    """Ask the service for every station key, land the answers and report how each key fared.

    Answers go to ``bronze`` unchanged whatever their status, readings of valid ones into
    ``silver``, both under ``lake``. ``run`` numbers the runs into one lake; a run
    that broke off is started again with its number and asks only for what is missing.

    Returns per key ``response_id, status, fetched_at``, ``outcome`` (no_answer,
    http_error, invalid or landed), ``n_readings`` and ``newest_datetime``. A key's
    failure leaves all other keys as they are.
    """
    folder = os.path.join(lake, "runs", f"{run:012d}")
    answers = fetch.fetch_histories(keys, make_transport, os.path.join(folder, "answers"))
    landed = L.bronze(answers.where("status IS NOT NULL"))
    landed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(os.path.join(lake, "bronze", f"run={run}"))
    merge_silver(spark, lake, landed, run)

    judged = P.judge_history(answers.where(F.col("status").between(200, 299)))
    times = P.history_rows(judged, ["geohash"]).groupBy("geohash").agg(F.count(F.lit(1)).alias("n_readings"), F.max("datetime").alias("newest_datetime"))
    verdicts = judged.select("geohash", F.col("error").isNull().alias("valid")).join(times, "geohash", "left")
    outcome = F.when(F.col("status").isNull(), "no_answer").when(~F.col("status").between(200, 299), "http_error").when(F.col("valid"), "landed").otherwise("invalid")
    return answers.join(verdicts, "geohash", "left").select(
        "geohash", "response_id", "status", "fetched_at", outcome.alias("outcome"), F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"), "newest_datetime"
    )


def hourly_ingest_run(spark: SparkSession, base_dir: str, base_url: str | None = None, lake: str | None = None, run: int = 0) -> DataFrame:
    """One production ingest of every station key in the registry; a missing registry counts as empty."""
    prepare(spark)
    known = exists(spark, table_path(base_dir, "registry"))
    registry = read_table(spark, base_dir, "registry") if known else spark.createDataFrame([], TABLES["registry"])
    return ingest_keys(spark, R.station_keys(registry), _history_transport(spark, base_dir, base_url), lake or run_dir(spark, "lake"), run)
