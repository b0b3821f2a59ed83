"""Jobs over raw service answers: contract verdicts, typed rows, drift and replays."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions import contract as C
from stationlake.functions.timeparse import iso_instant, offset_minutes
from stationlake.operators import payloads as P
from stationlake.plans.common import tables
from stationlake.session import run_dir


def _ok(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == 200)


def expect_one_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-station answers checked to be a JSON array of exactly one element."""
    (nearest,) = tables(spark, base_dir, "nearest_responses")
    return P.expect_one(_ok(nearest)).select("request_id", "n_items", "item_type", "error")


def expect_some_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """History answers checked to be a non-empty JSON array, one row per element."""
    (history,) = tables(spark, base_dir, "history_responses")
    return P.expect_some(_ok(history), ["response_id"]).select("response_id", "pos", "n_items", "item_type", "error")


def parse_station_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-station answers as typed station rows with a verdict for every answer."""
    (nearest,) = tables(spark, base_dir, "nearest_responses")
    judged = P.judge_stations(_ok(nearest))
    return judged.select("request_id", "lat", "lon", "geohash", "area", "region", "country", "olson_time_zone", "error")


def parse_history_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-history answers as typed readings; one bad element rejects its whole answer."""
    (history,) = tables(spark, base_dir, "history_responses")
    return P.parse_history(history, on_error="set_aside").drop("fetched_at")


def quarantine_bad_payloads(spark: SparkSession, base_dir: str, lake: str | None = None) -> DataFrame:
    """Every rejected status-200 history answer with the first reason it fails, appended to the quarantine table; returns this run's rows."""
    (history,) = tables(spark, base_dir, "history_responses")
    judged = P.judge_history(_ok(history))
    rejected = judged.where(F.col("error").isNotNull()).select(
        "response_id", "geohash", "error", F.col("error_pos").alias("pos"), F.col("error_field").alias("field")
    )
    run = "/".join([lake or run_dir(spark, "lake"), "quarantine", "history", f"run={uuid.uuid4().hex}"])
    rejected.write.parquet(run)
    return spark.read.schema(rejected.schema).parquet(run)


def payload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per status-200 history answer: item count and the datetime text of its first and last element."""
    (history,) = tables(spark, base_dir, "history_responses")
    df = P.with_items(_ok(history))

    def dt_text(e):
        v = C.field(e, "datetime")
        return F.when(C.is_object(e) & (F.schema_of_variant(v) == "STRING"), F.variant_get(v, "$", "string"))

    return df.select(
        "response_id",
        F.size("_items").cast("int").alias("n_items"),
        dt_text(F.get(F.col("_items"), 0)).alias("first_datetime_text"),
        dt_text(F.get(F.col("_items"), F.size("_items") - 1)).alias("last_datetime_text"),
    )


def observation_time_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading time as sent, with its stated offset and its UTC instant."""
    (history,) = tables(spark, base_dir, "history_responses")
    df = P.with_items(_ok(history)).where(F.col("_items").isNotNull())
    elems = df.select("response_id", F.posexplode("_items").alias("pos", "_e"))
    v = C.field(F.col("_e"), "datetime")
    strings = elems.where(C.is_object(F.col("_e")) & (F.schema_of_variant(v) == "STRING"))
    text = F.variant_get(v, "$", "string")
    return strings.select(
        "response_id", F.col("pos").cast("int").alias("pos"), text.alias("datetime_text"),
        offset_minutes(text).alias("offset_minutes"), iso_instant(text).alias("datetime_utc"),
    )


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract violations per endpoint, field and kind over stored status-200 answers."""
    nearest, history = tables(spark, base_dir, "nearest_responses", "history_responses")
    n = P.drift_counts(P.violations(_ok(nearest), "request_id", True, C.STATION_CONTRACT), "request_id")
    h = P.drift_counts(P.violations(_ok(history), "response_id", False, C.OBSERVATION_CONTRACT), "response_id")
    return n.select(F.lit("nearest").alias("endpoint"), "*").unionByName(h.select(F.lit("history").alias("endpoint"), "*"))


def response_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of service answers by endpoint and status."""
    nearest, history = tables(spark, base_dir, "nearest_responses", "history_responses")

    def summary(df, endpoint, *key):
        return df.groupBy(F.lit(endpoint).alias("endpoint"), F.to_date("fetched_at").alias("day"), "status").agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count_distinct(*key).alias("n_keys"),
            F.sum(F.when(F.length("body") == 0, 1).otherwise(0)).cast("long").alias("n_empty_bodies"),
        )

    return summary(nearest, "nearest", F.col("lat") + 0.0, F.col("lon") + 0.0).unionByName(summary(history, "history", F.col("geohash")))


RESPONSE_STATUS_SUMMARY_SQL = """
SELECT 'nearest' AS endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS day, status, count(*) AS n_responses,
       count(DISTINCT (lat + 0.0, lon + 0.0)) AS n_keys, CAST(sum(CASE WHEN octet_length(body) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_empty_bodies
FROM nearest_responses GROUP BY ALL
UNION ALL
SELECT 'history', CAST(timezone('UTC', fetched_at) AS DATE), status, count(*), count(DISTINCT geohash),
       CAST(sum(CASE WHEN octet_length(body) = 0 THEN 1 ELSE 0 END) AS BIGINT)
FROM history_responses GROUP BY ALL"""


def payload_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """History answers that repeat an earlier answer of the same station byte for byte.

    Answers are grouped on the station key plus the SHA-256 digest and length of
    the body, so only fixed-size keys are shuffled, never the bodies themselves.
    """
    (history,) = tables(spark, base_dir, "history_responses")
    keyed = _ok(history).select("response_id", "geohash", "fetched_at", F.sha2("body", 256).alias("_h"), F.length("body").alias("_n"))
    w = Window.partitionBy("geohash", "_h", "_n")
    ordered = w.orderBy("fetched_at", "response_id")
    return (
        keyed.withColumn("_rank", F.row_number().over(ordered))
        .withColumn("first_response_id", F.first("response_id").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("n_copies", F.count(F.lit(1)).over(w))
        .where(F.col("_rank") > 1)
        .select("response_id", "geohash", "first_response_id", "n_copies")
    )


PAYLOAD_REPLAY_DEDUP_SQL = """
WITH r AS (
  SELECT response_id, geohash,
         first_value(response_id) OVER (PARTITION BY geohash, body ORDER BY fetched_at, response_id) AS first_response_id,
         count(*) OVER (PARTITION BY geohash, body) AS n_copies,
         row_number() OVER (PARTITION BY geohash, body ORDER BY fetched_at, response_id) AS k
  FROM history_responses WHERE status = 200
)
SELECT response_id, geohash, first_response_id, n_copies FROM r WHERE k > 1"""
