"""Streams that only ever append: loose answer files into bronze, and each new reading once."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import payloads as P
from stationlake.operators.readings import HOUR_US, micros
from stationlake.schemas import MEASURES
from stationlake.session import prepare, run_dir
from stationlake.sources.day_store import exists
from stationlake.sources.raw_store import empty_files, stream_loose_files
from stationlake.streaming.jobs import read_stream, run_until_idle

ANSWER_SUFFIX = ".answer"
#: Files that a batch adds to each day of bronze at most; without a limit every task would add one to every day it meets.
FILES_PER_DAY = 4


def answer_file_name(response_id: Column, geohash: Column, status: Column, fetched_at: Column) -> Column:
    """The name under which a collector drops an answer's bytes; it holds all that is known beside them.

    The station key is in URL-safe Base64, so any text of up to about 150 bytes fits a file name.
    """
    key = F.regexp_replace(F.translate(F.base64(geohash.cast("binary")), "+/", "-_"), r"[=\r\n]", "")
    return F.concat(F.concat_ws("_", response_id, status, F.unix_micros(fetched_at), key), F.lit(ANSWER_SUFFIX))


def _named_answers(files: DataFrame) -> DataFrame:
    """Bronze rows from answer files (``path``, ``length``, ``content``)."""
    name = F.split(F.regexp_extract("path", rf"([^/]*)\{ANSWER_SUFFIX}$", 1), "_", 4)
    key = F.unbase64(F.translate(name[3], "-_", "+/")).cast("string")
    fetched_at = F.timestamp_micros(name[2].cast("long"))
    return files.select(
        name[0].cast("long").alias("response_id"), key.alias("geohash"), name[1].cast("int").alias("status"), fetched_at.alias("fetched_at"),
        F.col("length").alias("n_bytes"), F.coalesce("content", F.lit(b"")).alias("body"), F.to_date(fetched_at).alias("ingest_date"),
    )


def bronze_from_files(spark: SparkSession, inbox: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Take the answer files in ``inbox`` that are new into bronze under ``state``, byte for byte.

    A collector writes a file under another name and renames it when it is
    complete; only names as :func:`answer_file_name` gives them are taken. The
    checkpoint records the files taken, so a stop and restart neither loses nor repeats one.
    Spark's file sources pass over empty files, so those are listed and kept in a
    table of their own, a row for each name.
    """
    answers = _named_answers(stream_loose_files(spark, inbox, f"*{ANSWER_SUFFIX}", files_per_batch))
    bronze, empty = os.path.join(state, "bronze"), os.path.join(state, "bronze_empty")
    by_day = answers.repartition("ingest_date", F.pmod("response_id", F.lit(FILES_PER_DAY)))
    sink = by_day.writeStream.format("parquet").partitionBy("ingest_date").option("checkpointLocation", os.path.join(state, "checkpoint"))
    run_until_idle(sink.trigger(availableNow=True).start(bronze))

    names = [(path, 0, b"") for path in empty_files(inbox, ANSWER_SUFFIX)]
    listed = _named_answers(spark.createDataFrame(names, "path string, length long, content binary"))
    if exists(spark, empty):
        listed = listed.join(spark.read.schema(answers.schema).parquet(empty), "response_id", "left_anti").select(*answers.columns)
    listed.write.mode("append").partitionBy("ingest_date").parquet(empty)
    return spark.read.schema(answers.schema).parquet(bronze).unionByName(spark.read.schema(answers.schema).parquet(empty)).select(*answers.columns)


def stream_reading_feed(spark: SparkSession, base_dir: str, state: str | None = None, forget_after: str | None = None) -> DataFrame:
    """Publish each reading once, from a delivery at most 48 hours after it was taken; published rows never change.

    Keys already published are kept in Spark's state store, so answers may arrive
    in any order and be replayed. Where answers arrive at most some time after
    they were fetched, ``forget_after`` (48 hours and that time, as an interval such as
    ``"4 days"``) lets the store forget older keys. Late deliveries are left out and
    counted per batch in ``late_deliveries`` beside the feed.
    """
    prepare(spark)
    state = state or run_dir(spark, "reading_feed")
    readings = P.parse_history(read_stream(spark, base_dir, "history_responses"), "set_aside")
    late = micros("fetched_at") - micros("datetime") > 48 * HOUR_US
    readings = readings.observe("deliveries", F.count_if(late).alias("late")).where(~late)
    if forget_after:
        readings = readings.withWatermark("datetime", forget_after)
    feed = readings.dropDuplicates(["geohash", "datetime"]).select("geohash", "datetime", "response_id", "pos", "fetched_at", *MEASURES)
    path = os.path.join(state, "feed")
    query = feed.writeStream.format("parquet").option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True).start(path)
    run_until_idle(query)
    counts = [(p.batchId, p.observedMetrics["deliveries"]["late"]) for p in query.recentProgress if "deliveries" in p.observedMetrics]
    spark.createDataFrame(counts, "batch_id long, late long").coalesce(1).write.mode("append").parquet(os.path.join(state, "late_deliveries"))
    return spark.read.schema(feed.schema).parquet(path)
