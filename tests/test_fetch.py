"""Requests are sent once, failures show, and an ingest run reports every key."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationlake.operators import payloads as P
from stationlake.plans import remote
from stationlake.session import run_dir
from stationlake.sources import fetch
from stationlake.sources.tables import read_table

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
KEYS = ["gc1", "5521e3", "a/b c", "50%~*", "é", "", "late"]


def counting(asked: str, break_at: str | None = None):
    """A made-up service that notes each request in a file and may break down at one of them."""

    def make():
        def ask(paths):
            out = []
            for path in paths:
                if path == break_at:
                    raise ConnectionError("made-up breakdown")
                with open(asked, "a") as notes:
                    notes.write(path + "\n")
                code = {"gc1": 401, "late": None}.get(path.rsplit("/", 1)[1], 200)
                out.append(code and fetch.Answer(code, path.encode(), len(path), NOW))
            return out

        return ask

    return make


def keys(spark, names=KEYS):
    return spark.createDataFrame([(k,) for k in [*names, *names, None]], "geohash string")


def test_each_key_is_asked_for_once(spark, tmp_path):
    asked, log = str(tmp_path / "asked"), run_dir(spark, "answers")
    answers = fetch.fetch_histories(keys(spark), counting(asked), log)
    got = {r.geohash: (r.status, r.body and bytes(r.body).decode()) for r in answers.collect()}
    root = fetch.HISTORY_PATH
    assert answers.count() == len(KEYS) and got == {
        "gc1": (401, root + "gc1"), "5521e3": (200, root + "5521e3"), "a/b c": (200, root + "a%2Fb%20c"), "50%~*": (200, root + "50%25~%2A"),
        "é": (200, root + "%C3%A9"), "": (200, root), "late": (None, None),
    }
    again = fetch.fetch_histories(keys(spark, [*KEYS, "new"]), counting(asked), log)
    assert again.count() == len(KEYS) + 1
    lines = open(asked).read().splitlines()
    assert len(lines) == len(set(lines)) == len(KEYS) + 1


def test_a_broken_run_goes_on_where_it_stopped(spark, tmp_path):
    names, log = [f"k{i:03d}" for i in range(100)], run_dir(spark, "answers")
    requests = keys(spark, names).where("geohash IS NOT NULL").withColumn("path", fetch.history_path(F.col("geohash"))).distinct()
    with pytest.raises(Exception, match="made-up breakdown"):
        fetch.answer_once(requests, counting(str(tmp_path / "a"), fetch.HISTORY_PATH + "k057"), log, partitions=1, chunk=10)
    assert fetch.answer_once(requests, counting(str(tmp_path / "b")), log, partitions=1, chunk=10).count() == 100
    first, second = [open(tmp_path / x).read().split() for x in "ab"]
    assert len(first) == 57 and len(second) == 50


def test_failed_answers_end_the_job_or_are_set_aside(spark, tmp_path):
    answers = fetch.fetch_histories(keys(spark), counting(str(tmp_path / "asked")), run_dir(spark, "answers"))
    with pytest.raises(Exception, match="no success for .*: status"):
        fetch.succeeded(answers).count()
    assert fetch.succeeded(answers, "set_aside").count() == len(KEYS) - 2
    with pytest.raises(ValueError):
        fetch.succeeded(answers, "ignore")


def test_one_invalid_answer_ends_a_parse_even_if_no_column_is_used(spark):
    good = '[{"datetime":"2026-01-01T00:00:00Z","humidity":80,"mslp":1000,"pressure_tendency":"R","temperature":1.5,"visibility":1,"weather_code":1,"wind_direction":"N","wind_gust":null,"wind_speed":2}]'
    rows = [(1, "a", 200, good.encode(), NOW), (2, "b", 200, b"[]", NOW), (3, "c", 500, b"", NOW)]
    answers = spark.createDataFrame(rows, "response_id long, geohash string, status int, body binary, fetched_at timestamp")
    assert P.parse_history(answers.where("response_id = 1")).count() == 1
    for bad, message in ((2, "not valid: bad_count"), (3, "has status 500")):
        with pytest.raises(Exception, match=message):
            P.parse_history(answers.where(F.col("response_id").isin(1, bad))).count()
    assert [r.geohash for r in P.parse_history(answers, "set_aside").collect()] == ["a"]


def test_ingest_reports_every_key(spark, tmp_path):
    item = '{"datetime":"2026-01-01T0%d:00:00Z","humidity":80,"mslp":1000,"pressure_tendency":"R","temperature":1.5,"visibility":1,"weather_code":1,"wind_direction":"N","wind_gust":null,"wind_speed":2}'
    body = f"[{item % 1},{item % 3},{item % 2}]".encode()
    early = NOW - dt.timedelta(hours=1)
    rows = [(1, "good", 200, body, NOW), (2, "now bad", 200, body, early), (3, "now bad", 500, b"", NOW), (4, "broken", 200, b"[{}]", NOW), (5, "tie", 200, b"[", NOW), (6, "tie", 200, body, NOW), (7, "not asked", 200, body, NOW)]
    base = str(tmp_path)
    spark.createDataFrame(rows, "response_id long, geohash string, status int, body binary, fetched_at timestamp").write.parquet(f"{base}/history_responses.parquet")
    assert remote.hourly_ingest_run(spark, base).count() == 0  # no registry yet
    meta = "struct<geohash:string,area:string,region:string,country:string,olson_time_zone:string>"
    registry = keys(spark, ["good", "now bad", "broken", "tie", "unknown"])
    registry.select(F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"), F.lit(None).cast("double").alias("long"), F.struct("geohash", *[F.lit(None).cast("string").alias(c) for c in ("area", "region", "country", "olson_time_zone")]).cast(meta).alias("station_meta"), F.lit(None).cast("timestamp").alias("added_to_registry")).write.parquet(f"{base}/registry.parquet")
    lake = run_dir(spark, "lake")
    got = {r.geohash: (r.response_id, r.status, r.outcome, r.n_readings, r.newest_datetime and r.newest_datetime.hour) for r in remote.hourly_ingest_run(spark, base, lake=lake).collect()}
    assert got == {"good": (1, 200, "landed", 3, 3), "now bad": (3, 500, "http_error", 0, None), "broken": (4, 200, "invalid", 0, None), "tie": (6, 200, "landed", 3, 3), "unknown": (None, None, "no_answer", 0, None)}
    bronze = {r.response_id: bytes(r.body) for r in spark.read.parquet(os.path.join(lake, "bronze")).collect()}
    assert bronze == {r[0]: r[3] for r in rows if r[0] in (1, 3, 4, 6)}
    assert spark.read.parquet(os.path.join(lake, "silver")).groupBy("geohash").count().count() == 2


def test_recorded_answers_stand_in_for_the_service(spark, sf0001):
    answers = remote.fetch_nearest_stations(spark, sf0001)
    recorded = read_table(spark, sf0001, "nearest_responses").where("lat = lat + 0").select("body").distinct()
    assert answers.select("lat", "lon").distinct().count() == answers.count() > 0
    assert answers.where("status IS NOT NULL").count() > 0 and answers.where("status IS NOT NULL").join(recorded, "body", "left_anti").count() == 0


def test_recorded_answers_need_few_reads_and_files(spark):
    # Made-up answers.
    answers = spark.range(3000).select(F.format_string("/p%05d", "id").alias("path"), F.col("id").alias("response_id"), F.lit(200).alias("status"), F.col("id").cast("string").cast("binary").alias("body"), F.lit(NOW).alias("fetched_at"))
    transport, log = fetch.recorded_transport(answers, run_dir(spark, "recorded")), run_dir(spark, "answers")
    got = fetch.answer_once(answers.select("path"), transport, log)
    assert sorted((r.path, bytes(r.body)) for r in got.collect()) == [(f"/p{i:05d}", str(i).encode()) for i in range(3000)]
    assert len(got.inputFiles()) <= 2 * transport.partitions
