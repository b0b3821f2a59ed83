"""Loose files reach bronze byte for byte, and every reading is published once, across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from stationlake.operators import payloads as P
from stationlake.sources.tables import read_table
from stationlake.streaming import feeds

NOW = dt.datetime(2026, 3, 1, 12, 30, 15, 123457, dt.timezone.utc)


def test_files_are_taken_once_and_byte_for_byte(spark, tmp_path):
    # Made-up answers with odd keys and bodies that are no JSON.
    keys = ["004211", "5521e3", "gC1", " a/b% ", "é😀?", "", "k" * 150]
    rows = [(i, k, 200 + i, NOW + dt.timedelta(days=i), [b"", b"\xff\x00[", b"[1]"][i % 3]) for i, k in enumerate(keys)]
    table = spark.createDataFrame([r[:4] for r in rows], "response_id long, geohash string, status int, fetched_at timestamp")
    names = {r[0]: r[1] for r in table.select("response_id", feeds.answer_file_name(*map(F.col, table.columns))).collect()}
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "half.unfinished").write_bytes(b"[")

    def taken():
        got = feeds.bronze_from_files(spark, str(inbox), str(tmp_path), files_per_batch=2).collect()
        return sorted((r.response_id, r.geohash, r.status, r.fetched_at.astimezone(dt.timezone.utc), bytes(r.body), r.n_bytes, r.ingest_date) for r in got)

    want = []
    for i, k, status, at, body in rows:
        (inbox / names[i]).write_bytes(body)
        want.append((i, k, status, at, body, len(body), at.date()))
        if i % 3 == 0:
            assert taken() == want
    assert taken() == taken() == want


def test_each_reading_is_published_once(spark, sf0001, tmp_path):
    history = read_table(spark, sf0001, "history_responses")
    base, state = str(tmp_path), str(tmp_path / "state")
    parts = history.randomSplit([0.5, 0.5], 3)
    parts[0].write.parquet(f"{base}/history_responses.parquet")
    first = {tuple(r) for r in feeds.stream_reading_feed(spark, base, state).collect()}
    parts[1].unionByName(parts[0]).write.parquet(f"{base}/history_responses-2.parquet")
    feed = feeds.stream_reading_feed(spark, base, state)
    rows = [tuple(r) for r in feed.collect()]
    items = P.parse_history(history, "set_aside").withColumn("late", F.unix_micros("fetched_at") - F.unix_micros("datetime") > 48 * 3_600_000_000)
    in_time = items.where("NOT late")
    assert len(rows) == len(set(rows)) == in_time.select("geohash", "datetime").distinct().count() and first <= set(rows)
    assert feed.join(in_time, ["geohash", "datetime", "response_id", "pos"], "left_anti").count() == 0
    replayed = P.parse_history(parts[0], "set_aside").where(F.unix_micros("fetched_at") - F.unix_micros("datetime") > 48 * 3_600_000_000).count()
    assert spark.read.parquet(f"{state}/late_deliveries").agg(F.sum("late")).first()[0] == items.where("late").count() + replayed


def test_many_answer_files_make_few_bronze_files(spark, tmp_path):
    # Made-up answers of two days.
    rows = [(i, "k", 200, NOW + dt.timedelta(days=i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, "response_id long, geohash string, status int, fetched_at timestamp")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for r in table.select(feeds.answer_file_name(*map(F.col, table.columns))).collect():
        (inbox / r[0]).write_bytes(b"[1]")
    assert feeds.bronze_from_files(spark, str(inbox), str(tmp_path)).count() == 400
    assert len(list((tmp_path / "bronze").glob("ingest_date=*/*.parquet"))) <= 2 * feeds.FILES_PER_DAY
