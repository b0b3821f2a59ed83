import gzip
import hashlib
import os

from pyspark.sql import functions as F

from stationlake.llm import web_archive as wa
from stationlake.llm.stores import open_store

SHARED = "same page é " * 100
ROWS = [
    (1, "http://a.example/1", SHARED, "x"),
    (2, "http://a.example/2", SHARED, "x"),
    (9, None, SHARED, "x"),
    (3, "http://a.example/3", "short", "x"),
    (4, "http://a.example/4", "short", "x"),
    (5, "http://a.example/5", None, "x"),
    (6, "http://a.example/\r\nHost: 6", "own text\r\n\r\n" * 5000, "x"),
    (7, "", "", "x"),
    (None, "http://a.example/8", "no id", "x"),
]


def archive(spark, rows=ROWS):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    return wa.write_archive(pages)


def test_round_trip(spark):
    folder = archive(spark)
    got = {r.page_id: r for r in wa.read_records(wa.read_index(spark, folder), folder).collect()}
    assert len(got) == len(ROWS)
    for page_id, _, html, _ in ROWS:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)


def test_selected_records_and_plain_gzip(spark):
    folder = archive(spark)
    index = wa.read_index(spark, folder)
    assert [r.page_id for r in wa.read_records(index.where(F.col("url").endswith("/3")), folder).collect()] == [3]
    _, path = open_store(folder)
    text = b"".join(gzip.open(f"{path}/{n}").read() for n in os.listdir(path) if n.endswith(".gz"))
    assert text.count(b"WARC/1.1\r\n") == len(ROWS)


def test_no_pages(spark):
    folder = archive(spark, [])
    assert wa.read_records(wa.read_index(spark, folder), folder).count() == 0
