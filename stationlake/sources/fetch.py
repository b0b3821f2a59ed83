"""Requests to the station service from inside Spark tasks, each sent once.

The network is an argument. A *transport factory* is a picklable callable that
makes a transport for one task; a transport takes a list of request paths and
returns an :class:`Answer` for each, or None where the service gave none. The number of
partitions bounds how many requests run at a time.

Answers go to a log in the shared folder, a small file for every few requests,
before anything reads them. A task that is retried skips the files it finds, and
a job that is started again skips all logged requests. The table returned is
the log, so no later action asks the service again.
"""

from __future__ import annotations

import datetime as _dt
import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.geo import valid_point
from stationlake.operators.payloads import require
from stationlake.sources.raw_store import open_store

# The station service's endpoints.
HISTORY_PATH, NEAREST_PATH = "/observation-land/1/", "/observation-land/1/nearest"
LOG_SCHEMA = "path string, response_id long, status int, body binary, fetched_at timestamp"
_LOG = pa.schema([("path", pa.string()), ("response_id", pa.int64()), ("status", pa.int32()), ("body", pa.binary()), ("fetched_at", pa.timestamp("us", tz="UTC"))])


#: Requests at a time and requests to a log file, unless the transport names its own ``partitions`` and ``chunk``.
PARTITIONS, CHUNK = 8, 20
#: Recorded answers are asked for so many at a time and stored in row groups of so many bytes.
RECORDED_CHUNK, RECORDED_GROUP = 2000, 1 << 20


class Answer(NamedTuple):
    status: int
    body: bytes
    response_id: int
    fetched_at: _dt.datetime


Transport = Callable[[list[str]], list[Answer | None]]


def http_transport(base_url: str, key_env: str = "STATION_SERVICE_API_KEY", timeout: float = 30.0) -> Callable[[], Transport]:
    """The live service; tasks read the API key from their own environment, so no plan or table holds it."""

    def ask(path: str) -> Answer | None:
        request = urllib.request.Request(base_url.rstrip("/") + path, headers={"apikey": os.environ.get(key_env, "")})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                status, body = reply.status, reply.read()
        except urllib.error.HTTPError as refused:
            status, body = refused.code, refused.read()
        except OSError:  # no connection, or none in time
            return None
        return Answer(status, body, uuid.uuid4().int >> 65, _dt.datetime.now(_dt.timezone.utc))

    return lambda: lambda paths: [ask(path) for path in paths]


def recorded_transport(answers: DataFrame, folder: str) -> Callable[[], Transport]:
    """Stands in for the service with recorded ``answers`` (columns of the log, one row per ``path``).

    They are stored in ``folder`` in the order of their paths and in small row groups, so a task reads only the
    parts it asks for. Nothing here needs sparing, so requests go in larger portions and from as many tasks as a shuffle has.
    """
    ordered = answers.select(*_LOG.names).repartitionByRange("path").sortWithinPartitions("path")
    ordered.write.option("parquet.block.size", RECORDED_GROUP).parquet(folder)

    def make() -> Transport:
        store, root = open_store(folder)
        recorded = ds.dataset(root, schema=_LOG, filesystem=store, format="parquet")

        def ask(paths: list[str]) -> list[Answer | None]:
            path = ds.field("path")
            found = recorded.to_table(filter=(path >= min(paths)) & (path <= max(paths)) & path.isin(paths)).to_pylist()
            known = {row.pop("path"): Answer(**row) for row in found}
            return [known.get(path) for path in paths]

        return ask

    make.partitions = int(answers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    make.chunk = RECORDED_CHUNK
    return make


def history_path(geohash: Column) -> Column:
    """The request path of a station key, percent-encoded as one path segment."""
    encoded = F.url_encode(geohash)
    for form, plain in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(plain))
    return F.concat(F.lit(HISTORY_PATH), encoded)


def nearest_path(lat: Column, lon: Column) -> Column:
    return F.concat(F.lit(NEAREST_PATH + "?lat="), lat.cast("string"), F.lit("&lon="), lon.cast("string"))


def _log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log)


def answer_once(requests: DataFrame, make_transport: Callable[[], Transport], log: str, partitions: int | None = None, chunk: int | None = None) -> DataFrame:
    """``requests`` with the service's answer to their ``path``: ``response_id, status, body, fetched_at``.

    Each distinct path without an answer in ``log`` is asked for once; all columns are
    null where the service gives none. A task lost half-way repeats at most the
    ``chunk`` requests it had under way.
    """
    spark = requests.sparkSession
    partitions = partitions or getattr(make_transport, "partitions", PARTITIONS)
    chunk = chunk or getattr(make_transport, "chunk", CHUNK)
    store, root = open_store(log)
    store.create_dir(root)
    run = f"{log}/{uuid.uuid4().hex}"
    store.create_dir(f"{root}/{run.rsplit('/', 1)[1]}")
    new = requests.select("path").distinct().join(_log(spark, log).select("path"), "path", "left_anti")
    ordered = new.repartitionByRange(partitions, "path").sortWithinPartitions("path")

    def ask(batches):
        transport, (files, folder) = make_transport(), open_store(run)
        part, done, paths = TaskContext.get().partitionId(), 0, []

        def send(some: list[str]) -> None:
            name = f"{part:05d}-{done:09d}.parquet"
            if files.get_file_info(f"{folder}/{name}").type == fs.FileType.NotFound:
                rows = [{"path": path, **(answer._asdict() if answer else {})} for path, answer in zip(some, transport(some))]
                unfinished = f"{folder}/_{uuid.uuid4().hex}"
                pq.write_table(pa.Table.from_pylist(rows, _LOG), unfinished, filesystem=files)
                files.move(unfinished, f"{folder}/{name}")

        for batch in batches:
            paths += batch.column("path").to_pylist()
            while len(paths) >= chunk:
                send(paths[:chunk])
                paths, done = paths[chunk:], done + 1
        if paths:
            send(paths)
        yield pa.record_batch({"chunks": pa.array([done], pa.int64())})

    ordered.mapInArrow(ask, "chunks long").agg(F.sum("chunks")).collect()
    return requests.join(_log(spark, log), "path")


def succeeded(answers: DataFrame, on_error: str = "fail") -> DataFrame:
    """Answers with a status from 200 to 299; with ``fail``, any other answer ends the job."""
    good = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    if on_error == "fail":
        return require(answers, good, F.concat(F.lit("no success for "), "path", F.lit(": status "), F.coalesce(F.col("status").cast("string"), F.lit("missing"))))
    if on_error != "set_aside":
        raise ValueError(f"on_error must be 'fail' or 'set_aside', not {on_error!r}")
    return answers.where(good)


def fetch_histories(keys: DataFrame, make_transport: Callable[[], Transport], log: str, partitions: int | None = None) -> DataFrame:
    """The raw history answer for every distinct station key (``geohash``)."""
    distinct = keys.select("geohash").where("geohash IS NOT NULL").distinct()
    return answer_once(distinct.withColumn("path", history_path(F.col("geohash"))), make_transport, log, partitions)


def fetch_nearest(points: DataFrame, make_transport: Callable[[], Transport], log: str, partitions: int | None = None) -> DataFrame:
    """The raw nearest-station answer for every distinct valid point (``lat``, ``lon``)."""
    distinct = points.where(valid_point("lat", "lon")).select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).distinct()
    return answer_once(distinct.withColumn("path", nearest_path(F.col("lat"), F.col("lon"))), make_transport, log, partitions)
