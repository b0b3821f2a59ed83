"""Web pages in WARC files with an index of every record, read back by byte range.

Each record is a gzip member of its own. The index, a table, holds the file,
offset and length of every record with its URL and payload digest, so a reader
selects rows there first and then fetches only those bytes, in few large reads.

Pages with equal payloads are stored once; the others are ``revisit`` records
that refer to it. Tasks write files under names of their own and report them
through the index, so files of failed attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.stores import merged_ranges, new_folder, open_store
from stationlake.llm.tables import read_corpus
from stationlake.session import settle

SMALLEST_REVISIT = 1000
SALTS = 32
READ_TASK_BYTES = 128 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset long, length long, url string, payload_digest string, record_type string, page_id long"


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its digest and, for a repeated payload, the page it ``refers_to``.

    Of the pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes the
    largest ``page_id`` holds the payload. A null html is an empty payload.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    large = F.octet_length("payload") >= SMALLEST_REVISIT
    repeated = settle(
        rows.where(large & F.col("page_id").isNotNull()).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "web_archive",
    )
    # A payload that many pages share is spread over all salts, so no task gets all its pages.
    holders = repeated.select(F.col("payload_digest").alias("key"), "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    page = F.coalesce("page_id", F.lit(-1))
    keyed = rows.withColumn("key", F.when(large, F.col("payload_digest")).otherwise(page.cast("string"))).withColumn("salt", F.pmod(F.xxhash64(page), F.lit(SALTS)).cast("int"))
    refers_to = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))
    return keyed.join(holders, ["key", "salt"], "left").select("page_id", "url", "payload", "payload_digest", refers_to.alias("refers_to"))


def _page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else int(page_id)}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed WARC/1.1 record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_page_uri(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_page_uri(refers_to)}", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of :func:`warc_record`; a stored payload must have the digest that its header states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda uri: int(uri[len("<urn:x-page:") : -1]) if uri and uri != _page_uri(None) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": payload if stored else None,
    }


def _write_batches(folder: str):
    def run(batches: Iterator) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                store, path = open_store(f"{folder}/{name}")
                out = store.open_output_stream(path, compression=None)
            index = []
            for page_id, url, payload, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "payload_digest", "refers_to"))):
                page_id, url, digest, refers_to = page_id.as_py(), url.as_py(), digest.as_py(), refers_to.as_py()
                member = gzip.compress(warc_record(page_id, url, payload.as_py(), digest, refers_to), compresslevel=1, mtime=0)
                out.write(member)
                index.append((name, offset, len(member), url, digest, "response" if refers_to is None else "revisit", page_id))
                offset += len(member)
            if index:
                columns = list(zip(*index))
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in _INDEX.split(", ")])
        if out is not None:
            out.close()

    return run


def write_archive(pages: DataFrame, folder: str | None = None) -> str:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the folder with files and ``index``."""
    folder = folder or new_folder(pages.sparkSession, "web_archive")
    plan_records(pages).mapInArrow(_write_batches(folder), _INDEX).write.parquet(f"{folder}/index")
    return folder


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's file, offset, length, URL, digest, type and page."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _read_batches(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                store, path = open_store(f"{folder}/{name}")
                with store.open_input_file(path) as file:
                    ranges, at = list(zip(rows["offset"].tolist(), rows["length"].tolist())), 0
                    for offset, length, count in merged_ranges(ranges):
                        block = file.read_at(length, offset)
                        found = [parse_record(zlib.decompress(block[a - offset : a - offset + n], 31)) for a, n in ranges[at : at + count]]
                        at += count
                        yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that the given rows of the index name, neighbours in one read."""
    tasks = 1 + int(index.agg(F.sum("length")).first()[0] or 0) // READ_TASK_BYTES
    tasks = max(tasks, index.sparkSession.sparkContext.defaultParallelism)
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ordered.mapInPandas(_read_batches(folder), schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, digest and record type of every page, as read back from its archive."""
    folder = write_archive(read_corpus(spark, base_dir, "pages"))
    return read_records(read_index(spark, folder), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
