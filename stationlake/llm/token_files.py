"""Token ids in files of independent zstandard frames with a seek table.

A file holds one frame for each document, so a reader decompresses only the
documents it wants. After the frames come two skippable frames, which any
zstandard decoder passes over: the documents' ids, then the seek table of the
public seekable format (compressed size, plain size and checksum of each
frame, with a footer that readers find from the end of the file). Ids are
little-endian unsigned 32-bit integers.

Tasks write files under names of their own and report them; only files of
tasks that succeeded get into the index, so a retried task leaves no trace.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.stores import merged_ranges, new_folder, open_store
from stationlake.llm.tables import read_corpus
from stationlake.llm.tokens import default_tokenizer, with_end, worker_tokenizer
from stationlake.llm.words import portions

# Numbers of the zstandard seekable format: skippable frames, the seek table's frame, its footer.
_IDS_FRAME, _TABLE_FRAME, _FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def file_tail(doc_ids: np.ndarray, entries: np.ndarray) -> bytes:
    """The documents' ids and the seek table, as they follow the frames."""
    ids = doc_ids.astype("<i8").tobytes()
    table = entries.tobytes() + struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, _FOOTER)
    return struct.pack("<II", _IDS_FRAME, len(ids)) + ids + struct.pack("<II", _TABLE_FRAME, len(table)) + table


def read_tail(file) -> tuple[np.ndarray, np.ndarray]:
    """The documents' ids and the seek table of an open file."""
    size = file.size()
    count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _FOOTER or flags != _HAS_CHECKSUMS:
        raise ValueError("not a token file: its seek table is missing")
    table = 9 + count * _ENTRY.itemsize
    tail = file.read_at(table + 8 + 8 * count, size - table - 8 - 8 * count)
    return np.frombuffer(tail, "<i8", count), np.frombuffer(tail, _ENTRY, count, 8 * count + 8)


def _write_batches(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.zst"
        encoder, compressor = worker_tokenizer(tokenizer), zstandard.ZstdCompressor(level=1)
        store, path = open_store(f"{folder}/{name}")
        ids, entries, out = [np.zeros(0, np.int64)], [], None
        for batch in batches:
            for rows in portions(batch, "text", 8 << 20):
                out = out or store.open_output_stream(path, compression=None)
                tokens, bounds = with_end(*encoder.encode(rows.column("text")), end_id)
                raw = memoryview(tokens.astype("<u4").tobytes())
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    frame = compressor.compress(raw[4 * a : 4 * b])
                    out.write(frame)
                    entries.append((len(frame), 4 * (b - a), _checksum(raw[4 * a : 4 * b])))
                ids.append(rows.column("doc_id").to_numpy())
        if out:
            table = np.array(entries, _ENTRY)
            out.write(file_tail(np.concatenate(ids), table))
            out.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "file": [name], "n_tokens": pa.array([int(table["plain"].sum(dtype=np.int64)) // 4], pa.int64())})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 1, folder: str | None = None) -> str:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order; returns the folder.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, rows
    without ``doc_id`` have no place in the order and are left out, and
    repeated ids stand next to each other. The folder holds the data files and
    ``index``, a table of the files in order with their first token's position.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token_files")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_batches(folder, tokenizer, end_id), "part int, file string, n_tokens long").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/index")
    return folder


def _read_files(folder: str, wanted: list[int] | None, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.itertuples():
                store, path = open_store(f"{folder}/{row.file}")
                with store.open_input_file(path) as file:
                    ids, table = read_tail(file)
                    ends = np.cumsum(table["packed"], dtype=np.int64)
                    firsts = row.first_token + np.cumsum(table["plain"] // 4, dtype=np.int64) - table["plain"] // 4
                    chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
                    ranges = [(int(ends[i]) - int(table["packed"][i]), int(table["packed"][i])) for i in chosen]
                    at = 0
                    for offset, length, count in merged_ranges(ranges):
                        block, found = file.read_at(length, offset), []
                        for i, (start, size) in zip(chosen[at : at + count], ranges[at : at + count]):
                            raw = decompressor.decompress(block[start - offset : start - offset + size], int(table["plain"][i]))
                            if _checksum(raw) != table["checksum"][i]:
                                raise ValueError(f"document {ids[i]} in {row.file} is damaged")
                            found.append((ids[i], firsts[i], len(raw) // 4, zlib.crc32(raw), np.frombuffer(raw, "<i4") if keep_ids else None))
                        at += count
                        yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``, with every frame's checksum verified.

    With ``doc_ids`` only those documents' frames are read; without
    ``keep_ids`` the column ``ids`` is null.
    """
    files = spark.read.parquet(f"{folder}/index")
    dealt = files.repartition(max(1, files.count()), "file")
    return dealt.mapInPandas(_read_files(folder, doc_ids, keep_ids), "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from token files."""
    folder = write_token_files(read_corpus(spark, base_dir, "documents"), default_tokenizer())
    return read_token_files(spark, folder, keep_ids=False).drop("ids")
