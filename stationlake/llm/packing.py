"""Packing of tokenised documents into sequences of fixed length by length patterns.

The plan depends on the histogram of piece lengths alone, which has at most as
many entries as a sequence has tokens. Patterns of a few rounded lengths that
fill a sequence are enumerated; a non-negative least-squares fit finds how
often each must repeat to use up the histogram (Krell et al., "Efficient
Sequence Packing without Cross-contamination"). Rounded-down repeats are
packed with real lengths, and what remains goes best-fit into the room left
over and into new sequences. Spark then numbers the pieces of each length and
looks up their places, and puts the ids of each sequence together; no task sees
more than its share of the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.tables import read_corpus
from stationlake.llm.tokens import default_tokenizer, with_end, worker_tokenizer
from stationlake.llm.words import portions
from stationlake.session import settle

SEQUENCE_TOKENS = 4096
PATTERN_BINS, PATTERN_PIECES = 64, 4
#: A pattern is used while it leaves at most this part of a sequence empty; best fit does the rest.
MOST_WASTE = 1024
PIECES_PER_TASK = 200_000
#: Built sequences that a task unpacks together: bounds its memory.
SEQUENCES_AT_ONCE = 512


def length_patterns(total: int, most: int, largest: int | None = None) -> Iterator[tuple[int, ...]]:
    """Every way to write ``total`` as at most ``most`` positive parts, largest part first."""
    if total == 0:
        yield ()
    elif most > 0:
        for part in range(min(total, largest or total), 0, -1):
            if part * most >= total:
                for rest in length_patterns(total - part, most - 1, part):
                    yield (part, *rest)


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` that minimises ``|patterns @ x - wanted|`` (Lawson and Hanson's active sets)."""
    x, active = np.zeros(patterns.shape[1]), np.zeros(patterns.shape[1], bool)
    for _ in range(3 * patterns.shape[1]):
        gain = patterns.T @ (wanted - patterns @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-8 * max(1.0, np.abs(wanted).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(patterns[:, active], wanted, rcond=None)[0]
            if (trial[active] > 0).all():
                break
            low = active & (trial <= 0)
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                return x
        x = trial
    return x


class _Plan:
    """Groups of equal sequences: how many there are, what they hold as ``(length, repeats)``, by the room left in them."""

    def __init__(self, size: int):
        self.size, self.groups, self.rooms = size, defaultdict(list), []

    def add(self, room: int, count: int, content: tuple) -> None:
        if count:
            if not self.groups[room]:
                insort(self.rooms, room)
            self.groups[room].append((count, content))

    def _take(self, length: int) -> tuple[int, int, tuple] | None:
        """The group with the least room for ``length``."""
        i = bisect_left(self.rooms, length)
        if i == len(self.rooms):
            return None
        room = self.rooms[i]
        count, content = self.groups[room].pop()
        if not self.groups[room]:
            self.rooms.pop(i)
        return room, count, content

    def best_fit(self, length: int, pieces: int) -> None:
        """Place ``pieces`` pieces of ``length``, each where the least room is left."""
        while pieces:
            room, count, content = self._take(length) or (self.size, pieces, ())
            each = room // length
            full = min(count, pieces // each)
            self.add(room - each * length, full, (*content, (length, each)))
            pieces -= full * each
            if full < count:
                if 0 < pieces < each:
                    self.add(room - pieces * length, 1, (*content, (length, pieces)))
                    pieces, full = 0, full + 1
                if content:
                    self.add(room, count - full, content)


def packing_plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    Rows are ``(length, from, until, sequence, repeats, offset)``: piece ``i``
    of that length, ``from <= i < until``, is the ``(i - from) % repeats``-th of
    its run in sequence ``sequence + (i - from) // repeats``, and the run starts
    at ``offset``.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    plan = _Plan(size)
    width = -(-size // PATTERN_BINS)
    bins = -(-size // width)
    wanted = np.zeros(bins)
    for n, c in left.items():
        wanted[(n - 1) // width] += c
    patterns = list(length_patterns(size // width, PATTERN_PIECES))
    matrix = np.zeros((bins, len(patterns)))
    for j, pattern in enumerate(patterns):
        for part in pattern:
            matrix[part - 1, j] += 1
    lengths = sorted(left)
    for pattern, repeats in zip(patterns, np.floor(fit_repeats(matrix, wanted) + 1e-6).astype(int).tolist()):
        while repeats > 0:
            room, need = size, Counter()
            for i, part in enumerate(pattern):  # the longest piece of each bin, and for the last the longest that fits the room
                last = i == len(pattern) - 1
                end = bisect_right(lengths, room if last else part * width)
                choice = next((n for n in reversed(lengths[:end]) if left[n] > need[n]), 0)
                if not last and choice <= (part - 1) * width:
                    break
                need[choice] += 1
                room -= choice
            if need.total() < len(pattern) or need[0] or room > size // MOST_WASTE:
                break
            del need[0]
            count = min(repeats, *(left[n] // k for n, k in need.items()))
            plan.add(room, count, tuple(need.items()))
            for n, k in need.items():
                left[n] -= k * count
                if not left[n]:
                    lengths.remove(n)
            repeats -= count
    for n in sorted(left, reverse=True):
        plan.best_fit(n, left[n])

    rows, used, sequence = [], defaultdict(int), 0
    for room in plan.rooms:
        for count, content in plan.groups[room]:
            offset = 0
            for length, repeats in content:
                rows.append((length, used[length], used[length] + count * repeats, sequence, repeats, offset))
                used[length] += count * repeats
                offset += length * repeats
            sequence += count
    return rows


def _piece_batches(tokenizer: str, end_id: int, size: int, keep_ids: bool, narrow: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        for batch in batches:
            for part in portions(batch, "text", 2 << 20):
                ids, bounds = with_end(*encoder.encode(part.column("text")), end_id)
                count = -(-np.diff(bounds) // size)
                row = np.repeat(np.arange(len(count)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = bounds[row] + piece * size
                end = np.minimum(begin + size, bounds[row + 1])
                raw = ids.astype("<u4").tobytes()
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * size, pa.int64()),
                    "length": pa.array(end - begin, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64()),
                }
                if keep_ids:
                    offsets = pa.array(np.append(begin, end[-1:] if len(end) else 0), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.uint16).view(np.int16) if narrow else ids.astype(np.int32)))
                yield pa.record_batch(columns)

    return run


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS, keep_ids: bool = False, narrow: bool = False) -> DataFrame:
    """Documents as token pieces: only those of more than ``size`` ids (end id included) are cut.

    With ``narrow``, ids take two bytes each: those from 32,768 on appear less 65,536.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + f", ids array<{'smallint' if narrow else 'int'}>" * keep_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_piece_batches(tokenizer, end_id, size, keep_ids, narrow), schema)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces``, by its ``length``, a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are filled from offset 0 without gaps. ``pieces`` must be a
    stored table, because it is read twice.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = spark.createDataFrame(packing_plan(histogram, size), "length long, first long, until long, sequence long, repeats long, begin long")
    tasks = 16 + sum(histogram.values()) // PIECES_PER_TASK
    key = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(tasks)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1
    numbered = dealt.withColumn("_place", place).join(shift, ["length", "_part"]).withColumn("_place", F.col("_place") + F.col("_before"))
    # The plan has a few rows for each length, however many pieces there are, so it fits every executor.
    placed = numbered.join(F.broadcast(plan), "length").where("_place >= first AND _place < until")
    turn = F.col("_place") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(turn / F.col("repeats"))).cast("long").alias("sequence_id"),
        (F.col("begin") + turn % F.col("repeats") * F.col("length")).cast("long").alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Every sequence as one row: its ``ids``, and the ``pieces`` they belong to by ``offset``.

    Takes rows of :func:`pack_pieces`, or of :func:`pack_documents` with ``keep_ids``.
    """
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def _sequence_pieces(keep_ids: bool, narrow: bool):
    """The pieces of whole sequences, with the checksums of the ids that stand at their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, SEQUENCES_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, SEQUENCES_AT_ONCE)):
            row = pc.list_parent_indices(batch.column("pieces"))
            pieces = batch.column("pieces").flatten()
            ids = batch.column("ids").flatten()
            if narrow:
                ids = pa.array(ids.to_numpy().astype(np.int32) & 0xFFFF)
            bounds = np.cumsum(np.append(0, pc.list_value_length(batch.column("ids")).to_numpy()))
            begin = bounds[row.to_numpy()] + pieces.field("offset").to_numpy()
            end = begin + pieces.field("length").to_numpy()
            raw = memoryview(ids.to_numpy().astype("<u4").tobytes())
            columns = {c: pieces.field(c) for c in ("doc_id", "piece", "start", "length")}
            columns["ids_crc32"] = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64())
            if keep_ids:  # pieces fill their sequences without gaps, in order
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, end[-1:] if len(end) else 0), pa.int32()), ids)
            yield pa.record_batch(columns | {"sequence_id": batch.column("sequence_id").take(row), "offset": pieces.field("offset")})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and pack all documents into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (over the little-endian
    unsigned 32-bit ids at its place in the built sequence), ``sequence_id`` and
    ``offset``; with ``keep_ids`` also the ids. A null or empty text is a piece
    that holds the end id alone. Repeated rows are packed each on their own;
    other columns are not read.
    """
    narrow = max(worker_tokenizer(tokenizer).vocabulary, end_id + 1) <= 1 << 16
    packed = pack_pieces(settle(token_pieces(docs, tokenizer, end_id, size, True, narrow), "packing"), size)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return sequences(packed).mapInArrow(_sequence_pieces(keep_ids, narrow), schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), default_tokenizer())
