"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, capitalised names inside a sentence and units
after a number turn into typed placeholders. Runs of template words are hashed
and joined with those of the benchmark. Where they match, every slot of the
question must have taken the same new value throughout (each "12" became "30",
say); otherwise only runs without a changed slot count. Runs are
also joined by their actual words, so that verbatim copies are found even where
most words are placeholders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.tables import read_corpus
from stationlake.llm.words import portions, text_bytes, windows, word_spans
from stationlake.session import settle

WIDTH = 8
#: Questions of fewer words can't be told from chance and aren't searched for.
SHORTEST = 5
#: A document leaks a question if so much of the question's runs occur in it in one place.
LEAST_SHARE = 0.25
#: So many runs are a leak however long the question is.
ENOUGH_RUNS = 32
#: Places at most so many words apart are one: words were put in or left out between them.
NEAR_SHIFT = 8
FILTER_BITS = 1 << 22
UNITS = "mm cm m km g kg t ml l s min h hours minutes seconds days miles feet inches pounds dollars euros cents percent degrees"

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_WORD = _DIGIT | _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?:\n"))
_POINT = np.isin(_BYTES, list(b".,"))
#: First bytes of characters that may belong to a script without spaces.
_FAR = np.isin(_BYTES, [0xE0, 0xE1, *range(0xE3, 0xEA)])
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _hash_words(column: pa.Array):
    data, bounds = text_bytes(column)
    if _FAR[data].any():  # each character of a script without spaces is a word
        data, bounds = text_bytes(pc.replace_substring_regex(column, _UNSPACED, r" \1 "))
    gap = ~_WORD[data]
    if len(data) > 2:  # 1,000.5 is one number
        gap[1:-1] &= ~(_POINT[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]])
    return data, *word_spans(data, bounds, gap)


_UNIT_WORDS = np.sort(_hash_words(pa.array([UNITS]))[1])


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its template value (a placeholder's number or the word's hash), its own hash, and the index of each text's first word."""
    data, own, starts, ends, first = _hash_words(column)
    value = own.copy()
    if len(own):
        number = _DIGIT[data[starts]]
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        opens = np.ones(len(own), bool)
        opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
        opens[first[:-1][first[:-1] < len(own)]] = True
        second = data[np.minimum(starts + 1, ends - 1)]
        name = _UPPER[data[starts]] & ~_UPPER[second] & ~opens
        unit = np.zeros(len(own), bool)
        unit[1:] = number[:-1] & np.isin(own[1:], _UNIT_WORDS)
        value[name], value[unit], value[number] = _NAME, _UNIT, _NUMBER
    return value, own, first


def _window_batches(widths: list[int] | None, known: np.ndarray | None):
    """Rows ``(id, width, template, at, slots)``; of every text's own width, or of the given ones if ``known`` may have them.

    A run with placeholders also gives a row with the hash of its actual words, without slots. Inside a
    sentence a question's first word looks like a name, so its first run is also given in that form.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = None if known is None else np.unpackbits(known).astype(bool)
        for batch in batches:
            for part in portions(batch, "text"):
                value, own, first = templates(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                words = np.diff(first)
                filled = np.concatenate([[0], np.cumsum(value <= _UNIT)])
                for width in widths or range(SHORTEST, WIDTH + 1):
                    if len(value) < width:
                        continue
                    n = len(value) - width + 1
                    inside, placeholders = text[:n] == text[width - 1 :], filled[width:] - filled[:n]
                    if allowed is None:
                        inside &= np.minimum(words[text[:n]], WIDTH) == width
                    forms = [(value, 2 * placeholders <= width, True), (own, placeholders > 0, False)]
                    if allowed is None:
                        opening = np.zeros(len(value), bool)
                        opening[first[:-1][words > 0]] = True
                        opening &= value > _UNIT
                        forms.append((np.where(opening, _NAME, value), opening[:n] & (2 * placeholders + 2 <= width), True))
                    for form, good, has_slots in forms:
                        hashed = windows(form, width)
                        good = good & inside
                        if allowed is not None:
                            good &= allowed[(hashed % np.uint64(FILTER_BITS)).astype(np.int64)]
                        at = np.flatnonzero(good)
                        slots = [own[i : i + width][form[i : i + width] <= _UNIT].view(np.int64) if has_slots else [] for i in at.tolist()]
                        yield pa.record_batch(
                            {
                                "id": part.column("id").take(pa.array(text[at])),
                                "width": pa.array(np.full(len(at), width, np.int32)),
                                "template": pa.array(hashed[at].view(np.int64)),
                                "at": pa.array(at - first[text[at]], pa.int64()),
                                "slots": pa.array(slots, pa.list_(pa.int64())),
                            }
                        )

    return run


_WINDOWS = "id long, width int, template long, at long, slots array<long>"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Columns: ``doc_id``, ``item_id``, ``share`` (of the item's runs of words
    found in one place, at most 1) and ``reworded`` (found only with other
    numbers, names or units). Null and empty texts, rows without an id, and
    items under ``SHORTEST`` words give no pairs; repeated rows give one. Other
    columns are not read.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    asked = settle(items.distinct().mapInArrow(_window_batches(None, None), _WINDOWS), "leaks")
    # However long the benchmark is, the filter that tasks get has FILTER_BITS bits; what passes by chance finds no partner in the join.
    bits = asked.select(F.expr(f"template & {FILTER_BITS - 1}").alias("bit"), "width").distinct().toPandas()
    if bits.empty:
        return asked.select(F.col("id").alias("doc_id"), F.col("id").alias("item_id"), F.lit(0.0).alias("share"), F.lit(False).alias("reworded"))
    known = np.zeros(FILTER_BITS, bool)
    known[bits["bit"]] = True
    widths = sorted(bits["width"].unique().tolist())
    seen = texts.mapInArrow(_window_batches(widths, np.packbits(known)), _WINDOWS)

    question = asked.select("width", "template", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    matched = seen.join(question, ["width", "template"]).select(
        F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", F.arrays_zip("item_slots", "slots").alias("slots")
    )
    matched = settle(matched, "leaks")
    place = ["doc_id", "item_id", "shift"]
    same = F.forall("slots", lambda s: s["item_slots"] == s["slots"])
    values = matched.where(~same).select(*place, F.explode("slots").alias("s")).groupBy(*place, "s.item_slots").agg(F.min("s.slots").alias("lo"), F.max("s.slots").alias("hi"))
    mixed = values.groupBy(*place).agg(F.max(F.col("lo") != F.col("hi")).alias("mixed"))
    counted = matched.join(mixed, place, "left").where(same | ~F.col("mixed")).select(*place, "item_at", (~same).alias("changed"))
    shifts = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    counted = counted.withColumn("far", (F.col("shift") - F.lag("shift").over(shifts) > NEAR_SHIFT).cast("int"))
    counted = counted.withColumn("passage", F.coalesce(F.sum("far").over(shifts), F.lit(0)))
    found = counted.groupBy("doc_id", "item_id", "passage").agg(F.countDistinct("item_at").alias("n"), F.max("changed").alias("changed"))
    totals = asked.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("total"))
    leaks = found.join(totals, "item_id").withColumn("share", F.col("n") / F.col("total"))
    return leaks.where((F.col("share") >= LEAST_SHARE) | (F.col("n") >= ENOUGH_RUNS)).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no benchmark item."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["_leaking"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
