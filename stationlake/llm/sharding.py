"""Shards of nearly equal bytes by sampled splitters.

A size-weighted sample of keys gives splitters at equal quantiles, which cut
the key space into many more ranges than there are shards. The exact size of
every range is then counted; ranges that are too full, such as one very common
text, are subdivided by row, and neighbouring ranges fill the shards in order.
The key is a hash of the text, so equal texts are neighbours and stay together
unless their range had to be subdivided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.tables import read_corpus
from stationlake.session import settle

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8
ROW_OVERHEAD = 16


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys at equal quantiles of the bytes, from about ``SAMPLES_PER_RANGE`` keys for each range."""
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("splitter")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < F.col("size") / step).select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas().sort_values("key")
    if sample.empty:
        return np.zeros(0, np.int64)
    place = (sample["weight"].cumsum() / sample["weight"].sum() * ranges).astype(int).to_numpy()
    return np.unique(sample["key"].to_numpy()[np.flatnonzero(np.diff(place, prepend=0))])


def shard_by_size(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Slots count from 0 without gaps within each shard. A null text has no
    bytes; null ids and repeated rows are placed like any other; an empty table
    gives no rows. Other columns are not read.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    rows = settle(rows, "sharding")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    splitters = _splitters(rows, total, ranges)

    def find_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(range=np.searchsorted(splitters, batch["key"].to_numpy(), "right"))

    ranged = settle(rows.mapInPandas(find_range, "doc_id long, size long, text_crc32 long, key long, range long"), "sharding")
    full = max(1.0, 2 * total / ranges)
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("size"))  # a row for each range, so a bounded table
    parts = sizes.select("range", F.ceil(F.col("size") / full).alias("parts"))
    row_hash = F.xxhash64("doc_id", "text_crc32", F.lit("part"))
    split = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(row_hash, F.col("parts")))
    plan = split.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toPandas().sort_values(["range", "part"])
    middle = plan["size"].cumsum() - plan["size"] / 2
    plan["shard"] = np.minimum(shards - 1, (middle * shards / max(1, total)).astype(int))
    plan["first"] = plan.groupby("shard")["n"].cumsum() - plan["n"]
    places = docs.sparkSession.createDataFrame(plan[["range", "part", "shard", "first"]].astype("int64").values.tolist(), "range long, part long, shard long, first long")
    slot = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id")) - 1
    return split.withColumn("slot", slot).join(F.broadcast(places), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("slot") + F.col("first")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_by_size(read_corpus(spark, base_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
