"""Near-duplicate documents: fast similarity sketches, banding, exact verification, connected groups.

Documents are sets of hashed word shingles. A sketch has one coordinate per
bin; in each round every shingle falls into one bin at random, and later
rounds only fill bins that are still empty, so that short texts fill all
coordinates too (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching").
Documents that agree on a whole band of coordinates become candidates.

No step expands a group of copies into all its pairs. Equal sets collapse into
one class first. Each band then compares its classes with one central class,
which joins most of a group at once. Classes left in different components are
compared with each other only if they share one of their rarest shingles and
enough can follow it: two sets over the threshold always do (prefix and
positional filter), so no candidate is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.set_joins import cross_pairs, star_pairs, verified_pairs
from stationlake.llm.tables import read_corpus
from stationlake.llm.words import mix, portions, shingle_sets
from stationlake.operators.components import connected_components
from stationlake.session import settle

BANDS, ROWS = 32, 5
_EMPTY = np.uint64(2**64 - 1)


def similarity_sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per set; two rows agree in a place with a chance equal to the sets' similarity."""
    out = np.full((len(sets), coordinates), _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * coordinates):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = hashed % np.uint64(coordinates) if turn < coordinates else np.uint64(turn - coordinates)
        slot = owner * coordinates + place.astype(np.int64)
        np.minimum.at(out.reshape(-1), slot, (hashed >> np.uint64(16)) | np.uint64(turn << 48))
        open_sets = (out == _EMPTY).any(axis=1)
        keep = open_sets[owner]
        owner, values = owner[keep], values[keep]
    return out


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                sketch = similarity_sketches(sets, BANDS * ROWS)
                keys = np.zeros((len(sets), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + sketch[:, row::ROWS])
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "n": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": _digests(sets),
                        "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64())),
                    }
                )

    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.record_batch(
                    {"id": part.column("id"), "digest": _digests(sets), "shingles": pa.ListArray.from_arrays(pa.array(offsets), values)}
                )

    return run


def _remaining_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes from different components that share one of their rarest shingles."""
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    active = placed.join(mixed, ["band", "key"], "left_semi").select("id", "n", "component").distinct()
    rows = active.join(sets, "id").select("id", "n", "component", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"))
    rarest = Window.partitionBy("id").orderBy("df", "shingle")
    prefix = (
        rows.join(counts, "shingle")
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("df") > 1) & (F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
        .select("shingle", "id", "n", "component", "place")
    )
    prefix = settle(prefix, "near_copies")
    return cross_pairs(prefix, percent)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of near-duplicate pairs.

    Returns one row per row of ``docs``: its id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id of its group) and ``kept`` (it is that
    smallest id). Texts shorter than ``width`` words count as one shingle. A
    text that is null or has no words has an empty set and stands alone. A row
    without an id stands alone too, with a null ``component_id``, and is kept.
    Rows that share an id are one document, compared by its largest set. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = settle(texts.mapInArrow(_sketch_batches(width), "id long, n long, digest binary, bands array<long>"), "near_copies")
    one = sketches.where("n > 0 AND id IS NOT NULL").groupBy("id").agg(F.max(F.struct("n", "digest", "bands")).alias("s")).select("id", "s.*")
    classes = settle(one.groupBy("digest").agg(F.min(F.struct("id", "n", "bands")).alias("c")).select("digest", "c.*"), "near_copies")

    banded = classes.select("id", "n", F.posexplode("bands").alias("band", "key"))
    sizes = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = settle(banded.join(sizes, ["band", "key"]), "near_copies")
    wanted = texts.join(members.select("id").distinct(), "id", "left_semi")
    sets = wanted.mapInArrow(_set_batches(width), "id long, digest binary, shingles array<long>")
    sets = settle(sets.join(classes.select("id", "digest"), ["id", "digest"], "left_semi").dropDuplicates(["id"]), "near_copies")

    stars = verified_pairs(star_pairs(members, ["band", "key"], percent), sets, percent)
    stars = settle(stars, "near_copies")
    rest = verified_pairs(_remaining_pairs(members, sets, connected_components(stars, "a", "b"), percent), sets, percent)
    groups = connected_components(stars.unionByName(rest), "a", "b")

    by_digest = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    found = sketches.select("id", "n").join(one.join(by_digest, "digest").select("id", "component"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that are alone or the first of their group."""
    gone = near_duplicate_groups(docs, width=width, percent=percent).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(read_corpus(spark, base_dir, "documents"), width=4)
