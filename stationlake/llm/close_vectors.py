"""Near-duplicate embeddings by sorted projection passes.

Every vector gets a signature of random-hyperplane signs. A pass sorts the
signatures lexicographically in its own random order of the bits, and compares
each vector with its next few neighbours; close vectors agree on most bits, so
in some pass they stand side by side. Neighbours whose signatures nearly agree
are verified by their cosine, and verified pairs of all passes form groups.
Passes go on, a round of them at a time, until a whole round links no more groups.

Equal vectors are compared once. In a group of more near copies than a window
holds, passes find enough pairs to connect it but not all; so every group is
then counted completely, block against block, without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.tables import read_corpus
from stationlake.operators.components import connected_components
from stationlake.session import settle

SIGNATURE_BITS = 256
PASSES = 12
NEIGHBOURS = 16
ROWS_PER_TASK = 500_000
BLOCK_ROWS = 2048
SEED = 20260101


def _unit_rows(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(axis=1, keepdims=True)


def _signature_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, part in batch.groupby("size"):
            planes = np.random.default_rng([SEED, PASSES, size]).standard_normal((size, SIGNATURE_BITS))
            signs = _unit_rows(part["vector"]) @ planes > 0
            packed = np.packbits(signs, axis=1)
            yield part[["id", "label", "size"]].assign(signature=[row.tobytes() for row in packed])


def _key_batches(first: int):
    """Sort keys of the signatures for a round of passes, the first of which has the number ``first``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = [np.random.default_rng([SEED, p]).permutation(SIGNATURE_BITS)[:63] for p in range(first, first + PASSES)]
        weights = 1 << np.arange(62, -1, -1, dtype=np.int64)
        for batch in batches:
            if len(batch):
                signs = np.unpackbits(np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(len(batch), -1), axis=1)
                yield batch.assign(keys=list(np.stack([signs[:, order] @ weights for order in orders], axis=1)))

    return run


def _neighbour_pairs(most_bits: int):
    """Pairs of rows at most ``NEIGHBOURS`` apart in sorted order, of one pass and group, that differ in few bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, group, bits = np.zeros(0, np.int64), np.zeros((0, 3), np.int64), np.zeros((0, SIGNATURE_BITS // 64), np.uint64)
        for batch in batches:
            old = len(ids)
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            group = np.concatenate([group, np.stack([batch.column(c).to_numpy() for c in ("turn", "label", "size")], axis=1)])
            new = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(-1, SIGNATURE_BITS // 64)
            bits = np.concatenate([bits, new])
            for step in range(1, NEIGHBOURS + 1):
                lo = max(0, old - step)
                a, b = slice(lo, max(lo, len(ids) - step)), slice(lo + step, None)
                near = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= most_bits
                near &= (group[a] == group[b]).all(axis=1)
                if near.any():
                    yield pa.record_batch({"a": ids[a][near], "b": ids[b][near]})
            ids, group, bits = ids[-NEIGHBOURS:], group[-NEIGHBOURS:], bits[-NEIGHBOURS:]

    return run


def _linked(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            both = [_unit_rows(batch[c]) for c in ("vector_a", "vector_b")] if batch["size"].nunique() == 1 else None
            if both:
                near = np.einsum("ij,ij->i", *both) >= cosine
            else:
                near = np.array([(_unit_rows([x]) @ _unit_rows([y]).T)[0, 0] >= cosine for x, y in zip(batch["vector_a"], batch["vector_b"])])
            yield batch.loc[near, ["a", "b"]]


def _block_counts(cosine: float):
    """Per vector of two blocks of one group: how many vectors of the other block (or its own) it links with."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        left = block[block["block"] == block["lo"]]
        right = block[block["block"] == block["hi"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "n_links": []})
        near = (_unit_rows(left["vector"]) @ _unit_rows(right["vector"]).T >= cosine).astype(np.int64)
        if block["lo"].iat[0] == block["hi"].iat[0]:
            np.fill_diagonal(near, 0)
            return pd.DataFrame({"id": left["id"], "n_links": near @ right["copies"].to_numpy()})
        counts = [near @ right["copies"].to_numpy(), near.T @ left["copies"].to_numpy()]
        return pd.DataFrame({"id": np.concatenate([left["id"], right["id"]]), "n_links": np.concatenate(counts)})

    return run


def near_vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` and group them by chains of links.

    Returns one row per row of ``vectors``: its id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id of its group) and ``kept``
    (it is that smallest id). Vectors that are null, empty, zero or hold a null
    or non-finite component, and vectors without a label, link with nothing;
    only vectors of equal length are compared. A row without an id links with
    nothing and is kept. Rows that share an id are one vector: the greatest of
    them. Other columns are not read.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    single = usable.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    single = settle(single, "close_vectors")
    classes = single.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = settle(classes.withColumn("size", F.size("vector")), "close_vectors")

    signature = "id long, label long, size long, signature binary"
    signed = settle(classes.select("id", "label", F.col("size").cast("long").alias("size"), "vector").mapInPandas(_signature_batches, signature), "close_vectors")
    order = ["turn", "label", "size", "key", "id"]
    tasks = 1 + classes.count() * PASSES // ROWS_PER_TASK
    chance = np.arccos(cosine) / np.pi  # of one bit to differ at the threshold; six standard deviations more are let through
    most_bits = int(SIGNATURE_BITS * chance + 6 * np.sqrt(SIGNATURE_BITS * chance * (1 - chance)))

    def new_links(first: int, groups: DataFrame | None) -> DataFrame:
        """Verified pairs of one round of passes that aren't in one of ``groups`` yet."""
        keyed = settle(signed.mapInPandas(_key_batches(first), signature + ", keys array<long>"), "close_vectors")
        turns = keyed.select("id", "label", "size", "signature", F.posexplode("keys").alias("turn", "key")).withColumn("turn", F.col("turn").cast("long"))
        ranged = turns.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        pairs = ranged.mapInArrow(_neighbour_pairs(most_bits), "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if groups is not None:
            for side in "ab":
                pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
            pairs = pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
        for side in "ab":
            pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("vector").alias(f"vector_{side}")), side)
        return settle(pairs.withColumn("size", F.size("vector_a")).mapInPandas(lambda it: _linked(it, cosine), "a long, b long"), "close_vectors")

    links, first = new_links(0, None), 0
    while True:
        groups, first = settle(connected_components(links, "a", "b"), "close_vectors"), first + PASSES
        more = new_links(first, groups)
        if more.isEmpty():
            break
        links = links.unionByName(more)

    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(classes.select("id", "vector", "copies"), "id")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
    counted = members.select("component", "lo", "hi", "block", "id", "copies", "vector").groupBy("component", "lo", "hi").applyInPandas(_block_counts(cosine), "id long, n_links long")
    counts = counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))

    by_class = classes.join(groups, "id", "left").join(counts, "id", "left").select(
        "label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    by_id = single.join(by_class, ["label", "vector"]).select("id", "component", "n_links")
    component = F.coalesce("component", "id")
    return rows.select("id").join(by_id, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels at a cosine of 0.98."""
    return near_vector_groups(read_corpus(spark, base_dir, "embeddings"))
