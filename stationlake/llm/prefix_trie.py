"""Prefix trie of conversations: every sequence of first turns that conversations share, stored once.

A node is a distinct sequence of first turns; its members are the
conversations that start with it. Conversations are grouped by digests of whole
blocks of turns first. Turn boundaries are worked out inside a block only for
one conversation of each distinct block, and merged only where several blocks
follow the same start.

Every conversation adds its own totals to the nodes above the first one it
stands for, so totals over subtrees take one aggregation, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.session import settle

BLOCK_TURNS = 4
_CHUNK_BITS = 12  # conversation ids joined by one row before hashing: at most 4096
_KEY = ["key_a", "key_b"]


def _path_keys(turns: DataFrame, conversations: DataFrame, points: Column, block_turns: int) -> DataFrame:
    """One row per conversation and depth from 0, with the digest of its first turns (``key_a``, ``key_b``).

    Turn digests cover the depth, so the digest of a path is the XOR of its
    turns' digests. ``start`` is the digest before the row's block (zeros for the first), ``up`` that of the parent.
    """
    tops = conversations.select("conv_id").unionByName(turns.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.lit(1).alias("place"), "turn", role.alias("role"), text.alias("text"), points.alias("points"))
    rows = rows.unionByName(tops.select("conv_id", F.lit(0).alias("place"), F.lit(0).alias("points")), allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("place", F.col("turn").asc_nulls_first(), "role", "text")
    path, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    depth = F.row_number().over(order) - 1
    turn = rows.withColumn("depth", depth).withColumn("last", F.lead("place").over(order).isNull())
    digests = {"key_a": F.xxhash64("depth", "role", "text"), "key_b": F.xxhash64("text", "role", F.col("depth") + 1_000_003)}
    keyed = turn.select("*", *[F.bit_xor(F.when(F.col("depth") > 0, d).otherwise(0)).over(path).alias(k) for k, d in digests.items()])
    key = F.struct(*_KEY)
    ends = F.col("depth") % block_turns == block_turns - 1
    return keyed.select(
        "conv_id", "depth", "last", "points", *_KEY, F.lag(key).over(order).alias("up"),
        F.coalesce(F.last(F.when(ends, key), ignorenulls=True).over(before), F.struct(*[F.lit(0).cast("long").alias(k) for k in _KEY])).alias("start"), (F.col("depth") / block_turns).cast("long").alias("block"), (ends | F.col("last")).alias("block_end"),
    )


def _nodes(paths: DataFrame) -> DataFrame:
    """``key_a, key_b, up, depth, points, conv_id`` (smallest member) and ``n_convs`` of every node."""
    blocks = paths.where("block_end").groupBy(*_KEY, "block").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("start").alias("start"))
    blocks = settle(blocks, "prefix_trie")
    forks = blocks.groupBy("block", "start").agg((F.count(F.lit(1)) > 1).alias("forked"))
    judged = blocks.join(forks, ["block", "start"]).select("conv_id", "block", "n_convs", "forked")
    columns = [*_KEY, "up", "depth", "points", "conv_id", "n_convs"]
    refined = settle(paths.join(judged, ["conv_id", "block"]).select(*columns, "forked"), "prefix_trie")
    merged = refined.where("forked").groupBy(*_KEY).agg(
        *[F.any_value(c).alias(c) for c in ("up", "depth", "points")], F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    return refined.where("NOT forked").select(*columns).unionByName(merged.select(*columns))


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id list, from its parts in order; only the running hash is held."""
    current, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for a, b, part in zip(*[batch.column(c).to_pylist() for c in (*_KEY, "part")]):
            if (a, b) != current:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield _hash_rows(done)
    if current:
        yield _hash_rows([(*current, digest.hexdigest())])


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch({"key_a": pa.array(columns[0], pa.int64()), "key_b": pa.array(columns[1], pa.int64()), "ends_sha256": pa.array(columns[2], pa.string())})


def _end_hashes(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids, in order and joined by commas, of conversations that end there."""
    chunk = F.shiftright("conv_id", _CHUNK_BITS).alias("chunk")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = paths.where("last").groupBy(*_KEY, chunk).agg(F.array_join(ids, ",").alias("part"))
    ordered = parts.repartition(*_KEY).sortWithinPartitions(*_KEY, "chunk")
    return ordered.select(*_KEY, "part").mapInArrow(_hashed_lists, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, points: Column | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are not read).

    Turns are ordered by ``turn``, null first, then role and text; a null role
    or text counts as empty, and repeated rows are turns of their own. Rows
    without ``conv_id`` are left out. ``conversations`` may name further ``conv_id``,
    whose conversations have no turns; an empty table has no nodes. ``points``
    is the size of a turn, its characters by default.

    Returns per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its
    subtree), ``saved_points`` (summed over its subtree: size of each node's last
    turn for every member but one) and ``ends_sha256`` (of the comma-joined ids of
    conversations that end there).
    """
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    named = turns.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    size = F.coalesce(F.length("text") if points is None else points, F.lit(0)).cast("long")
    paths = settle(_path_keys(turns, named, size, block_turns), "prefix_trie")
    nodes = _nodes(paths)
    children = nodes.where("up IS NOT NULL").groupBy("up").agg(F.count(F.lit(1)).alias("n_children")).select(F.col("up.key_a").alias("key_a"), F.col("up.key_b").alias("key_b"), "n_children")
    nodes = nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = settle(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("points")).withColumn("leaf", (F.col("n_children") == 0).cast("long")), "prefix_trie")

    # The nodes a conversation stands for are the lower end of its path; `top` is the first of them.
    stands = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    above = paths.select("conv_id", "depth", *_KEY).join(stands, "conv_id").where("depth < top")
    others = above.groupBy(*_KEY).agg(F.sum("saved").alias("other_saved"), F.sum("leaves").alias("other_leaves"))
    below_order = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = below_order.rowsBetween(Window.unboundedPreceding, 0)
    own = nodes.select("*", F.sum("saved").over(below).alias("own_saved"), F.sum("leaf").over(below).alias("own_leaves"), F.lead("depth").over(below_order).isNull().alias("first"))

    # Above its first node a conversation's path belongs to a smaller one; below, the parent is its own.
    parents = nodes.select(F.struct(*_KEY).alias("up"), F.col("conv_id").alias("parent"))
    tops = own.where("first AND up IS NOT NULL").select("conv_id", "up").join(parents, "up").select("conv_id", "parent")
    whole = own.join(tops, "conv_id", "left").join(others, _KEY, "left").join(_end_hashes(paths), _KEY, "left")
    parent = F.when(F.col("up").isNotNull(), F.when(F.col("first"), F.col("parent")).otherwise(F.col("conv_id")))
    total = lambda name: (F.col(f"own_{name}") + F.coalesce(f"other_{name}", F.lit(0))).cast("long")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs", "n_children",
        total("leaves").alias("n_leaves"), total("saved").alias("saved_points"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
