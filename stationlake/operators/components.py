"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import settle


def _state(edges: DataFrame) -> tuple:
    """Count and order-free fingerprint of an edge set."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every id that occurs in ``links``; the component is its smallest id.

    Alternates two star operations (Kiveris et al., "Connected Components in
    MapReduce and Beyond"): every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Long chains shrink by
    a constant factor each time, and the loop ends when the edges no longer
    change. Each state is stored in the shared folder. Links with a null end
    and links from an id to itself are ignored.
    """
    edges = settle(
        links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(),
        "components",
    )
    before, state = None, _state(edges)
    while state != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settle(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
        before, state = state, _state(edges)
    roots = edges.select(F.col("v").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
