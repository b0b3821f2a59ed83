"""Steps of an exact set-similarity join that never lists all pairs of a group of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lengths_fit(percent: int) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` elements may be similar."""
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def verified_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose ``sets`` (``id``, ``shingles``) have 100 * intersection >= percent * union."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def can_reach(percent: int) -> Column:
    """Whether two sets may be similar if the element at ``p_a`` and ``p_b`` is the first, in order, that both have."""
    rest = 1 + F.least(F.col("n_a") - F.col("p_a"), F.col("n_b") - F.col("p_b"))
    return (100 + percent) * rest >= percent * (F.col("n_a") + F.col("n_b"))


def star_pairs(members: DataFrame, group: list[str], percent: int) -> DataFrame:
    """Each group's sets paired with the one that shares most groups with most others.

    ``members`` has the columns of ``group``, ``id``, ``n`` (elements of the
    set) and ``size`` (members of the group).
    """
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    weighed = members.join(weight, "id")
    centre = weighed.groupBy(*group).agg(F.max(F.struct("weight", "id", "n")).alias("c"))
    pairs = weighed.join(centre, group).where("id != c.id")
    pairs = pairs.select(F.col("c.id").alias("a"), F.col("c.n").alias("n_a"), F.col("id").alias("b"), F.col("n").alias("n_b"))
    return pairs.where(lengths_fit(percent)).select("a", "b").distinct()


def cross_pairs(prefix: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different components that share a prefix element and can still reach the threshold.

    ``prefix`` has one row for each of a set's rarest elements: ``shingle``,
    ``id``, ``n``, ``component`` and ``place`` (rank in the set, from 1). In each
    element's list only sets outside its largest component start a comparison.
    """
    sizes = prefix.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component")).component.alias("main"), F.count(F.lit(1)).alias("k")).where("k > 1")
    sides = [
        rows.select("shingle", *[F.col(c).alias(f"{short}_{side}") for c, short in (("id", "id"), ("n", "n"), ("component", "c"), ("place", "p"))])
        for rows, side in ((prefix.join(main, "shingle").where("component != main"), "a"), (prefix, "b"))
    ]
    fits = (F.col("c_a") != F.col("c_b")) & lengths_fit(percent) & can_reach(percent)
    return sides[0].join(sides[1], "shingle").where(fits).select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()
