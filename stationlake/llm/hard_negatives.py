"""Hard negatives: for each anchor and positive, the best rows of other labels that score somewhat below the positive.

Anchors meet all rows block by block, each pair of blocks in a task of its own.
Inside a block, rows lie in buckets of similar length, longest first, with a
sorted list per coordinate (Teflioudi, Gemulla and Mykytiuk, "LEMP"). The score
an anchor still has to reach bounds its angle to a useful row, and so the
values that row may have in the anchor's largest coordinates. The rows in all
those ranges are scored exactly. Where a bound excludes little, the bucket is scored whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.session import settle

BLOCK_ROWS, BUCKET_ROWS, BATCH_ANCHORS = 16_384, 2048, 512
FOCUS = 3
LONGEST = 2.0**22  # of a scaled vector, so that scores, their places and their hundredths are exact
_NONE = np.iinfo(np.int64).min


class _Bucket:
    """Rows of similar length in the order of their ids, with one sorted list per coordinate made when first needed."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.rows, self.longest = ids[order], labels[order], rows[order], lengths.max()
        self.unit = self.rows / np.maximum(lengths[order], 1e-300)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, coordinate: int, low: float, high: float) -> tuple[int, int, np.ndarray]:
        if coordinate not in self._lists:
            order = np.argsort(self.unit[:, coordinate])
            self._lists[coordinate] = order, self.unit[order, coordinate]
        order, values = self._lists[coordinate]
        return int(np.searchsorted(values, low)), int(np.searchsorted(values, high, "right")), order


def feasible_range(value: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values a unit vector can have in a coordinate where another has ``value``, if their cosine is at least ``cosine``."""
    angle, reach = np.arccos(np.clip(value, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(np.pi, angle + reach)) - 1e-9, np.cos(np.maximum(0, angle - reach)) + 1e-9


def _candidates(bucket: _Bucket, anchor: np.ndarray, cosine: float) -> np.ndarray | None:
    """Places of the rows within all feasible ranges of an anchor's largest coordinates; None if those exclude little."""
    focus = np.argsort(-np.abs(anchor))[:FOCUS]
    low, high = feasible_range(anchor[focus], cosine)
    spans = [bucket.within(int(f), a, b) for f, a, b in zip(focus, low, high)]
    best = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
    start, end, order = spans[best]
    if end - start > len(bucket.ids) // 2:
        return None
    found = order[start:end]
    inside = (bucket.unit[found][:, focus] >= low) & (bucket.unit[found][:, focus] <= high)
    return np.sort(found[inside.all(axis=1)])


class _Best:
    """The best ``k`` rows found so far for each anchor and band of scores."""

    def __init__(self, bands: np.ndarray, k: int):
        self.low, self.high, self.k = bands[:, :, 0], bands[:, :, 1], k
        self.scores = np.full((*self.low.shape, k), _NONE)
        self.ids = np.zeros((*self.low.shape, k), np.int64)

    def needed(self) -> np.ndarray:
        """Per anchor the least score that could still enter one of its bands."""
        return np.where(self.low > self.high, np.iinfo(np.int64).max, np.maximum(self.low, self.scores[:, :, -1])).min(axis=1)

    def add(self, anchors: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows with increasing ``ids``; of equal scores the smaller id goes first."""
        n, k = len(ids), min(self.k, len(ids))
        place = n - 1 - np.arange(n)
        for band in range(self.low.shape[1]):
            fits = allowed & (scores >= self.low[anchors, band, None]) & (scores <= self.high[anchors, band, None])
            ranked = np.where(fits, scores * n + place, _NONE)
            top = np.argpartition(ranked, n - k, axis=1)[:, n - k :]
            new = np.where(np.take_along_axis(fits, top, 1), np.take_along_axis(scores, top, 1), _NONE)
            both = np.concatenate([self.scores[anchors, band], new], axis=1)
            both_ids = np.concatenate([self.ids[anchors, band], ids[top]], axis=1)
            order = np.lexsort((both_ids, -np.maximum(both, _NONE + 1)), axis=1)[:, : self.k]
            self.scores[anchors, band] = np.take_along_axis(both, order, 1)
            self.ids[anchors, band] = np.take_along_axis(both_ids, order, 1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int, same_label: bool):
    """The best ``k`` rows of one block per anchor and band: ``anchor_id, band, id, score``."""

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(rows):
            return pd.DataFrame({"anchor_id": [], "band": [], "id": [], "score": []})
        rows = rows.sort_values("length", ascending=False)
        cuts = [rows.iloc[i : i + BUCKET_ROWS] for i in range(0, len(rows), BUCKET_ROWS)]
        buckets = [_Bucket(c["id"].to_numpy(), c["label"].to_numpy(), _matrix(c["vector"]), c["length"].to_numpy()) for c in cuts]
        found = []
        for lo in range(0, len(anchors), BATCH_ANCHORS):
            part = anchors.iloc[lo : lo + BATCH_ANCHORS]
            ids, labels, vectors = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"])
            lengths = np.maximum(part["length"].to_numpy(), 1e-300)
            width = max(map(len, part["bands"])) // 2
            bands = np.array([[*b, *[1, 0] * (width - len(b) // 2)] for b in part["bands"]], np.int64).reshape(len(part), width, 2)
            best = _Best(bands, k)

            def score(which: np.ndarray, bucket: _Bucket, places: np.ndarray | slice) -> None:
                scores = np.rint(vectors[which] @ bucket.rows[places].T).astype(np.int64)
                same = labels[which, None] == bucket.labels[places]
                allowed = same & (ids[which, None] != bucket.ids[places]) if same_label else ~same
                best.add(which, scores, allowed, bucket.ids[places])

            for bucket in buckets:
                needed = best.needed()
                cosine = needed / (lengths * max(bucket.longest, 1e-300))
                cosine = np.where(needed > 0, cosine * (1 - 1e-12), -1.0)  # shorter rows only lower a positive score
                whole = []
                for i in np.flatnonzero(cosine <= 1):
                    places = _candidates(bucket, vectors[i] / lengths[i], cosine[i]) if cosine[i] > 0 else None
                    if places is None:
                        whole.append(i)
                    elif len(places):
                        score(np.array([i]), bucket, places)
                if whole:
                    score(np.array(whole), bucket, slice(None))
            a, b, c = np.nonzero(best.scores > _NONE)
            found.append(pd.DataFrame({"anchor_id": ids[a], "band": b, "id": best.ids[a, b, c], "score": best.scores[a, b, c]}))
        return pd.concat(found)

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
    """Search every block of ``rows`` for every block of ``anchors`` of the same ``group``."""
    parts = lambda t, name: t.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    parts = parts(rows, "row_parts").join(parts(anchors, "anchor_parts"), group)

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        mine = table.join(parts, group).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
        return mine.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_parts", "anchor_parts")

    key = [*group, "row_part", "anchor_part"]
    both = dealt(anchors, "anchor_part", "row_part").groupBy(*key).cogroup(dealt(rows, "row_part", "anchor_part").groupBy(*key))
    found = both.applyInPandas(_search(k, same_label), "anchor_id long, band int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    Components are scaled by ``scale`` and rounded down; a score is the integer
    inner product with the anchor. A negative scores from ``low`` to ``high`` per
    cent of its positive. Higher scores go first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``;
    a positive without such rows is left out. Rows take no part without an id, a
    label or a vector, with a null or non-finite component, or with a scaled
    length over 2^22. Only vectors of equal size are compared. Rows that share an id are one
    vector: the greatest of them. Other columns are not read.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("raw"), is_anchor.alias("anchor")
    )
    # floor() of a double gives a long and fails beyond its range, so too large components go first.
    usable = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale <= LONGEST)) & (F.size("raw") > 0)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "raw")).alias("r"), F.max(F.coalesce("anchor", F.lit(False))).alias("anchor"))
    rows = rows.select("id", "anchor", "r.label", F.transform("r.raw", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).withColumn("size", F.size("vector"))
    rows = settle(rows.where(F.col("length") <= LONGEST), "hard_negatives")
    others = rows.drop("anchor")
    anchors = rows.where("anchor").select(*[F.col(c).alias(c) for c in others.columns])

    anything = F.array(F.lit(-(2**60)), F.lit(2**60))
    chosen = settle(_in_blocks(anchors.withColumn("bands", anything), others, ["size", "label"], positives, True), "hard_negatives")
    band = F.struct("rank", F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"))
    bands = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(band)).alias("b"))
    bands = bands.select("id", F.flatten(F.transform("b", lambda x: F.array(x["low"], x["high"]))).alias("bands"))
    found = _in_blocks(anchors.join(bands, "id"), others, ["size"], negatives, False)
    positive = chosen.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
