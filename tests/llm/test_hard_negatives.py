import numpy as np
from pyspark.sql import functions as F

from stationlake.llm import hard_negatives as hn


def by_force(rows, every):
    """Expected rows from all scores of every anchor (``rows``: id, vector, label)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    out = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(int(ids[i]), int(ids[p]), r, int(ids[j]), int(scores[p]), int(scores[j])) for r, j in enumerate(fits[:3], 1)}
    return out


def check(spark, monkeypatch, rows, every=10, block=200, bucket=32):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    table = spark.createDataFrame([(i, v, c, "x") for i, v, c in rows], "vec_id long, embedding array<double>, label int, id string")
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_force(rows, every)
    return got


def test_equals_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + rng.choice([0.02, 0.1, 1.0], 900)[:, None] * rng.standard_normal((900, 16))
    vectors *= rng.choice([0.01, 0.3, 1.0, 2.0], 900)[:, None]
    vectors[100:350] = vectors[100]  # one vector holds many rows, so scores tie
    rows = [(i * 3, v, int(c)) for i, (v, c) in enumerate(zip(vectors.tolist(), rng.integers(0, 4, 900)))]
    assert check(spark, monkeypatch, rows)


def test_pruned_and_whole_buckets_agree():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((500, 8))
    lengths = np.linalg.norm(rows, axis=1)
    bucket = hn._Bucket(np.arange(500), np.zeros(500), rows, lengths)
    pruned = 0
    for q, cosine in zip(rows[:100] / lengths[:100, None], np.tile([0.3, 0.8, 0.95, 0.999], 25)):
        places = hn._candidates(bucket, q, cosine)
        if places is not None:
            pruned += 1
            assert set(np.flatnonzero(rows @ q / lengths >= cosine)) <= set(places)
            assert len(places) < 250
    assert pruned >= 50


def test_odd_rows(spark):
    # Made-up rows without id, label or vector, with odd components, other sizes and a repeated id.
    odd = [(None, [1.0, 0.0], 1), (1, None, 1), (2, [], 1), (3, [None, 1.0], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1), (6, [1.0, 0.0], None), (7, [1e300, 0.0], 1)]
    good = [(0, [1.0, 0.0], 1), (11, [1.0, 0.0], 1), (12, [0.9, 0.1], 2), (13, [0.8, 0.1], 2), (13, [0.8, 0.1], 2), (14, [0.0, 0.0], 2), (15, [0.9, 0.0, 0.0], 2)]
    table = spark.createDataFrame(odd + good, "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 11, 1, 12, 65536, 58880), (0, 11, 2, 13, 65536, 52224)]
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
