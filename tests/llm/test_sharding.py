import random
import zlib
from collections import defaultdict

from stationlake.llm.sharding import shard_by_size


def place(spark, rows, shards):
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, shard string").repartition(4)
    return shard_by_size(docs, shards).collect()


def check_slots(got):
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_sizes_are_near_equal_with_a_hot_text(spark):
    rng = random.Random(1)
    rows = [(i, "hot text " * 30 if i % 3 == 0 else "w" * rng.randint(0, 600) + str(i), "x", "y") for i in range(6000)]
    got = place(spark, rows, 8)
    assert len(got) == len(rows)
    check_slots(got)
    texts, load = {i: t for i, t, *_ in rows}, defaultdict(int)
    for r in got:
        assert r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        load[r.shard] += r["size"]
    assert sorted(load) == list(range(8)) and max(load.values()) <= 1.03 * min(load.values())


def test_odd_rows(spark):
    rows = [(1, None, "x", "y"), (1, None, "x", "y"), (2, "", "x", "y"), (None, "é", "x", "y"), (3, "long " * 50000, "x", "y")]
    got = place(spark, rows, 3)
    check_slots(got)
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 18), (1, 16), (1, 16), (2, 16), (3, 250016)]
    assert place(spark, [], 3) == []
