import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm import packing
from stationlake.llm.tokens import default_tokenizer


def check_plan(histogram, size):
    """The plan places every piece once and fills sequences without gaps; returns how many there are."""
    places, spans = defaultdict(list), defaultdict(list)
    for length, first, until, sequence, repeats, offset in packing.packing_plan(histogram, size):
        places[length].append((first, until))
        for i in range(until - first):
            spans[sequence + i // repeats].append((offset + i % repeats * length, length))
    for length, count in histogram.items():
        at = 0
        for first, until in sorted(places[length]):
            assert first == at
            at = until
        assert at == count
    for spans_of_one in spans.values():
        at = 0
        for offset, length in sorted(spans_of_one):
            assert offset == at
            at += length
        assert at <= size
    assert sorted(spans) == list(range(len(spans)))
    return len(spans)


def test_plan_is_near_the_least_possible():
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, 1 + rng.lognormal(6.5, 1.2, 30_000)).astype(int)
    used = check_plan(Counter(lengths.tolist()), 4096)
    assert used <= 1.003 * lengths.sum() / 4096 + 1


@pytest.mark.parametrize("seed", range(20))
def test_small_plans(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 64, 100, 4096])
    histogram = Counter(rng.randint(1, size) for _ in range(rng.randint(0, 60)))
    histogram[rng.randint(1, size)] += rng.choice([0, 500])
    check_plan({n: c for n, c in histogram.items() if c}, size)


def test_fit_finds_exact_repeats():
    patterns = np.array([[1, 0, 2.0], [0, 1, 1], [1, 1, 0]])
    want = np.array([3.0, 0, 2])
    assert np.allclose(packing.fit_repeats(patterns, patterns @ want), want)


def test_round_trip(spark):
    texts = ["one two three", "", None, "long words again and again " * 9, "one two three", "x"]
    rows = [(i, t, 1, "a") for i, t in enumerate(texts)] + [(4, "one two three", 1, "a"), (None, "no id", 2, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, offset string")
    packed = packing.pack_documents(docs, default_tokenizer(), size=16, keep_ids=True)
    got, content = packed.collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 16 for ids in content.values())
    library = Tokenizer.from_file(default_tokenizer())
    want = Counter()
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((i, k // 16, k, tuple(ids[k : k + 16])) for k in range(0, len(ids), 16))
    assert want == Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got)
    for r in got:
        assert content[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())


def test_checksums_are_those_of_the_built_sequences(spark, monkeypatch):
    whole = packing.sequences
    monkeypatch.setattr(packing, "sequences", lambda packed: whole(packed).withColumn("ids", F.transform("ids", lambda x: x + 1)))
    docs = spark.createDataFrame([(i, "one two three " * i) for i in range(9)], "doc_id long, text string")
    library = Tokenizer.from_file(default_tokenizer())
    for r in packing.pack_documents(docs, default_tokenizer(), size=64).collect():
        ids = np.array([*library.encode("one two three " * r.doc_id, add_special_tokens=False).ids, 1], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length] + np.uint32(1))


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
