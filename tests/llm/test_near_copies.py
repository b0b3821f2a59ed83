import os
import random
import re
from itertools import combinations

import numpy as np

from stationlake.llm import near_copies
from stationlake.llm.tables import read_corpus


def groups_by_force(texts, width, percent):
    """Smallest id of every id's group, from all pairs."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def check(docs, width):
    got = near_copies.near_duplicate_groups(docs, width=width).collect()
    want = groups_by_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    rows = [(900 + i, f"Other text number {i} " * 3, 1) for i in range(20)]
    for i in range(90):  # copies with none to eight words changed
        words = base.copy()
        for _ in range(rng.randrange(9)):
            words[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        rows.append((i * 3, " ".join(words), 1))
    rows += [(700, None, 1), (701, "", 1), (702, " \n", 1), (703, "one two", 1), (704, "ONE\ttwo", 1), (705, "two one", 1), (706, " ".join(base * 200), 1)]
    check(spark.createDataFrame(rows, "doc_id long, text string, component int"), 5)


def test_whole_documents(spark):
    docs = read_corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    check(docs, 4)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (2, "a b c d e f")]
    got = near_copies.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 2 + [(2, 2, True)] + [(5, 2, False)] * 2
    assert near_copies.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(4)
    for size in (3, 50, 4000):
        shared = rng.integers(0, 2**63, size, np.uint64)
        a, b = (np.unique(np.append(shared, rng.integers(0, 2**63, size // 3, np.uint64))) for _ in range(2))
        sketch = near_copies.similarity_sketches([a, b], 2000)
        assert (sketch != near_copies._EMPTY).all()
        assert abs((sketch[0] == sketch[1]).mean() - size / (size + 2 * (size // 3))) < 0.12
