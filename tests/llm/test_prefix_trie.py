import hashlib
import random
from collections import defaultdict

from stationlake.llm.prefix_trie import prefix_trie


def by_force(conversations):
    """Expected nodes, from every prefix of every conversation (id -> list of (role, text))."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        own = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        parts = [totals(x) for x in children[path]]
        return own + sum(s for s, _ in parts), sum(n for _, n in parts) or 1

    out = set()
    for path, ids in members.items():
        saved, leaves = totals(path)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(ids), len(path), parent, len(ids), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, conversations, extra=()):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == by_force(conversations)


def test_nodes_equal_every_prefix(spark):
    # Made-up chat turns: few different ones, so that starts are shared to any depth.
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é😀", ""]))
    common = [turn() for _ in range(11)]
    conversations = {c: [turn() for _ in range(rng.randrange(4))] for c in range(150)}
    conversations |= {c: common[: rng.randrange(12)] + [turn() for _ in range(rng.randrange(7))] for c in range(4000, 12_000, 37)}
    conversations |= {c: common for c in range(20_000, 20_300)}
    conversations[9] = [turn() for _ in range(300)]
    check(spark, conversations)


def test_odd_rows(spark):
    # Made-up rows: null turn, role, text and id, a repeated row, an empty table.
    rows = [(7, None, None, None), (7, 1, "user", "hi"), (7, 1, "user", "hi"), (None, 0, "user", "hi"), (8, 0, "", ""), (8, 5, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {tuple(r) for r in prefix_trie(turns).collect()}
    assert got == by_force({7: [("", ""), ("user", "hi"), ("user", "hi")], 8: [("", ""), ("user", "hi")]})
    assert prefix_trie(turns.limit(0)).count() == 0
