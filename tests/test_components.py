import random

from stationlake.operators.components import connected_components


def union_find(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_long_chain_is_one_component(spark):
    order = list(range(400))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected_components(links, "a", "b").collect()
    assert len(got) == 400 and {r.component for r in got} == {0}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs = [(a, b) for a, b in pairs if a != b]
    got = connected_components(spark.createDataFrame([*pairs, (7, 7), (None, 3)], "a long, b long"), "a", "b").collect()
    assert {r.id: r.component for r in got} == union_find(pairs)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
