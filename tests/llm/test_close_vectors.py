import numpy as np

from stationlake.llm.close_vectors import near_vector_groups


def test_pairs_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((20_000, 64)) + np.sqrt(3) * np.sign(rng.standard_normal(64))  # mean cosine 0.75
    copies = rows[:1000] + 0.19 * np.linalg.norm(rows[:1000], axis=1, keepdims=True) * rng.standard_normal((1000, 64)) / 8
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    close = np.flatnonzero((unit(rows[:1000]) * unit(copies)).sum(axis=1) >= 0.98)
    vectors = [(i, v, 0) for i, v in enumerate(np.concatenate([rows, copies]).tolist())]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    group = {r.vec_id: r.component_id for r in near_vector_groups(table).collect()}
    assert len(close) > 300
    assert np.mean([group[i] == group[20_000 + i] for i in close.tolist()]) >= 0.995


def test_groups_and_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    rows = [(c + rng.uniform(0, 0.25) * rng.standard_normal(16)).tolist() for c in np.repeat(centres, [1, 2, 3, 5, 8, 90, 40, 1, 1, 4, 4, 30], axis=0)]
    rows += [rows[20]] * 50 + [[2 * x for x in rows[3]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + rows[0][1:], [float("inf")] + rows[0][1:], [None] + rows[0][1:], rows[0][:8], [x * 1e200 for x in rows[4]]]
    vectors = [(i, v, None if i % 17 == 0 else i % 2, "x", i) for i, v in enumerate(rows + odd)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, component_id string, id long")

    def linked(a, b):
        (_, u, k, *_), (_, v, m, *_) = a, b
        if k is None or k != m or not u or not v or len(u) != len(v) or None in u + v:
            return False
        if not np.isfinite(u + v).all() or not any(u) or not any(v):
            return False
        u, v = np.array(u) / np.abs(u).max(), np.array(v) / np.abs(v).max()
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98

    links = {a[0]: [b[0] for b in vectors if a is not b and linked(a, b)] for a in vectors}
    group = {}
    for start in links:
        todo = [] if start in group else [start]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += links[at]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(table).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert near_vector_groups(table.limit(0)).count() == 0
