"""Links and groups of close vectors against all pairs."""

import numpy as np

from tagmesh.llm.lattice import near_vectors, nearest_point, roots

VECTORS = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, least=0.98):
    """{id: (links, smallest id of its group)} over all pairs."""
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for k, (i, v, a) in enumerate(rows):
        for j, w, b in rows[:k]:
            if a == b and np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)) >= least:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {i: (links[i], root[i]) for i in links}


def found(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for centre in range(60):
        at = rng.normal(size=48)
        for _ in range(rng.integers(1, 9)):
            noisy = (at + rng.normal(size=48) * rng.choice([0, 0.05, 0.1, 0.15, 0.3])) * rng.uniform(0.5, 2)
            rows.append((len(rows), noisy.astype(np.float32).astype(float).tolist(), centre % 4))
    want = brute_force(rows)
    assert sum(n for n, _ in want.values()) > 200
    assert found(near_vectors(spark.createDataFrame(rows, VECTORS))) == want


def test_large_groups_of_copies_and_near_copies(spark):
    rng = np.random.default_rng(4)
    at = rng.normal(size=16)
    near = [(i, (at + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(1500)]
    copies = [(2000 + i, [1.0, -2.0] * 8, 1) for i in range(1000)]
    got = found(near_vectors(spark.createDataFrame(near + copies, VECTORS)))
    assert set(got[i] for i, _, _ in near) == {(1499, 0)} and set(got[i] for i, _, _ in copies) == {(999, 2000)}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (3, [1.0, 2.0], 2), (4, [1.0, 2.0], None), (5, [0.0, 0.0], 1), (6, None, 1),
            (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1), (10, [], 1), (11, [1.0, 2.0, 0.0], 1), (12, [3e38, 3e38], 3),
            (13, [1e-38, 1e-38], 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], VECTORS + ", links string")
    want = {i: (0, i) for i, _, _ in rows} | {1: (1, 1), 2: (1, 1), 12: (1, 12), 13: (1, 12)}
    assert found(near_vectors(df)) == want
    assert near_vectors(spark.createDataFrame([(None, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], VECTORS)).count() == 2
    assert near_vectors(df.limit(0)).count() == 0


def test_nearest_point_beats_its_neighbours():
    x = np.random.default_rng(5).normal(size=(300, 8)) * 3
    own = nearest_point(x)
    assert len(roots()) == 240
    distance = ((x - own) ** 2).sum(1)
    assert (distance[:, None] <= ((x[:, None] - own[:, None] - roots()) ** 2).sum(2) + 1e-9).all()
