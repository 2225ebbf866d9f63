"""Near-duplicate vectors and graph components on small made-up rows."""

from __future__ import annotations

import numpy as np

from incident_lens.llm.components import connected_components
from incident_lens.llm.near_vectors import near_vectors
from incident_lens.llm.small_world import SmallWorld


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


def test_graph_finds_what_brute_force_finds():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 32))
    vectors = (centres[:, None] + 0.1 * draw.normal(size=(60, 50, 32))).reshape(-1, 32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = SmallWorld.build(vectors).within(vectors, 0.93, 32)
    true = (vectors @ vectors.T >= 0.93)
    assert true[a, b].all() and len(a) >= 0.95 * true.sum()


def test_near_vectors(spark):
    nan, x = float("nan"), [1.0, 0.0, 0.1]
    rows = [(1, x, 0), (2, x, 0), (3, [2.0, 0.1, 0.2], 0), (4, x, 1), (5, x, None), (6, None, 0), (7, [0.0] * 3, 0),
            (8, [nan, 1.0, 1.0], 0), (9, [None, 1.0, 1.0], 0), (10, [], 0), (11, [-1.0, 0.0, 0.0], 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rep string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table).collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 12)}
    assert near_vectors(table.filter("vec_id < 0")).count() == 0
