"""Near-duplicate vectors against all pairs.  All rows are made up."""

import numpy as np

from featuremill.llm import caps
from featuremill.llm.components import connected_components


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    near = base[:20] + 0.02 * rng.standard_normal((20, 32))
    vectors = np.concatenate([base, near, base[:5], 3 * base[5:8]])
    labels = [i % 3 for i in range(60)] + [i % 3 for i in range(20)] + [i % 3 for i in range(5)] + [i % 3 for i in range(5, 8)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, base[0].tolist(), None),
           (904, [None, 1.0], 1), (905, [], 1)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    found = {r.vec_id: r for r in caps.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    for i in range(len(vectors)):
        assert found[i].n_links == linked[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(linked[i])[0]
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)
    assert caps.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
