"""Close vectors that differ by less than the grid can tell."""

import numpy as np

from tessera.llm import near_vectors


def test_crowded_cell_is_cut(spark, monkeypatch):
    join = near_vectors._join

    def limited(cosine, width):
        compare = join(cosine, width)

        def run(table):
            assert table.num_rows <= 200, "two blocks of 50 should not hold this many"
            return compare(table)
        return run

    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    monkeypatch.setattr(near_vectors, "_join", limited)
    g = np.random.default_rng(0)
    x = np.vstack([g.normal(size=8) + g.normal(0, 1e-9, (400, 8)), g.normal(size=(100, 8))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(500)] == links.tolist()
    assert {got[i].component_id for i in range(400)} == {0}
