"""The versioned table store: bases, appends, tagged appends and seeds."""

import os
import tempfile

from tessera.sources.tables import Warehouse


def test_generations(spark):
    root = tempfile.mkdtemp(prefix="tessera-wh-")
    wh = Warehouse(spark, os.path.join(root, "wh"))
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert wh.paths("t") == []
    wh.overwrite("t", a)
    wh.append("t", spark.createDataFrame([(2, "y")], "k int, v string"))
    assert sorted(r.k for r in wh.read("t").collect()) == [1, 2]
    wh.append("t", spark.createDataFrame([(3, "z")], "k int, v string"), tag="b1")
    wh.append("t", spark.createDataFrame([(3, "z")], "k int, v string"), tag="b1")
    assert sorted(r.k for r in wh.read("t").collect()) == [1, 2, 3]
    wh.overwrite("t", spark.createDataFrame([(9, "n")], "k int, v string"))
    assert [r.k for r in wh.read("t").collect()] == [9]


def test_seed_is_first_base(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"), seed=sf001)
    n = wh.read("run_log").count()
    assert n > 0
    wh.append("run_log", wh.read("run_log").limit(1))
    assert wh.read("run_log").count() == n + 1
