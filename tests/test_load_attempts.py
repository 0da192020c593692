"""Loads leave an honest trail, and streams end where one batch load does."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.plans import silver
from tessera.sources.tables import Warehouse, read_table


@pytest.fixture
def wh(spark, sf001):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tessera-load-"), seed=sf001)


def _new_attempts(wh, sf001):
    last = read_table(wh.spark, sf001, "load_tracker").agg(F.max("silver_load_tracker_id")).first()[0]
    return wh.read("load_tracker").filter(F.col("silver_load_tracker_id") > last).collect()


def test_reload_adds_one_attempt(spark, wh, sf001):
    before = {r.silver_load_tracker_id: r for r in read_table(spark, sf001, "load_tracker").collect()}
    rows = silver.reload_run(wh).orderBy("attempt").collect()
    assert [r.attempt for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 1
    assert rows[-1].status == "SUCCESS" and rows[-1].total_rows_staged > 0
    after = {r.silver_load_tracker_id: r for r in wh.read("load_tracker").collect()}
    assert len(after) == len(before) + 1 and all(after[i] == r for i, r in before.items())
    assert silver.reload_run(wh, "no such run").count() == 0
