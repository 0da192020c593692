"""Streams resume from their checkpoint without repeating work."""

import os
import tempfile

from tessera.plans import audit
from tessera.sources.tables import Warehouse
from tessera.streaming import jobs


def test_bronze_stream_restart_stores_each_response_once(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-stream-"), seed=sf001)
    before = wh.read("payloads").count()
    ckpt = os.path.join(wh.root, "_ckpt")
    src = jobs._source(spark, sf001, "responses")
    jobs.ingest_stream(wh, src, ckpt)
    after_first = wh.read("payloads").count()
    jobs.ingest_stream(wh, src, ckpt)
    assert wh.read("payloads").count() == after_first > before


def test_run_status_stream_equals_batch_view(spark, sf001):
    got = jobs.run_status_stream(spark, sf001)
    want = audit.final_status_by_run(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_silver_stream_restart_loads_nothing_twice(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-stream-"), seed=sf001)
    ckpt = os.path.join(wh.root, "_ckpt")
    src = jobs._source(spark, sf001, "payloads")
    jobs.silver_stream(wh, src, ckpt)
    tracker_rows = wh.read("load_tracker").count()
    obs = wh.read("observations").count()
    jobs.silver_stream(wh, src, ckpt)
    assert wh.read("load_tracker").count() == tracker_rows
    assert wh.read("observations").count() == obs
