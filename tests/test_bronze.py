"""Landed responses: what is stored, how often bodies are read, and refreshes of a lasting warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import ingest, profile
from tessera.sources.schemas import RESPONSES
from tessera.sources.tables import Warehouse
from tessera.streaming import jobs

AT = dt.datetime(2026, 1, 1)
GOOD = '{"observations":[{"date":"2020-01-01","value":"1"},{"date":"2020-01-02","value":"."}]}'


def _responses(spark, rows):
    """Made-up responses, given as id, series, endpoint, status and body."""
    full = [dict(response_id=i, fetch_id="f" if i < 9 else "g", fetched_ts_utc=AT, series_id=s, endpoint=e, http_status_code=c, body=b,
                 source_url="https://x.test/?api_key=made-up&a=1") for i, s, e, c, b in rows]
    return spark.createDataFrame([tuple(r[n] for n in RESPONSES.fieldNames()) for r in full], RESPONSES)


DATA = "series/observations"
ROWS = [(1, "A", DATA, 200, GOOD), (2, "A", DATA, 200, GOOD), (3, " a", DATA, 200, "{}"), (4, "B", DATA, 200, "{'observations':[]}"),
        (5, "B", DATA, 500, "<html>"), (6, "B", "series", 200, "{}"), (7, "C", DATA, 200, None), (8, "C", DATA, 500, GOOD)]


def test_each_body_is_parsed_once(spark):
    plan = ingest.response_outcomes(_responses(spark, ROWS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(observations") == 1
    outcomes = spark.createDataFrame([(1, True, 2)], "response_id long, stored boolean, element_count int")
    assert "from_json" not in ingest.bronze_rows(_responses(spark, ROWS), outcomes)._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("body", ["{'seriess':[{'title':'x'}]}", '{"seriess":[{"title":"x"}],"n":NaN}', '{"seriess":[{"title":"x"}]} and more'])
def test_metadata_must_be_json(spark, body):
    good = '{"seriess":[{"title":"x","frequency":"Daily"}]}'
    df = _responses(spark, [(1, "A", "series", 200, body), (2, "A", DATA, 200, GOOD), (3, "B", "series", 200, good), (4, "B", DATA, 200, GOOD)])
    assert [(r.series_id, r.error_type) for r in profile.profile_errors(df).collect()] == [("A", "JSONDecodeError")]
    assert [(r.series_id, r.metric_name) for r in profile.series_metadata(df).collect()] == [("B", "x")]
    assert [r.series_id for r in profile.source_profile(df).collect()] == ["B"]


def test_status_view_rewrites_one_part_for_one_run(spark, sf001, tmp_path):
    wh, log = Warehouse(spark, str(tmp_path / "wh"), seed=sf001), str(tmp_path / "log")
    rows = wh.read("run_log")
    rows.coalesce(1).write.mode("append").parquet(log)
    jobs.run_status_view(spark, (log, None), wh, str(tmp_path / "checkpoint"))
    before, run = set(wh.paths("run_status")), rows.filter("run_id is not null").first()
    one = rows.filter((F.col("run_log_id") == run.run_log_id)).withColumn("run_log_id", F.lit(10**12)).withColumn("status", F.lit("AGAIN"))
    one.coalesce(1).write.mode("append").parquet(log)
    jobs.run_status_view(spark, (log, None), wh, str(tmp_path / "checkpoint"))
    after = set(wh.paths("run_status"))
    assert len(before) > 5 and len(before - after) == len(after - before) == 1
    got = wh.read("run_status")
    assert [(r.run_id, r.pipeline_name) for r in got.filter("status = 'AGAIN'").collect()] == [(run.run_id, run.pipeline_name)]
    assert got.count() == rows.select("pipeline_name", "run_id").distinct().count()
