"""Which bodies count as JSON, and what their observation arrays hold."""

import pytest

from tessera.operators import ingest
from tessera.sources.tables import Warehouse

# made-up bodies: valid?, number of elements, values of the dated elements
BODIES = [
    ('{"observations":[{"date":"2020-01-01","value":"1"}]}', True, 1, ["1"]),
    ('{"observations":[5,{"date":"2020-01-01","value":"1"}]}', True, 2, ["1"]),
    ("{'observations':[{'date':'2020-01-01','value':'1'}]}", False, 0, []),
    ('{"count":NaN,"observations":[{"date":"2020-01-01","value":"1"}]}', False, 0, []),
    ('{"observations":[{"date":"2020-01-01","value":"1"}]} trailing', False, 0, []),
    ('{"observations":[{"date":"2020-01-01","value":"1\n2"}]}', False, 0, []),
    ('[{"date":"2020-01-01","value":"1"}]', True, 0, []),
    ('{"observations":"none"}', True, 0, []),
    ("{}", True, 0, []),
    ("", False, 0, []),
    ('{"observations":[{"date":"2020', False, 0, []),
]


def _payloads(spark, bodies):
    return spark.createDataFrame([(i, "r", "S", None, b) for i, b in enumerate(bodies)],
                                 "raw_id long, run_id string, series_id string, ingestion_ts_utc timestamp_ntz, response_json string")


def test_validity_counts_and_rows(spark):
    payloads = _payloads(spark, [b for b, *_ in BODIES])
    got = {r.raw_id: (r.valid_json, r.element_count) for r in ingest.parse_payloads(payloads).collect()}
    rows = ingest.flatten_observations(payloads).collect()
    for i, (body, valid, count, values) in enumerate(BODIES):
        assert got[i] == (valid, count), body
        assert [r.value_text for r in rows if r.raw_id == i] == values, body


def test_a_committed_tag_is_never_replaced(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append("notes", spark.createDataFrame([("first",)], "text string"), tag="stream-a-0")
    wh.append("notes", spark.createDataFrame([("again",)], "text string"), tag="stream-a-0")
    wh.append("notes", spark.createDataFrame([("other",)], "text string"), tag="stream-b-0")
    assert {r.text for r in wh.read("notes").collect()} == {"first", "other"}
