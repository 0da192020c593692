"""Edge cases of the operators on small hand-made rows."""

import datetime as dt
import json
from decimal import Decimal

from tessera.functions import count_key_leaks, parse_value, redact_api_key, strict_date
from tessera.operators import ingest
from tessera.sources.schemas import OBSERVATIONS, PAYLOADS

D = dt.date


def test_value_parsing(spark):
    texts = [".", "abc", "", "1,000", "1234567890123", None, "1.2345675", " 3.25 ", "1e3", "NaN", "-0.0000005"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_value("t").alias("v"), ingest.is_missing_marker("t").alias("m")).collect()
    got = [(r.v, r.m) for r in rows]
    assert got == [
        (None, True), (None, False), (None, False), (None, False), (None, False), (None, False),
        (Decimal("1.234568"), False), (Decimal("3.250000"), False), (Decimal("1000.000000"), False),
        (None, False), (Decimal("-0.000001"), False),
    ]


def test_strict_dates(spark):
    texts = ["2026-02-30", "2026-2-3", "2024-02-29", " 2026-01-01", "2026-01-01T00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d for r in df.select(strict_date("t").alias("d")).collect()] == [
        None, None, D(2024, 2, 29), None, None, None]


def test_key_redaction(spark):
    # made-up URLs and keys for the test
    texts = ["https://x.test/a?api_key=abc123&x=1", "u?API_KEY=k1 and api_key=***", "api_key=&z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(redact_api_key("t").alias("r"), count_key_leaks("t").alias("n")).collect()
    assert rows[0].r == "https://x.test/a?api_key=***&x=1" and rows[0].n == 1
    assert rows[1].n == 1 and "k1" not in rows[1].r
    assert rows[2].n == 0 and rows[3].n == 0 and rows[3].r is None


def _payload(raw_id, run_id, ts, series, body):
    return (raw_id, run_id, ts, series, None, 200, None, body)


def _body(obs):
    return json.dumps({"count": len(obs), "observations": obs})


def test_flatten_and_faults(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        _payload(1, "r1", t, "A", _body([{"date": "2020-01-01", "value": "1"}, {"value": "2"},
                                         {"date": None, "value": "3"}, {"date": "2020-01-02", "value": "."}])),
        _payload(2, "r1", t, "B", "{}"),
        _payload(3, "r2", t, "A", '{"observations":[]}'),
        _payload(4, "r3", t, "A", '{"observations":[{"date":"2020-01-0'),  # truncated on purpose
        _payload(5, "r4", t, "A", _body([{"date": "2026-02-30", "value": "1"}, {"date": "2020-03-01", "value": "1"}])),
    ]
    p = spark.createDataFrame(rows, PAYLOADS)
    flat = ingest.flatten_observations(p).orderBy("raw_id", "position").collect()
    assert [(r.raw_id, r.position, r.observation_date, r.value_text) for r in flat] == [
        (1, 0, D(2020, 1, 1), "1"), (1, 3, D(2020, 1, 2), "."), (5, 1, D(2020, 3, 1), "1")]
    faults = {r.raw_id: r.reason for r in ingest.payload_faults(p).collect()}
    assert faults == {4: "invalid_json", 5: "invalid_date"}
    counts = {r.raw_id: r.element_count for r in ingest.parse_payloads(p).collect()}
    assert counts == {1: 4, 2: 0, 3: 0, 4: 0, 5: 2}


def _obs(spark, rows):
    full = [(s, d, None if v is None else Decimal(str(v)), v is None and m, "X", "r", dt.datetime(2026, 1, 1), None)
            for s, d, v, m in rows]
    return spark.createDataFrame(full, OBSERVATIONS)


def _runs_payloads(spark):
    # two made-up runs: run "zz" is older than run "aa" although its id sorts later
    a = [{"date": "2020-01-01", "value": "1"}, {"date": "2020-01-02", "value": "2"},
         {"date": "2020-01-02", "value": "5"}]
    b = [{"date": "2020-01-01", "value": "1"}, {"date": "2020-01-02", "value": "3"},
         {"date": "2020-01-03", "value": "."}]
    rows = [_payload(10, "zz", dt.datetime(2026, 1, 1), "S", _body(a)),
            _payload(20, "aa", dt.datetime(2026, 2, 1), "S", _body(b))]
    return spark.createDataFrame(rows, PAYLOADS)
