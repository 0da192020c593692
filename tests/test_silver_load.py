"""The silver load against a plain-Python replay of its rules on the smallest tables."""

import datetime as dt
import os
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tessera.plans import silver
from tessera.sources.schemas import LOAD_TRACKER, OBSERVATIONS, PAYLOADS
from tessera.sources.tables import Warehouse, read_table

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _date(text):
    if not isinstance(text, str) or not DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _value(text):
    if text == ".":
        return None, True
    if text is None:
        return None, False
    try:
        d = Decimal(str(text).strip())
    except InvalidOperation:
        return None, False
    if not d.is_finite():
        return None, False
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return (q, False) if abs(q) < Decimal(10) ** 12 else (None, False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_load_matches_replay(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    payloads = read_table(spark, sf001, "payloads").collect()
    tracker = read_table(spark, sf001, "load_tracker").collect()
    stored = read_table(spark, sf001, "observations").collect()
    catalog = read_table(spark, sf001, "series_catalog").collect()
    done = {t.run_id for t in tracker if t.pipeline_name == "load_silver_from_bronze" and t.status == "SUCCESS"}
    freq = {}
    for c in catalog:
        freq[c.series_id] = min(freq.get(c.series_id, c.native_frequency), c.native_frequency)
    first_ts, failed, staged = {}, set(), defaultdict(list)
    for p in payloads:
        if p.run_id in done:
            continue
        first_ts[p.run_id] = min(first_ts.get(p.run_id, p.ingestion_ts_utc), p.ingestion_ts_utc)
        try:
            body = json.loads(p.response_json)
        except ValueError:
            failed.add(p.run_id)
            continue
        arr = body.get("observations") if isinstance(body, dict) else None
        for pos, e in enumerate(arr if isinstance(arr, list) else []):
            raw_date = e.get("date") if isinstance(e, dict) else None
            if raw_date is None:
                continue
            d = _date(raw_date)
            if d is None:
                failed.add(p.run_id)
                continue
            v, m = _value(e.get("value"))
            staged[p.run_id].append((p.series_id, d, v, m, p.raw_id, pos))
    winners = {}
    for run, rows in staged.items():
        if run in failed:
            continue
        for s, d, v, m, raw_id, pos in rows:
            rank = (first_ts[run], run, raw_id, pos)
            if (s, d) not in winners or rank > winners[(s, d)][0]:
                winners[(s, d)] = (rank, (v, m, freq.get(s, "U"), run, raw_id))
    by_key = defaultdict(list)
    for o in stored:
        if o.series_id is not None and o.observation_date is not None:
            by_key[(o.series_id, o.observation_date)].append(
                (o.observation_value, o.is_missing, o.native_frequency, o.run_id, o.source_raw_id))
    expected = {}
    for key, (_, row) in winners.items():
        old = by_key.get(key)
        if not old:
            expected[key] = row + ("INSERT",)
        elif any(o != row for o in old):
            expected[key] = row + ("UPDATE",)
    got = {(r.series_id, r.observation_date): (r.observation_value, r.is_missing, r.native_frequency, r.run_id,
                                               r.source_raw_id, r.action)
           for r in silver.silver_load(spark, sf001).collect()}
    assert got == expected


def test_rebuild_equals_loading_every_run(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for name in ("payloads", "series_catalog"):
        wh.overwrite(name, read_table(spark, sf001, name))
    loaded = silver.load_runs(wh).drop("action", "ingestion_ts_utc").collect()
    rebuilt = silver.silver_rebuild_from_bronze(spark, sf001).drop("ingestion_ts_utc").collect()
    assert loaded and Counter(loaded) == Counter(rebuilt)


def test_forced_run_is_loaded_whatever_the_tracker_says(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    at, day = dt.datetime(2024, 1, 9), lambda d: dt.date(2024, 1, d)
    body = json.dumps({"observations": [{"date": f"2024-01-0{d}", "value": v} for d, v in ((1, "5"), (2, "6"), (3, "."))]})
    wh.overwrite("payloads", spark.createDataFrame([(1, "r", at, "A", None, 200, 3, body), (2, "s", at, "A", None, 200, 3, body)], PAYLOADS))
    done = dict(silver_load_tracker_id=1, run_id="r", pipeline_name="load_silver_from_bronze", status="SUCCESS")
    wh.overwrite("load_tracker", spark.createDataFrame([tuple(done.get(c) for c in LOAD_TRACKER.fieldNames())], LOAD_TRACKER))
    wh.overwrite("observations", spark.createDataFrame(
        [("A", day(1), Decimal(5), False, "U", "r", at, 1), ("A", day(2), Decimal(1), False, "U", "q", at, 0)], OBSERVATIONS))
    now = dt.datetime(2024, 2, 1)
    got = silver.load_runs(wh, now, run_id="r", record=False).orderBy("observation_date").collect()
    assert [tuple(r) for r in got] == [("A", day(2), Decimal(6), False, "U", "r", now, 1, "UPDATE"), ("A", day(3), None, True, "U", "r", now, 1, "INSERT")]
    assert wh.read("load_tracker").count() == 1 and wh.read("observations").count() == 3
