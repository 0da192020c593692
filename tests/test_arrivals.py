"""A stream reads its log of elements only for runs that no longer hold as they were loaded; all rows are invented."""

import datetime as dt
import json

from tessera.plans import silver
from tessera.sources.schemas import PAYLOADS
from tessera.sources.tables import Warehouse


def _payload(raw_id, run, day, values, month=1):
    body = json.dumps({"observations": [{"date": d, "value": v} for d, v in values.items()]})
    return raw_id, run, dt.datetime(2026, month, day), "S", None, 200, len(values), body


BATCHES = [
    [_payload(1, "first", 5, {"2020-01-01": "1", "2020-01-02": "1"})],
    [_payload(2, "second", 6, {"2020-01-01": "2", "2021-01-01": "2"})],
    [_payload(3, "third", 7, {"2020-01-01": "3", "2020-01-03": "3"})],
    [_payload(4, "third", 7, {"2020-02-30": "x"})],  # the run proves faulty after part of it was loaded
    [_payload(5, "first", 9, {"2020-01-02": "5"})],
    [_payload(6, "first", 1, {"2020-01-05": "6"}), _payload(7, "second", 2, {}, month=2)],
    [_payload(8, "second", 1, {"2020-01-02": "8"})],  # older than thought: now it comes before the first run
]


def test_late_faults_and_new_orders_end_as_one_load(spark, tmp_path, monkeypatch):
    wh, read = Warehouse(spark, str(tmp_path / "stream")), []
    plain = Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda self, name, *a, **k: (read.append(name), plain(self, name, *a, **k))[1])
    arrivals, logged = silver.Arrivals(wh, "s"), []
    for i, rows in enumerate(BATCHES):
        read.clear()
        arrivals.load(spark.createDataFrame(rows, PAYLOADS), i)
        logged.append("silver_elements_s" in read)
        if i not in (3, 5, 6):  # compare after each change to what was loaded before
            continue
        one = Warehouse(spark, str(tmp_path / f"load-{i}"))
        one.overwrite("payloads", spark.createDataFrame([r for batch in BATCHES[:i + 1] for r in batch], PAYLOADS))
        want = silver.load_runs(one)
        assert sorted(map(tuple, arrivals.changes().collect())) == sorted(map(tuple, want.collect())), i
        assert sorted(map(tuple, wh.read("observations").collect())) == sorted(map(tuple, one.read("observations").collect())), i
    assert logged == [False, False, False, True, False, True, True]
