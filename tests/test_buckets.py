"""Loads rewrite only the years and series of silver that they bring values for."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import silver
from tessera.sources.schemas import PAYLOADS
from tessera.sources.tables import Warehouse


def _land(wh, run, series, day):
    body = '{"observations": [{"date": "%s", "value": "7"}]}' % day
    rows = [(10**9 + i, run, dt.datetime(2031, 1, 2), s, "", 200, 1, body) for i, s in enumerate(series)]
    wh.append("payloads", wh.spark.createDataFrame(rows, PAYLOADS))


def test_last_month_of_all_series_leaves_earlier_years(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path), seed=sf001)
    silver.load_runs(wh)
    wh.overwrite("observations", wh.read("observations"))
    rows, before = wh.read("observations").collect(), set(wh.paths("observations"))
    series = sorted({r.series_id for r in rows})
    _land(wh, "one more run", series, "2026-05-31")
    changed = silver.load_runs(wh).filter(F.col("run_id") == "one more run").collect()
    after = set(wh.paths("observations"))
    year = {int(re.search(r"bucket=(\d+)", p)[1]) // 4 for p in before ^ after}
    assert len(changed) == len(series) and year == {2026 - 1994} and 0 < len(before - after) <= 4
    new = {(r.series_id, r.observation_date) for r in changed}
    kept = [tuple(r) for r in rows if (r.series_id, r.observation_date) not in new]
    assert Counter(map(tuple, wh.read("observations").collect())) == Counter([*kept, *(tuple(r)[:-1] for r in changed)])


def test_a_table_in_one_piece_is_replaced_bit_by_bit(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path), seed=sf001)
    rows = wh.read("observations").collect()
    _land(wh, "one more run", ["DGS10"], "2031-01-01")
    changed = silver.load_runs(wh, run_id="one more run").collect()
    assert len(changed) == 1 and len(wh.paths("observations")) == 2
    assert Counter(map(tuple, wh.read("observations").collect())) == Counter([*map(tuple, rows), tuple(changed[0])[:-1]])
    assert not wh.superseded("observations")
    wh.overwrite("observations", wh.read("observations"))
    assert len(wh.superseded("observations")) == 1


def test_a_bucket_can_become_empty(spark, tmp_path, sf001):
    wh = Warehouse(spark, str(tmp_path), seed=sf001)
    day = wh.read("observations").filter("series_id = 'DGS10' and observation_date = '2025-03-03'")
    buckets, total = wh.buckets_of("observations", day), wh.read("observations").count()
    for _ in range(2):  # in one piece at first, then in buckets
        there = wh.read("observations", buckets=buckets).count()
        wh.replace("observations", day, buckets)
        assert there and wh.read("observations").count() == total - there + day.count()
        wh.replace("observations", day.limit(0), buckets)
        assert wh.read("observations", buckets=buckets).count() == 0 and wh.read("observations").count() == total - there
        total -= there
        wh.overwrite("observations", wh.read("observations").unionByName(day))
        total += day.count()


def test_strange_dates_have_a_bucket(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.sql("""select 's' series_id, d observation_date, cast(1 as decimal(18,6)) observation_value, false is_missing, 'D' native_frequency,
        'r' run_id, timestamp_ntz'2026-01-01' ingestion_ts_utc, 1L source_raw_id
        from values (date'0001-01-01'), (date'1939-12-31'), (date'1999-12-31'), (date'2000-01-01'), (date'9999-12-31'), (null) t(d)""")
    wh.overwrite("observations", rows)
    assert Counter(wh.read("observations").collect()) == Counter(rows.collect())
    assert len(wh.buckets_of("observations", rows)) == 4
