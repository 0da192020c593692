"""Gaps, lineage, panel and vintage reports against plain-Python versions of their rules."""

import datetime as dt
import json
import os
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from tessera.operators import gaps
from tessera.plans import quality
from tessera.sources.schemas import OBSERVATIONS
from tessera.sources.tables import read_table
from tests.test_silver_load import _date, _value

SCALES = ["sf0.001", "odd"]


def _valid(rows):
    return [r for r in rows if not r.is_missing and r.observation_value is not None and r.observation_date is not None]


def _period(date, frequency):
    """First day of the period that holds a date."""
    if frequency == "D":
        return date if date.weekday() < 5 else None
    if frequency == "W":
        return date - dt.timedelta(days=(date.weekday() + 1) % 7)
    return date.replace(day=1, month=date.month if frequency == "M" else (date.month - 1) // 3 * 3 + 1)


def _next(start, frequency):
    step = {"D": 1, "W": 7, "M": 31, "Q": 95}[frequency]
    after = start + dt.timedelta(days=step)
    while frequency == "D" and after.weekday() > 4:
        after += dt.timedelta(days=1)
    return _period(after, frequency)


@pytest.mark.parametrize("scale", SCALES)
def test_gaps_match_walk_through_the_calendar(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    filled = defaultdict(set)
    for r in _valid(read_table(spark, root, "observations").collect()):
        if r.native_frequency in gaps.ALLOWED and (p := _period(r.observation_date, r.native_frequency)):
            filled[r.series_id, r.native_frequency].add(p)
    want = set()
    for (series, frequency), periods in filled.items():
        at, missing = min(periods), []
        while at <= max(periods):
            if at not in periods:
                missing.append(at)
            elif missing:
                if len(missing) > gaps.ALLOWED[frequency]:
                    end = missing[-1] if frequency == "D" else _next(missing[-1], frequency) - dt.timedelta(days=1)
                    want.add((series, frequency, missing[0], end, len(missing)))
                missing = []
            at = _next(at, frequency)
    got = [tuple(r) for r in quality.series_gap_report(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_gaps_before_1970_and_at_weekends(spark):
    row = lambda day, f: ("S", dt.date.fromisoformat(day), Decimal(1), False, f, "r", None, None)
    obs = spark.createDataFrame([row("1960-01-01", "D"), row("1960-01-02", "D"), row("1960-01-06", "D"),
                                 row("1959-12-26", "W"), row("1960-01-10", "W"), row("1960-01-01", "X")], OBSERVATIONS)
    got = {tuple(r) for r in gaps.series_gaps(obs).collect()}
    assert got == {("S", "D", dt.date(1960, 1, 4), dt.date(1960, 1, 5), 2),
                   ("S", "W", dt.date(1959, 12, 27), dt.date(1960, 1, 9), 2)}
    assert gaps.series_gaps(obs, {"D": 2, "W": 2}).count() == 0


def _rounded(x, places):
    if x is None:
        return None
    scaled = abs(x) * 10 ** places * 2 + 1
    return (1 if x >= 0 else -1) * Decimal(int(scaled // 2)).scaleb(-places)


def _mean(values):
    return sum(map(Fraction, values)) / len(values) if values else None


def _index(months):
    """Month -> series -> values; returns month -> components and index."""
    parts = {}
    for month, by in months.items():
        ten, two = _mean(by["DGS10"]), _mean(by["DGS2"])
        parts[month] = (_rounded(Fraction(max(by["UNRATE"])), 4) if by["UNRATE"] else None,
                        _rounded(Fraction(max(by["DRCCLACBS"])), 4) if by["DRCCLACBS"] else None,
                        _rounded(_mean(by["DFF"]), 6), _rounded(None if None in (ten, two) else ten - two, 6))
    stats = []
    for column in zip(*parts.values()):
        known = [float(x) for x in column if x is not None]
        stats.append((statistics.mean(known), statistics.stdev(known)) if len(set(known)) > 1 else None)
    out = {}
    for month, row in parts.items():
        z = [sign * (float(x) - s[0]) / s[1] for x, s, sign in zip(row, stats, (1, 1, 1, -1)) if x is not None and s]
        out[month] = (row, sum(z) / len(z) if z else None)
    return out


def _close(a, b):
    return a is None and b is None or a is not None and b is not None and abs(float(a) - b) <= 0.0001


def _month_key(date):
    end = (date.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return int(end.strftime("%Y%m%d"))


@pytest.mark.parametrize("scale", SCALES)
def test_lineage_faults_match_lookup(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    payloads = {}
    for p in read_table(spark, root, "payloads").collect():
        try:
            body = json.loads(p.response_json)
        except ValueError:
            body = None
        listed = body.get("observations") if isinstance(body, dict) else None
        dated = {_date(e.get("date")): _value(e.get("value")) for e in listed or [] if isinstance(e, dict)}
        payloads[p.raw_id] = (p.run_id, p.series_id, {d: v for d, v in dated.items() if d})
    want = []
    for o in read_table(spark, root, "observations").collect():
        if o.source_raw_id is None:
            continue
        run, series, dated = payloads.get(o.source_raw_id, (None, None, {}))
        reason = ("no_payload" if run is None else "other_run" if run != o.run_id else "other_series" if series != o.series_id
                  else "no_element" if o.observation_date not in dated
                  else "other_value" if dated[o.observation_date] != (o.observation_value, o.is_missing) else None)
        if reason:
            want.append((o.series_id, o.observation_date, o.observation_value, o.is_missing, o.run_id, o.source_raw_id, reason))
    got = [tuple(r) for r in quality.lineage_trace_check(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
