"""Level shifts, seasonal outliers and the standing of entities against plain searches, on invented series."""

import datetime as dt
import itertools
import random
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from tessera.operators import shapes
from tessera.operators.standing import known_on_date
from tessera.sources.schemas import PANEL_OBSERVATIONS

PANEL = "series_id string, native_frequency string, month_key int, value decimal(18,6), n_points long"


def _panel(spark, series):
    """Long monthly rows of series given as month numbers and values."""
    rows = []
    for name, months in series.items():
        for m, v in months:
            end = dt.date(m // 12 + (m % 12 == 11), (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)
            rows.append((name, "M", end.year * 10000 + end.month * 100 + end.day, Decimal(str(round(v, 6))), 1))
    return spark.createDataFrame(rows, PANEL)


def _cost(values, cuts, penalty):
    ends = [0, *cuts, len(values)]
    spread = lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
    return sum(spread(values[a:b]) for a, b in zip(ends, ends[1:])) + len(cuts) * penalty * spread(values)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_equal_an_exhaustive_search(seed):
    r = random.Random(seed)
    values = [r.choice((0, 0, 3, 8)) + r.random() for _ in range(13)]
    values = sorted(values[:6]) + values[6:]
    possible = [c for n in range(4) for c in itertools.combinations(range(1, 13), n)
                if all(b - a >= 3 for a, b in zip((0, *c), (*c, 13)))]
    best = min(_cost(values, c, 0.05) for c in possible)
    for a, b in ((1, 0), (1000, 7), (0.001, -5e3)):
        cuts = shapes.best_cuts(np.array(values) * a + b, shortest=3)
        assert all(y - x >= 3 for x, y in zip((0, *cuts), (*cuts, 13))) and _cost(values, cuts, 0.05) == pytest.approx(best)


def test_level_shifts(spark):
    start = 2010 * 12
    months = [start + i for i in range(60) if i not in (30, 31)]  # a gap does not matter
    planted = [(m, (10 if m < start + 25 else 20) + (m % 3) / 10) for m in months]
    rows = shapes.level_shifts(_panel(spark, {"shift": planted, "flat": [(m, 5) for m in months], "short": planted[13:36]})).collect()
    assert [(r.series_id, r.month_key) for r in rows] == [("shift", 20120229)]
    assert rows[0].level_before == pytest.approx(10.1, abs=0.01) and rows[0].level_after == pytest.approx(20.1, abs=0.01)
    assert shapes.level_shifts(_panel(spark, {"flat": [(start, 1)]}).limit(0)).count() == 0


def _expected_by_hand(months, values):
    season = dict.fromkeys(range(12), 0.0)
    for _ in range(5):
        trend = {}
        for m in months:
            near = [(k, v - season[k % 12]) for k, v in zip(months, values) if abs(k - m) <= 6]
            slopes = [(b - a) / (j - i) for (i, a), (j, b) in itertools.combinations(near, 2)]
            slope = median(slopes) if slopes else 0.0
            trend[m] = median(v - slope * (k - m) for k, v in near)
        for c in {m % 12 for m in months}:
            season[c] = median(v - trend[m] for m, v in zip(months, values) if m % 12 == c)
    return [trend[m] + season[m % 12] for m in months]


def test_expected_values_equal_a_plain_version():
    r = random.Random(3)
    months = sorted(r.sample(range(24000, 24090), 50)) + [24200]  # the last has no neighbours
    values = [m / 9 + 5 * (m % 12 == 11) + r.gauss(0, 1) for m in months]
    got = shapes.expected_values(np.array(months), np.array(values))
    assert got == pytest.approx(_expected_by_hand(months, values))


def test_seasonal_outliers(spark):
    r = random.Random(1)
    months = range(2010 * 12, 2016 * 12)
    series = [(m, m % 1000 / 10 + 30 * (m % 12 == 11) + r.uniform(-0.1, 0.1)) for m in months]
    planted = [(m, v + 20 * (m == 2013 * 12 + 4)) for m, v in series]  # December peaks are no outliers
    rows = shapes.seasonal_outliers(_panel(spark, {"odd": planted, "fine": series, "short": planted[-35:]})).collect()
    assert [(r.series_id, r.month_key) for r in rows] == [("odd", 20130531)]
    assert float(rows[0].value) - rows[0].expected_value == pytest.approx(20, abs=0.3)


def test_known_on_date(spark):
    r = random.Random(2)
    day, rows = dt.date(2024, 1, 1), []
    for entity, series, frequency, n, step in (("a", "X", "D", 40, 4), ("a", "Y", "M", 5, 33), ("A", "X", "D", 9, 12), ("b", "Q", "Q", 3, 200),
                                               ("b", "X", "D", 20, 20), ("b", "X", "M", 6, 40), ("b", "Z", "W", 9, 7)):
        for i in range(n):
            at = day + dt.timedelta(days=i * step + r.randrange(step))
            rows += [(entity, series, at, Decimal(r.randrange(9)), False, frequency)] * r.choice((1, 1, 2))
            rows.append((entity, series, at + dt.timedelta(days=1), None, r.random() < 0.5, frequency))
    rows += [("a", "X", None, Decimal(1), False, "D"), ("a", "X", rows[0][2], Decimal(8), False, "D"), ("c", "X", day, None, True, "D")]
    panel = spark.createDataFrame(rows, "entity_id string, series_id string, observation_date date, observation_value decimal(18,6), "
                                        "is_missing boolean, native_frequency string")
    limits, expected = {"D": 7, "M": 62, "Q": 184}, []
    valid = [x for x in rows if x[2] and x[3] is not None and not x[4] and x[5] in limits]
    for entity in {x[0] for x in valid}:
        own = [x for x in valid if x[0] == entity]
        at = min(x[2] for x in own)
        while at <= max(x[2] for x in own):
            for series in {x[1] for x in own} if at.weekday() < 5 else ():
                known = [(x[2], x[3]) for x in own if x[1] == series and 0 <= (at - x[2]).days <= limits[x[5]]]
                if known:
                    expected.append((entity, at, series, max(known)[1], max(known)[0], (at - max(known)[0]).days))
            at += dt.timedelta(days=1)
    assert sorted(map(tuple, known_on_date(panel).collect())) == sorted(expected)


def test_known_values_are_not_sorted_by_day(spark):
    plan = known_on_date(spark.createDataFrame([], PANEL_OBSERVATIONS))._jdf.queryExecution().executedPlan().toString()
    days = plan.split("Generate explode", 1)
    assert len(days) == 2 and "Sort" not in days[0] and "Aggregate" not in days[0]
