"""Panel queries checked against brute-force computations over the same rows."""

import math
from collections import defaultdict

from tessera.plans import quality
from tessera.sources.tables import read_table


def _prev_key(key):
    y, m = key // 10000, key // 100 % 100
    y, m = (y - 1, m)
    import calendar
    return y * 10000 + m * 100 + calendar.monthrange(y, m)[1]


def test_yoy_matches_brute_force(spark, sf01):
    panel = {(r.series_id, r.native_frequency, r.month_key): r.value
             for r in quality.monthly_panel(spark, sf01).collect()}
    for r in quality.panel_yoy_change(spark, sf01).collect():
        ya = panel.get((r.series_id, r.native_frequency, _prev_key(r.month_key)))
        assert r.year_ago_value == ya
        if ya is None:
            assert r.yoy_change is None and r.yoy_pct is None
        else:
            assert r.yoy_change == r.value - ya
            if ya != 0:
                assert math.isclose(r.yoy_pct, 100.0 * (float(r.value) / float(ya) - 1.0), rel_tol=1e-9, abs_tol=1e-9)


def test_zscores_match_brute_force(spark, sf01):
    groups = defaultdict(list)
    rows = quality.panel_zscores(spark, sf01).collect()
    for r in rows:
        groups[(r.series_id, r.native_frequency)].append(float(r.value))
    for r in rows:
        xs = groups[(r.series_id, r.native_frequency)]
        if len(xs) < 2:
            assert r.z is None
            continue
        mean = sum(xs) / len(xs)
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (len(xs) - 1))
        if sd == 0:
            assert r.z is None
        else:
            assert math.isclose(r.z, (float(r.value) - mean) / sd, rel_tol=1e-9, abs_tol=1e-9)


def test_quantiles_within_rank_error(spark, sf01):
    obs = read_table(spark, sf01, "observations")
    values = defaultdict(list)
    for r in obs.filter("NOT is_missing AND observation_value IS NOT NULL AND observation_date IS NOT NULL") \
            .select("series_id", "observation_value").collect():
        values[r.series_id].append(float(r.observation_value))
    out = quality.panel_value_quantiles(spark, sf01).collect()
    assert {r.series_id for r in out} == set(values)
    for r in out:
        xs = sorted(values[r.series_id])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
