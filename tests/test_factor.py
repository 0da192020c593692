"""The common factor against a singular value decomposition of the whole panel, on invented series."""

from collections import Counter

import numpy as np
import pytest

from tessera.operators.factor import common_factor
from tessera.session import new_work_root
from tessera.sources.tables import Warehouse
from tests.test_shapes import _panel

START = 2012 * 12


def _series(seed=3, n=9, months=50):
    r = np.random.default_rng(seed)
    shared = np.cumsum(r.normal(size=months))
    return {f"s{i}": [(START + m, float(shared[m] * (i % 3 - 1.2) + r.normal())) for m in range(i, months - i) if m % 11 != i]
            for i in range(n)}


def _by_hand(series):
    months = sorted({m for rows in series.values() for m, _ in rows})
    z = np.zeros((len(series), len(months)))
    for i, name in enumerate(sorted(series)):
        values = np.array([round(v, 6) for _, v in series[name]])
        z[i, [months.index(m) for m, _ in series[name]]] = (values - values.mean()) / values.std(ddof=1)
    weights = np.linalg.svd(z)[0][:, 0]
    weights *= np.sign(weights[np.abs(weights).argmax()])
    scores = weights @ z
    return weights, scores / scores.std(ddof=1)


def _run(spark, panel):
    wh = Warehouse(spark, new_work_root(spark, "factor-test"))
    rows = sorted(common_factor(panel, wh).collect())
    return rows, {r.series_id: r.weight for r in wh.read("factor_weights").collect()}


def test_factor_equals_a_decomposition_of_all_series(spark):
    series = _series()
    # A constant series and one of a single month take no part, also not in months that only they have.
    others = {"flat": [(START - 5, 2), (START - 4, 2)], "once": [(START - 3, 7)]}
    rows, weights = _run(spark, _panel(spark, series | others).repartition(5))
    expected, factor = _by_hand(series)
    assert [weights.pop(name) for name in sorted(series)] == pytest.approx(expected.tolist(), abs=1e-7) and not weights
    assert [r.factor for r in rows] == pytest.approx(factor.tolist(), abs=1e-6)
    present = Counter(m for values in series.values() for m, _ in values)
    assert [r.n_series for r in rows] == [present[m] for m in sorted(present)]
    scaled = {name: [(m, v * 40 + 1000) for m, v in values] for name, values in series.items()}
    assert [r.factor for r in _run(spark, _panel(spark, scaled))[0]] == pytest.approx(factor.tolist(), abs=1e-4)


def test_factor_of_one_series_and_of_none(spark):
    rows, weights = _run(spark, _panel(spark, {"own": [(START, 1), (START + 1, 2), (START + 2, 3)]}))
    assert weights == {"own": pytest.approx(1.0)}
    assert [(r.month_key, r.n_series) for r in rows] == [(20120131, 1), (20120229, 1), (20120331, 1)]
    assert [r.factor for r in rows] == pytest.approx([-1, 0, 1], abs=1e-9)
    assert _run(spark, _panel(spark, {"flat": [(START, 1), (START + 1, 1)]})) == ([], {})
