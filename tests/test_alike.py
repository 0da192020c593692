"""Series that move together against a plain comparison of all pairs, on invented series."""

import itertools

import numpy as np
import pytest

from tessera.operators.alike import series_that_move_together
from tessera.session import new_work_root
from tessera.sources.tables import Warehouse
from tests.test_shapes import _panel

START = 1990 * 12


def _series(seed=5, n=24, months=120):
    """Mixtures of two random walks over different spans, with gaps."""
    r = np.random.default_rng(seed)
    walks = np.cumsum(r.normal(size=(2, months)), axis=1)
    out = {}
    for i in range(n):
        level = r.normal(size=2) @ walks + r.normal(size=months) * r.choice((0.1, 3))
        first, last = sorted(r.choice(months, 2, replace=False)) if i % 3 else (0, months)
        out[f"s{i}"] = [(START + m, float(level[m])) for m in range(first, last) if r.random() > 0.1]
    return out


def _by_hand(series, least, limit):
    found = {}
    for a, b in itertools.combinations(sorted(series), 2):
        x, y = dict(series[a]), dict(series[b])
        shared = sorted(set(x) & set(y))
        p, q = ([round(v[m], 6) for m in shared] for v in (x, y))
        if len(shared) >= least and len(set(p)) > 1 and len(set(q)) > 1:
            c = float(np.corrcoef(p, q)[0, 1])
            if c >= limit:
                found[a, b] = (c, len(shared))
    return found


def _run(spark, series, **how):
    rows = series_that_move_together(_panel(spark, series), Warehouse(spark, new_work_root(spark, "alike-test")), **how).collect()
    found = {(r.series_a, r.series_b): (r.correlation, r.months) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1000, 5])
def test_pairs_equal_a_comparison_of_all(spark, block):
    series = _series()
    own = series["s0"]
    series |= {
        "scaled": [(m, v * 1000 + 50_000) for m, v in own],
        "against": [(m, -v) for m, v in own],
        "flat": [(m, 3) for m, _ in own],
        # These hardly move, or not at all, in the months they share with others, and jump elsewhere.
        "late jump": [(m, 5) for m, _ in own] + [(START + 500, 1e6)],
        "late jump, alike": [(m, 5 + v / 1000) for m, v in own] + [(START + 500, 1e6)],
    }
    expected = _by_hand(series, 40, 0.7)
    found = _run(spark, series, least=40, limit=0.7, block=block)
    assert found.keys() == expected.keys() and len(found) > 10 and ("late jump, alike", "s0") in found
    for pair, (c, n) in expected.items():
        assert found[pair] == (pytest.approx(c, abs=1e-7), n)


def test_number_of_shared_months_and_no_series(spark):
    line = [(START + i, i % 7) for i in range(70)]
    series = {"a": line[:60], "b": line, "c": line[1:]}
    assert {k: n for k, (_, n) in _run(spark, series).items()} == {("a", "b"): 60, ("b", "c"): 69}
    assert _run(spark, {"short": line[:5]}) == {}
