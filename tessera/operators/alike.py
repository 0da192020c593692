"""Pairs of series whose monthly levels run alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.shapes import SERIES, monthly_histories
from tessera.sources.tables import Warehouse

#: Series in a block, on average, and rows of one block that are compared at a time.
BLOCK, ROWS = 1024, 256
PAIR = "series_a string, frequency_a string, series_b string, frequency_b string, correlation double, months long"


def _table(histories: pd.DataFrame, months: np.ndarray) -> np.ndarray:
    """A row per series: its distance from its mean in standard deviations, not a number where it has no value."""
    rows = np.full((len(histories), len(months)), np.nan)
    for row, own, values in zip(rows, histories["month"], histories["value"]):
        values = np.asarray(values, float)
        row[np.searchsorted(months, own)] = (values - values.mean()) / values.std()
    return rows


def _likely(a: np.ndarray, b: np.ndarray, least: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that share enough months and may reach the limit, from sums over their shared months.

    The sums lose digits where a series hardly moves in those months, so such pairs
    count as likely.
    """
    in_a, in_b = (~np.isnan(x) * 1.0 for x in (a, b))
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    n = in_a @ in_b.T
    some = np.maximum(n, 1)
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    spread_a, spread_b = (a * a) @ in_b.T - sum_a ** 2 / some, in_a @ (b * b).T - sum_b ** 2 / some
    together = a @ b.T - sum_a * sum_b / some
    still = np.minimum(spread_a, spread_b) < 1e-6 * n
    return np.nonzero((n >= least) & (still | (together >= (limit - 1e-5) * np.sqrt(np.maximum(spread_a * spread_b, 0)))))


def _correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``a`` with that of ``b`` over shared months, and their number; constant rows have none."""
    shared = ~np.isnan(a) & ~np.isnan(b)
    n = shared.sum(axis=1)
    moves, apart = np.ones(len(a), bool), []
    for x in (a, b):
        moves &= np.where(shared, x, -np.inf).max(axis=1) > np.where(shared, x, np.inf).min(axis=1)
        x = np.where(shared, x, 0.0)
        x = np.where(shared, x - (x.sum(axis=1) / n)[:, None], 0.0)
        apart.append(x / np.where(moves, np.sqrt((x * x).sum(axis=1)), 1.0)[:, None])
    return np.where(moves, (apart[0] * apart[1]).sum(axis=1), np.nan), n


def _compare(least: int, limit: float):
    names = [field.split()[0] for field in PAIR.split(", ")]

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        months = np.unique(np.concatenate(group["month"].to_list()))
        first, second = (group[group["own"] == block].reset_index(drop=True) for block in (low, high))
        a, b = _table(first, months), _table(second, months)
        found = [pd.DataFrame([], columns=names)]
        for at in range(0, len(a), ROWS):
            i, j = _likely(a[at:at + ROWS], b, least, limit)
            i += at
            if low == high:
                i, j = i[i < j], j[i < j]
            for to in range(0, len(i), 4 * ROWS):
                one, other = i[to:to + 4 * ROWS], j[to:to + 4 * ROWS]
                r, n = _correlations(a[one], b[other])
                kept = r >= limit
                found.append(pd.DataFrame(
                    [(*min(p, q), *max(p, q), c, m) for p, q, c, m in zip(
                        first.loc[one[kept], SERIES].itertuples(index=False, name=None),
                        second.loc[other[kept], SERIES].itertuples(index=False, name=None), r[kept], n[kept])],
                    columns=names))
        return pd.concat([part for part in found if len(part)] or found[:1])
    return run


def series_that_move_together(panel: DataFrame, wh: Warehouse, least: int = 60, limit: float = 0.7, block: int = BLOCK) -> DataFrame:
    """Pairs of series with a correlation of ``limit`` or more over the months they share, ``least`` or more.

    ``panel`` is the long monthly panel. Each pair comes once, the series that sorts
    first by code points in front. Series that are constant in the shared months have
    no correlation. No pair is missed.

    Series are dealt into blocks by a hash, and a task compares two blocks by matrix
    products. Its size depends on ``block`` and the calendar alone. The work grows with
    the square of the number of series, but not with that of observations: a million
    pairs take one core about three seconds. Hashing alike series into one bucket would spare little,
    since unlike ones nearly always meet too at such low limits, and it misses pairs
    whose histories overlap only in part.
    """
    histories = monthly_histories(panel, max(least, 2)).filter(F.array_max("value") > F.array_min("value"))
    histories = wh.overwrite("alike_histories", histories.select(*SERIES, "month", "value"))
    blocks = -(-histories.count() // block) or 1
    own = F.pmod(F.xxhash64(*SERIES), F.lit(blocks)).cast("int")
    dealt = histories.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.groupBy(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.applyInPandas(_compare(max(least, 2), limit), PAIR)
