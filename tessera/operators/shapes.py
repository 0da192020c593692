"""What stands out in the monthly history of a series: lasting new levels, and values that break with the season.

Both work on the long monthly panel. A series has at most one row for each calendar
month there, so its whole history fits a task however many observations it had.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import month_index

SERIES = ["series_id", "native_frequency"]


def monthly_histories(panel: DataFrame, least: int) -> DataFrame:
    """One row per series with ``least`` months or more: its months (years times 12 and months) and values in order."""
    day = F.to_date(F.col("month_key").cast("string"), "yyyyMMdd")
    month = F.struct(month_index(day).cast("int").alias("month"), "month_key", F.col("value").cast("double").alias("value"))
    return (panel.filter(F.col("value").isNotNull()).groupBy(*SERIES).agg(F.array_sort(F.collect_list(month)).alias("history"))
            .filter(F.size("history") >= least)
            .select(*SERIES, *(F.col(f"history.{c}").alias(c) for c in ("month", "month_key", "value"))))


def best_cuts(values: np.ndarray, shortest: int = 12, penalty: float = 0.05) -> list[int]:
    """Where to cut a series into stretches so that squared distances from their means and a price per cut are least.

    The price is ``penalty`` times the squared distances from the overall mean.
    Dynamic programming over the end of the last stretch: the best cuts up to every
    place are known before those that end later.
    """
    x = values - values.mean()
    total = float(x @ x)
    if len(x) < 2 * shortest or total <= 1e-18 * max(1.0, float(values @ values)):
        return []
    x = x / np.sqrt(total)  # so that neither shift nor scale matters
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, last = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int)
    cost[0] = -penalty  # the first stretch needs no cut
    for end in range(shortest, len(x) + 1):
        start = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        price = cost[start] + spread + penalty
        last[end] = price.argmin()
        cost[end] = price[last[end]]
    cuts, at = [], last[len(x)]
    while at:
        cuts.append(int(at))
        at = last[at]
    return cuts[::-1]


def level_shifts(panel: DataFrame, shortest: int = 12, penalty: float = 0.05) -> DataFrame:
    """Months in which a series moved to a lasting new level, with its mean before and after.

    Gaps are ignored. Constant series, and those too short for two stretches, have no shifts.
    """
    def find(batches):
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                values = np.asarray(row.value, float)
                ends = [0, *best_cuts(values, shortest, penalty), len(values)]
                levels = [float(values[a:b].mean()) for a, b in zip(ends, ends[1:])]
                found += [(row.series_id, row.native_frequency, int(row.month_key[at]), before, after)
                          for at, before, after in zip(ends[1:-1], levels, levels[1:])]
            yield pd.DataFrame(found, columns=[*SERIES, "month_key", "level_before", "level_after"])

    return monthly_histories(panel, 2 * shortest).mapInPandas(
        find, "series_id string, native_frequency string, month_key int, level_before double, level_after double")


def _median(rows: np.ndarray) -> np.ndarray:
    """Median of each row without its NaNs; NaN for rows of nothing else."""
    ordered = np.sort(rows, axis=1)  # NaNs come last
    n = (~np.isnan(rows)).sum(axis=1)
    at = np.arange(len(rows))
    return (ordered[at, np.maximum(n - 1, 0) // 2] + ordered[at, np.minimum(n // 2, rows.shape[1] - 1)]) / 2


def expected_values(months: np.ndarray, values: np.ndarray, reach: int = 6, times: int = 5) -> np.ndarray:
    """Trend plus season of each month, by medians, so that single odd values do not move them.

    The trend of a month comes from all months up to ``reach`` away: the median slope
    between any two of them, and the median of their values moved along it. The season
    is the median distance from the trend by calendar month. Both are found in turn.
    """
    at = months - months[0]
    grid = np.full(at[-1] + 1 + 2 * reach, np.nan)
    season = np.zeros(12)
    offsets = np.arange(-reach, reach + 1)
    first, second = np.triu_indices(len(offsets), 1)
    for _ in range(times):
        grid[at + reach] = values - season[months % 12]
        near = grid[at[:, None] + reach + offsets]
        slope = np.nan_to_num(_median((near[:, second] - near[:, first]) / (second - first)))
        trend = _median(near - slope[:, None] * offsets)
        rest = values - trend
        season = np.array([np.median(rest[months % 12 == m]) if (months % 12 == m).any() else 0.0 for m in range(12)])
    return trend + season[months % 12]


def seasonal_outliers(panel: DataFrame, least: int = 36, factor: float = 8.0) -> DataFrame:
    """Monthly values further from their series' trend and season than ``factor`` times its median distance.

    Series with fewer than ``least`` months are left out.
    """
    def find(batches):
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                values = np.asarray(row.value, float)
                expected = expected_values(np.asarray(row.month, np.int64), values)
                far = np.abs(values - expected)
                odd = np.flatnonzero(far > factor * np.median(far) + 1e-6)
                found += [(row.series_id, row.native_frequency, int(row.month_key[i]), float(expected[i])) for i in odd]
            yield pd.DataFrame(found, columns=[*SERIES, "month_key", "expected_value"])

    odd = monthly_histories(panel, least).mapInPandas(find, "series_id string, native_frequency string, month_key int, expected_value double")
    return panel.join(odd, [*SERIES, "month_key"]).select(*SERIES, "month_key", "value", "expected_value")
