"""The factor that most series share, as data-driven weights for a composite index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.shapes import SERIES, monthly_histories
from tessera.sources.tables import Warehouse


def _standardised(batch: pd.DataFrame, months: np.ndarray) -> np.ndarray:
    """A row per series: its distance from its mean in standard deviations, 0 where it has no value."""
    rows = np.zeros((len(batch), len(months)))
    for row, own, values in zip(rows, batch["month"], batch["value"]):
        values = np.asarray(values, float)
        row[np.searchsorted(months, own)] = (values - values.mean()) / values.std(ddof=1)
    return rows


def _co_movement(histories: DataFrame, months: np.ndarray) -> np.ndarray:
    """For each two months, the sum over all series of the products of their standardised values.

    Each task adds up its own series first, so what is shuffled and what reaches the
    driver depends on the number of months alone.
    """
    def add_up(batches):
        total = np.zeros((len(months), len(months)))
        for batch in batches:
            rows = _standardised(batch, months)
            total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(len(months)), "products": list(total)})

    summed = F.aggregate(F.collect_list("products"), F.array_repeat(F.lit(0.0), len(months)),
                         lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows = histories.mapInPandas(add_up, "at int, products array<double>").groupBy("at").agg(summed.alias("products")).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["at"])])


def common_factor(panel: DataFrame, wh: Warehouse) -> DataFrame:
    """The monthly factor that explains most of the joint movement of all series.

    ``panel`` is the long monthly panel. Each series is standardised over its own
    months and gets one weight; a month's score is the weighted sum. The weights,
    whose squares add up to one, make the squared scores as large as possible, and
    the greatest of them is positive. They are written to ``factor_weights`` of
    ``wh``. Series that never change, or have one month only, take no part.

    The weights follow from the first principal axis of the months. Those are
    bounded by the calendar, however many series there are.

    Returns ``month_key``, ``factor`` (the score over its standard deviation) and
    ``n_series`` (with a value in that month).
    """
    moving = F.array_max("value") > F.array_min("value")
    histories = wh.overwrite("factor_histories", monthly_histories(panel, 2).filter(moving))
    present = histories.select(F.explode(F.arrays_zip("month", "month_key")).alias("m")).groupBy("m.month", "m.month_key").count()
    present = present.orderBy("month").collect()
    months = np.array([r["month"] for r in present], np.int64)
    fields = "month_key int, factor double, n_series long"
    if not len(months):
        wh.overwrite("factor_weights", histories.select(*SERIES, F.lit(0.0).alias("weight")))
        return histories.sparkSession.createDataFrame([], fields)
    sizes, axes = np.linalg.eigh(_co_movement(histories, months))
    axis, length = axes[:, -1], float(np.sqrt(sizes[-1]))

    def weigh(batches):
        for batch in batches:
            yield batch[SERIES].assign(weight=_standardised(batch, months) @ axis / length)

    weights = histories.mapInPandas(weigh, "series_id string, native_frequency string, weight double")
    greatest = weights.agg(F.max_by("weight", F.struct(F.abs("weight"), *SERIES))).first()[0]
    sign = 1.0 if greatest > 0 else -1.0
    wh.overwrite("factor_weights", weights.withColumn("weight", F.col("weight") * sign))
    scores = sign * length * axis
    factor = scores / scores.std(ddof=1)
    return histories.sparkSession.createDataFrame(
        [(r["month_key"], float(f), r["count"]) for r, f in zip(present, factor)], fields)
