"""Monthly alignment of mixed-frequency series.

Daily and weekly series roll up to the mean of the month, monthly and
quarterly series to the maximum of the month of their own observation date.
There is no gap filling and no carrying forward: a month with no valid value
of a series has NULL (wide form) or no row (long form).

All rollups are single hash aggregations, so Spark combines map-side before
the shuffle: a series holding a third of all rows contributes one partial
row per month and task, never a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tessera.functions import exact_mean, month_end, month_index, month_key
from tessera.sources.schemas import RATE
from tessera.spec import PRESET, MartSpec


def valid_observations(obs: DataFrame) -> DataFrame:
    """Rows that carry a usable value: not flagged missing, value and date present."""
    return obs.filter(
        (~F.col("is_missing"))
        & F.col("observation_value").isNotNull()
        & F.col("observation_date").isNotNull()
    )


def _fitted(value: Column, dtype: DataType, column: str, strict: bool) -> Column:
    """``value`` as ``dtype``. One too large for it is an error if ``strict``, and null otherwise."""
    fitted = value.try_cast(dtype)
    if not strict:
        return fitted
    message = F.concat(F.lit(f"{column} does not fit {dtype.simpleString()} in the month ending "), F.col("month_end").cast("string"))
    return F.when(value.isNotNull() & fitted.isNull(), F.raise_error(message).cast(dtype)).otherwise(fitted)


def monthly_measures(obs: DataFrame, spec: MartSpec = PRESET, strict: bool = False) -> DataFrame:
    """Wide monthly table: one row per month end holding a valid row of *any* series.

    Each measure reads exactly one series id (case-sensitive). Means are
    rounded half away from zero to the measure's type; the spread is the
    difference of the exact means, rounded once. A measure too large for its
    type is null, or fails the query if ``strict``.
    """
    return measures_of_sums(month_sums(obs, spec), spec, strict)


def month_sums(obs: DataFrame, spec: MartSpec = PRESET, *by: str) -> DataFrame:
    """What the monthly measures are made of: per month end, each measure's sum and count, or its maximum.

    With further columns ``by`` there is one row for each of their values. Such
    rows can be stored and added up later.
    """
    value = F.col("observation_value")
    aggs = []
    for m in spec.measures:
        picked = F.when(F.col("series_id") == F.lit(m.series_id), value)
        if m.rule == "mean":
            aggs += [F.sum(picked).alias(f"sum_{m.column}"), F.count(picked).alias(f"count_{m.column}")]
        elif m.rule == "max":
            aggs.append(F.max(picked).alias(f"max_{m.column}"))
        else:
            raise ValueError(f"unknown monthly rule {m.rule!r}")
    return valid_observations(obs).groupBy(*by, month_end("observation_date").alias("month_end")).agg(*aggs)


def added_sums(sums: DataFrame) -> DataFrame:
    """One row per month end from rows of :func:`month_sums` that cover different observations."""
    types = {f.name: f.dataType for f in sums.schema.fields}
    return sums.groupBy("month_end").agg(*(
        (F.max(c) if c.startswith("max_") else F.sum(c)).cast(types[c]).alias(c)
        for c in sums.columns if c.startswith(("sum_", "count_", "max_"))))


def measures_of_sums(sums: DataFrame, spec: MartSpec = PRESET, strict: bool = False) -> DataFrame:
    """The wide monthly table from one row of sums per month end."""
    exact = {m.column: F.try_divide(F.col(f"sum_{m.column}"), F.col(f"count_{m.column}")) if m.rule == "mean"
             else F.col(f"max_{m.column}") for m in spec.measures}
    cols = {m.column: _fitted(exact[m.column], m.dtype, m.column, strict) for m in spec.measures}
    sp = spec.spread
    cols[sp.column] = _fitted(exact[sp.long_leg] - exact[sp.short_leg], sp.dtype, sp.column, strict)
    return sums.select(
        month_key("month_end").alias("month_key"),
        *[cols[c].alias(c) for c in spec.column_order],
    )


def monthly_panel(obs: DataFrame) -> DataFrame:
    """Long-form monthly panel of every series: one row per series, frequency
    and month with a valid value.

    ``D`` and ``W`` series take the month's mean, all others its maximum,
    rounded half away from zero to ``decimal(18,6)``; ``n_points`` counts the
    month's valid rows, repeats included.
    """
    valid = valid_observations(obs)
    rolled = valid.groupBy(
        "series_id", "native_frequency", month_key("observation_date").alias("month_key")
    ).agg(
        exact_mean("observation_value").alias("_mean"),
        F.max("observation_value").alias("_max"),
        F.count(F.lit(1)).alias("n_points"),
    )
    value = F.when(F.col("native_frequency").isin("D", "W"), F.col("_mean")).otherwise(F.col("_max"))
    return rolled.select(
        "series_id", "native_frequency", "month_key",
        value.try_cast(RATE).alias("value"),
        "n_points",
    )


def _month_date(key_col: str = "month_key"):
    k = F.col(key_col)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), F.lit(1))


def panel_zscores(panel: DataFrame) -> DataFrame:
    """z-score of each monthly value against its own series' full history.

    The window is partitioned by series and frequency with no ordering: a
    partition holds one row per calendar month of one series (at most a few
    thousand rows), whatever the raw row count, so a hot series cannot
    overload a task.
    """
    w = Window.partitionBy("series_id", "native_frequency")
    x = F.col("value").cast("double")
    mean = F.avg(x).over(w)
    sd = F.stddev_samp(x).over(w)
    z = F.when(sd.isNotNull() & (sd != 0), (x - mean) / sd)
    return panel.select("series_id", "native_frequency", "month_key", "value", z.alias("z"))


def panel_yoy_change(panel: DataFrame) -> DataFrame:
    """Each monthly value beside the same series' value twelve months earlier.

    A range frame over the month index looks back exactly twelve calendar
    months, so a missing year-ago month gives NULL instead of the nearest
    earlier month (which ``lag(12)`` would return across gaps), and no self
    join is needed.
    """
    w = (
        Window.partitionBy("series_id", "native_frequency")
        .orderBy(month_index(_month_date()))
        .rangeBetween(-12, -12)
    )
    year_ago = F.first("value").over(w)
    out = panel.select(
        "series_id", "native_frequency", "month_key", "value", year_ago.alias("year_ago_value")
    )
    ya = F.col("year_ago_value")
    return out.select(
        "series_id", "native_frequency", "month_key", "value", "year_ago_value",
        (F.col("value") - ya).cast("decimal(19,6)").alias("yoy_change"),
        F.when(ya.isNotNull() & (ya != 0),
               F.lit(100.0) * (F.col("value").cast("double") / ya.cast("double") - F.lit(1.0)))
        .alias("yoy_pct"),
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def panel_value_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every series' valid values.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially before the shuffle and its memory does not grow with the
    series' length; the rank error is at most ``n / accuracy``.
    """
    valid = valid_observations(obs)
    q = F.percentile_approx(
        F.col("observation_value").cast("double"), list(QUANTILES), accuracy
    )
    agg = valid.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ("p01", "p25", "p50", "p75", "p99")
    return agg.select("series_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
