"""Gaps in series: periods without a valid value between two that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.monthly import valid_observations

#: Unfilled periods in a row that each frequency allows; a daily series may skip one public holiday.
ALLOWED = {"D": 1, "W": 0, "M": 0, "Q": 0}

# Day numbers (days since 1970-01-01) of the first Monday and the first Sunday of 1970.
_MONDAY, _SUNDAY = 4, 3


def _choose(by_frequency: dict[str, Column]) -> Column:
    out = F.lit(None)
    for frequency, value in by_frequency.items():
        out = F.when(F.col("native_frequency") == frequency, value).otherwise(out)
    return out


def period_number(date: Column) -> Column:
    """Consecutive numbers of business days, weeks from Sunday, months or quarters; null at weekends for daily series."""
    day = F.unix_date(date)
    weekday = F.pmod(day - _MONDAY, F.lit(7))
    return _choose({
        "D": F.when(weekday < 5, F.floor((day - _MONDAY) / 7) * 5 + weekday),
        "W": F.floor((day - _SUNDAY) / 7),
        "M": F.year(date) * 12 + F.month(date) - 1,
        "Q": F.year(date) * 4 + F.quarter(date) - 1,
    }).cast("long")


def period_start(number: Column) -> Column:
    """First day of the period with this number."""
    n = number.cast("int")
    whole = lambda size: F.floor(n / size).cast("int")
    rest = lambda size: F.pmod(n, F.lit(size))
    return _choose({
        "D": F.date_from_unix_date(whole(5) * 7 + rest(5) + _MONDAY),
        "W": F.date_from_unix_date(n * 7 + _SUNDAY),
        "M": F.make_date(whole(12), rest(12) + 1, F.lit(1)),
        "Q": F.make_date(whole(4), rest(4) * 3 + 1, F.lit(1)),
    })


def series_gaps(obs: DataFrame, allowed: dict[str, int] = ALLOWED) -> DataFrame:
    """Runs of unfilled periods that are longer than the series' frequency allows.

    A period is filled by any valid row. Rows are reduced to one per series and
    period before they are put in order, so the window holds at most the
    calendar's periods of one series, however often rows repeat.
    """
    filled = (valid_observations(obs).select("series_id", "native_frequency", period_number(F.col("observation_date")).alias("n"))
              .filter(F.col("n").isNotNull()).distinct())
    before = F.lag("n").over(Window.partitionBy("series_id", "native_frequency").orderBy("n"))
    limit = _choose({frequency: F.lit(n) for frequency, n in allowed.items()})
    gaps = filled.withColumn("before", before).withColumn("missing_periods", F.col("n") - F.col("before") - 1) \
        .filter(F.col("missing_periods") > F.greatest(limit, F.lit(0)))
    last = period_start(F.col("n") - 1)
    return gaps.select(
        "series_id", "native_frequency", period_start(F.col("before") + 1).alias("gap_start"),
        _choose({"D": last, "W": F.date_add(last, 6), "M": F.last_day(last), "Q": F.last_day(F.add_months(last, 2))}).alias("gap_end"),
        "missing_periods")
