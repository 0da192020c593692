"""Data-quality checks and spot checks, each over the warehouse at ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import alike, factor, gaps, monthly, quality, shapes, standing
from tessera.session import new_work_root
from tessera.sources.tables import Warehouse, read_table

#: Spot-check parameters used when none are given: the preset's rate series
#: and their latest complete month in the packaged history.
DEFAULT_SLICE_SERIES = ("DGS10", "DGS2")


def _obs(spark, root):
    return read_table(spark, root, "observations")


def series_slice(spark: SparkSession, root: str, series_ids=DEFAULT_SLICE_SERIES,
                 start: dt.date | None = dt.date(2025, 1, 1), end: dt.date | None = None) -> DataFrame:
    """Valid points of chosen series in a date range (open-ended by default)."""
    return quality.series_slice(_obs(spark, root), series_ids, start=start, end=end)


def series_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per series."""
    return quality.series_row_counts(_obs(spark, root))


def series_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Name, first and last date of each described series."""
    return quality.series_date_range(_obs(spark, root), read_table(spark, root, "series_dim"))


def missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of rows flagged missing per series."""
    return quality.missing_rate(_obs(spark, root))


def month_avg_vs_last(spark: SparkSession, root: str, series_ids=DEFAULT_SLICE_SERIES,
                      year: int = 2025, month: int = 12) -> DataFrame:
    """Monthly mean against the last observed day's value for chosen series."""
    return quality.month_avg_vs_last(_obs(spark, root), series_ids, year, month)


def latest_observation(spark: SparkSession, root: str, series_ids=None) -> DataFrame:
    """Each series' latest valid date and value."""
    return quality.latest_observation(_obs(spark, root), series_ids)


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Series-and-date keys stored more than once."""
    return quality.duplicate_observations(_obs(spark, root), read_table(spark, root, "series_dim"))


def null_dates(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows without an observation date."""
    return quality.null_dates(_obs(spark, root))


def missing_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Count of NULL values not flagged missing."""
    return quality.missing_flag_mismatch(_obs(spark, root))


def reconcile_monthly_avg(spark: SparkSession, root: str, series_id: str = "DGS10",
                          fact_column: str = "dgs10_avg") -> DataFrame:
    """A series' monthly silver mean beside the stored fact value, every month."""
    return quality.reconcile_monthly_avg(_obs(spark, root), read_table(spark, root, "monthly_fact"),
                                         series_id, fact_column)


def spread_check(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Stored spread against the difference of stored means, newest months."""
    return quality.spread_check(read_table(spark, root, "monthly_fact"), n)


def monthly_grain_check(spark: SparkSession, root: str, series_ids=("UNRATE",),
                        month_end: dt.date | None = None) -> DataFrame:
    """Points per month of chosen series, all and valid."""
    return quality.monthly_grain_check(_obs(spark, root), series_ids, month_end)


def quarter_placement_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact months holding a delinquency value, flagged outside quarter-end months."""
    return quality.quarter_placement_check(read_table(spark, root, "monthly_fact"),
                                           read_table(spark, root, "date_dim"))


def publication_lag(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Recent months with rates but without credit, labour or delinquency."""
    return quality.publication_lag(read_table(spark, root, "monthly_fact"), n)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key finds no parent, for the three relations."""
    return quality.orphan_keys(read_table(spark, root, "monthly_fact"), read_table(spark, root, "date_dim"),
                               _obs(spark, root), read_table(spark, root, "series_dim"),
                               read_table(spark, root, "payloads"))


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared silver rules."""
    return quality.constraint_check(_obs(spark, root), read_table(spark, root, "series_dim"))


def silver_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One health line per silver series."""
    return quality.silver_quality_summary(_obs(spark, root))


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored series dimension disagrees with the catalog."""
    return quality.catalog_drift(read_table(spark, root, "series_dim"),
                                 read_table(spark, root, "series_catalog"))


def monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every series rolled to months by its frequency rule, in long form."""
    return monthly.monthly_panel(_obs(spark, root))


def panel_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Every series' monthly values scored against its own history."""
    return monthly.panel_zscores(monthly.monthly_panel(_obs(spark, root)))


def panel_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Every series' monthly value against the same month a year earlier."""
    return monthly.panel_yoy_change(monthly.monthly_panel(_obs(spark, root)))


def panel_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 1st/99th percentiles of every series."""
    return monthly.panel_value_quantiles(_obs(spark, root))


def series_gap_report(spark: SparkSession, root: str, allowed: dict[str, int] = gaps.ALLOWED) -> DataFrame:
    """Runs of business days, weeks, months or quarters without a value, longer than ``allowed``."""
    return gaps.series_gaps(_obs(spark, root), allowed)


def lineage_trace_check(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that the raw payload they name does not bear out, with the reason."""
    return quality.lineage_faults(_obs(spark, root), read_table(spark, root, "payloads"))


def known_on_date(spark: SparkSession, root: str, max_age: dict[str, int] = standing.MAX_AGE) -> DataFrame:
    """The newest value of every series of an entity on each business day, unless it is older than ``max_age``."""
    return standing.known_on_date(read_table(spark, root, "panel_observations"), max_age)


def level_shifts(spark: SparkSession, root: str, shortest: int = 12, penalty: float = 0.05) -> DataFrame:
    """Months in which a series moved to a new level that lasted ``shortest`` months or more."""
    return shapes.level_shifts(monthly_panel(spark, root), shortest, penalty)


def seasonal_outliers(spark: SparkSession, root: str, factor: float = 8.0) -> DataFrame:
    """Monthly values that break with the trend and season of their series."""
    return shapes.seasonal_outliers(monthly_panel(spark, root), factor=factor)


def common_factor(spark: SparkSession, root: str) -> DataFrame:
    """The monthly factor that explains most of the joint movement of all series; their weights are written."""
    return factor.common_factor(monthly_panel(spark, root), Warehouse(spark, new_work_root(spark, "factor")))


def series_that_move_together(spark: SparkSession, root: str, least: int = 60, limit: float = 0.7) -> DataFrame:
    """Pairs of series whose monthly values correlate by ``limit`` or more over ``least`` shared months or more."""
    wh = Warehouse(spark, new_work_root(spark, "alike"))
    return alike.series_that_move_together(monthly_panel(spark, root), wh, least, limit)
