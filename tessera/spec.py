"""The preset panel: which series feed the monthly fact, and how.

A :class:`MartSpec` names, for each fact column, the series id it reads, the
monthly rule (mean or maximum), and its target decimal type; and for the
stress index, which columns enter it with which sign. The default spec is the
eight-series consumer-finance mart; other panels pass their own spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType


@dataclass(frozen=True)
class Measure:
    column: str
    series_id: str
    rule: str  # "mean" or "max"
    dtype: DecimalType


@dataclass(frozen=True)
class Spread:
    column: str
    long_leg: str   # column of the minuend mean
    short_leg: str  # column of the subtrahend mean
    dtype: DecimalType


@dataclass(frozen=True)
class MartSpec:
    measures: tuple[Measure, ...]
    spread: Spread
    # (fact column, sign): the stress index is the mean of sign * z(column)
    stress_components: tuple[tuple[str, int], ...]
    column_order: tuple[str, ...] = field(default=())

    def measure_columns(self) -> list[str]:
        return list(self.column_order)


RATE, MONEY, PCT = DecimalType(18, 6), DecimalType(18, 2), DecimalType(10, 4)

# Fact column, source series id, monthly rule and stored type of the preset mart.
PRESET = MartSpec(
    measures=(
        Measure("dgs10_avg", "DGS10", "mean", RATE),
        Measure("dgs2_avg", "DGS2", "mean", RATE),
        Measure("dff_avg", "DFF", "mean", RATE),
        Measure("sofr_avg", "SOFR", "mean", RATE),
        Measure("cc_balance_avg", "CCLACBW027SBOG", "mean", MONEY),
        Measure("consumer_credit_total", "TOTALSL", "max", MONEY),
        Measure("unemployment_rate", "UNRATE", "max", PCT),
        Measure("cc_delinquency_rate", "DRCCLACBS", "max", PCT),
    ),
    spread=Spread("t10y2y_avg", "dgs10_avg", "dgs2_avg", RATE),
    # Stress index inputs and signs: unemployment, delinquency and the funds
    # rate raise stress; a wider 10y-2y spread lowers it.
    stress_components=(
        ("unemployment_rate", 1),
        ("cc_delinquency_rate", 1),
        ("dff_avg", 1),
        ("t10y2y_avg", -1),
    ),
    column_order=(
        "dgs10_avg", "dgs2_avg", "t10y2y_avg", "dff_avg", "sofr_avg", "cc_balance_avg",
        "consumer_credit_total", "unemployment_rate", "cc_delinquency_rate",
    ),
)

# Pipeline names written to the audit tables.
PIPELINE_BRONZE = "load_bronze_fred_raw"
PIPELINE_SILVER = "load_silver_from_bronze"
PIPELINE_GOLD = "build_gold_consumer_finance_monthly"
PIPELINE_CALENDAR = "refresh_dim_date_daily"

# Longest error text kept in the audit tables.
MAX_ERROR_CHARS = 1900
