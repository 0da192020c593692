"""Data-quality checks and spot checks over silver and gold.

Checks return the violating rows or a small summary DataFrame rather than
printing. Wherever a check joins silver to a dimension, silver is aggregated
first, so the large side is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import exact_mean, is_missing_marker, month_key, null_safe_differs, parse_value
from tessera.operators import ingest
from tessera.operators.monthly import valid_observations
from tessera.sources.schemas import RATE

OBS = "observations"


def series_slice(obs: DataFrame, series_ids, start: dt.date | None = None,
                 end: dt.date | None = None, year: int | None = None,
                 month: int | None = None) -> DataFrame:
    """Valid points of chosen series in a calendar month or an inclusive range.

    A month is turned into a date range so that the bounds reach the Parquet
    scan as pushed filters.
    """
    return _slice_rows(obs, series_ids, start, end, year, month) \
        .orderBy("series_id", "observation_date")


def _slice_rows(obs, series_ids, start=None, end=None, year=None, month=None) -> DataFrame:
    if year is not None and month is not None:
        start = dt.date(year, month, 1)
        end = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1))
    rows = valid_observations(obs).filter(F.col("series_id").isin(list(series_ids)))
    if start is not None:
        rows = rows.filter(F.col("observation_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("observation_date") <= F.lit(end))
    return rows.select("series_id", "observation_date", "observation_value")


def series_row_counts(obs: DataFrame) -> DataFrame:
    """Rows per series, missing, unparsed, NULL-dated and repeated rows included."""
    return obs.groupBy("series_id").agg(F.count(F.lit(1)).alias("row_count"))


def series_date_range(obs: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Name, first and last date of every described series present in silver."""
    spans = obs.groupBy("series_id").agg(
        F.min("observation_date").alias("first_date"), F.max("observation_date").alias("last_date"))
    names = series_dim.select("series_id", "series_name")
    return spans.join(names, "series_id", "inner").select(
        "series_id", "series_name", "first_date", "last_date")


def missing_rate(obs: DataFrame) -> DataFrame:
    """Fraction of rows flagged missing, per series, ordered by series."""
    g = obs.groupBy("series_id").agg(
        (F.count_if(F.coalesce(F.col("is_missing"), F.lit(False))) / F.count(F.lit(1)))
        .cast("double").alias("missing_rate"))
    return g.orderBy("series_id")


def month_avg_vs_last(obs: DataFrame, series_ids, year: int, month: int) -> DataFrame:
    """Monthly mean beside the value on the last observed day, per series.

    ``max(struct(date, value))`` picks the last day's value (the largest when
    that date repeats) in the same aggregation as the mean; no lateral join.
    """
    rows = _slice_rows(obs, series_ids, year=year, month=month)
    last = F.max(F.struct("observation_date", "observation_value"))
    return rows.groupBy("series_id").agg(
        exact_mean("observation_value").try_cast(RATE).alias("avg_value"),
        last["observation_value"].alias("last_value"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.count(F.lit(1)).alias("day_count"),
    )


def latest_observation(obs: DataFrame, series_ids=None) -> DataFrame:
    """Freshness: each series' latest date with a valid value, and that value."""
    rows = valid_observations(obs)
    if series_ids:
        rows = rows.filter(F.col("series_id").isin(list(series_ids)))
    last = F.max(F.struct("observation_date", "observation_value"))
    g = rows.groupBy("series_id").agg(last.alias("_l"))
    return g.select("series_id", F.col("_l.observation_date").alias("latest_date"),
                    F.col("_l.observation_value").alias("latest_value"))


def duplicate_observations(obs: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Series-and-date keys stored more than once, with the series name."""
    counts = obs.filter(F.col("observation_date").isNotNull()) \
        .groupBy("series_id", "observation_date").agg(F.count(F.lit(1)).alias("row_count")) \
        .filter(F.col("row_count") > 1)
    return counts.join(series_dim.select("series_id", "series_name"), "series_id", "inner").select(
        "series_id", "series_name", "observation_date", "row_count")


def null_dates(obs: DataFrame) -> DataFrame:
    """Rows without an observation date (should be none)."""
    return obs.filter(F.col("observation_date").isNull())


def missing_flag_mismatch(obs: DataFrame) -> DataFrame:
    """Rows with a NULL value that are not flagged missing: unparseable source text."""
    return obs.agg(F.count_if((F.col("is_missing") == F.lit(False))
                              & F.col("observation_value").isNull()).alias("mismatched_rows"))


def reconcile_monthly_avg(obs: DataFrame, fact: DataFrame, series_id: str = "DGS10",
                          fact_column: str = "dgs10_avg", tolerance: float = 0.000001) -> DataFrame:
    """A series' monthly mean recomputed from silver beside the stored fact value."""
    silver = valid_observations(obs).filter(F.col("series_id") == F.lit(series_id)) \
        .groupBy(month_key("observation_date").alias("month_key")) \
        .agg(exact_mean("observation_value").try_cast(RATE).alias("silver_avg"))
    stored = fact.select("month_key", F.col(fact_column).cast(RATE).alias("fact_value"))
    j = silver.join(stored, "month_key", "full_outer")
    diff = (F.col("silver_avg") - F.col("fact_value")).cast("decimal(19,6)")
    matches = F.when(F.col("silver_avg").isNull() & F.col("fact_value").isNull(), F.lit(True)) \
        .otherwise(F.coalesce(F.abs(diff) <= F.lit(tolerance).cast("decimal(19,6)"), F.lit(False)))
    return j.select("month_key", "silver_avg", "fact_value", diff.alias("difference"),
                    matches.alias("matches"))


def spread_check(fact: DataFrame, n: int = 50) -> DataFrame:
    """Stored spread against the difference of the stored means, newest months."""
    rows = fact.filter(F.col("dgs10_avg").isNotNull() & F.col("dgs2_avg").isNotNull())
    recomputed = (F.col("dgs10_avg") - F.col("dgs2_avg")).cast("decimal(19,6)")
    diff = (F.col("t10y2y_avg") - recomputed).cast("decimal(20,6)")
    out = rows.select("month_key", "dgs10_avg", "dgs2_avg", "t10y2y_avg",
                      recomputed.alias("recomputed"), diff.alias("difference"))
    within = F.coalesce(F.abs(F.col("difference")) <= F.lit(0.000001).cast("decimal(20,6)"), F.lit(False))
    return out.withColumn("within_tolerance", within).orderBy(F.col("month_key").desc()).limit(n)


def monthly_grain_check(obs: DataFrame, series_ids=("UNRATE",), month_end: dt.date | None = None) -> DataFrame:
    """Rows and valid rows per series and month, expecting one for monthly series."""
    rows = obs.filter(F.col("series_id").isin(list(series_ids)) & F.col("observation_date").isNotNull())
    if month_end is not None:
        first = month_end.replace(day=1)
        rows = rows.filter(F.col("observation_date").between(F.lit(first), F.lit(month_end)))
    valid = (F.col("is_missing") == F.lit(False)) & F.col("observation_value").isNotNull()
    return rows.groupBy("series_id", month_key("observation_date").alias("month_key")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(valid).alias("valid_count"))


def quarter_placement_check(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Months holding a delinquency value, flagged when not a quarter-end month."""
    rows = fact.filter(F.col("cc_delinquency_rate").isNotNull())
    cal = date_dim.select(F.col("date_key").alias("month_key"), "month_num")
    j = rows.join(cal, "month_key", "inner")
    return j.select("month_key", "month_num", "cc_delinquency_rate",
                    (~F.col("month_num").isin(3, 6, 9, 12)).alias("misplaced"))


def publication_lag(fact: DataFrame, n: int = 50) -> DataFrame:
    """Recent months with market rates but without credit, labour or delinquency values."""
    has = {c: F.col(c).isNotNull().cast("int") for c in
           ("dgs10_avg", "consumer_credit_total", "unemployment_rate", "cc_delinquency_rate")}
    rows = fact.filter(
        (F.col("dgs10_avg").isNotNull() | F.col("dff_avg").isNotNull())
        & (F.col("consumer_credit_total").isNull() | F.col("unemployment_rate").isNull()
           | F.col("cc_delinquency_rate").isNull()))
    return rows.select(
        "month_key", has["dgs10_avg"].alias("has_rates"),
        has["consumer_credit_total"].alias("has_total_sl"),
        has["unemployment_rate"].alias("has_unrate"),
        has["cc_delinquency_rate"].alias("has_delinq"),
    ).orderBy(F.col("month_key").desc()).limit(n)


def orphan_keys(fact: DataFrame, date_dim: DataFrame, obs: DataFrame, series_dim: DataFrame,
                payloads: DataFrame) -> DataFrame:
    """Child rows whose non-NULL foreign key finds no parent, per relation.

    Children are counted per key before they meet their parents, so a key with
    very many rows is no hot one.
    """
    def orphans(child: DataFrame, ckey: str, parent: DataFrame, pkey: str, name: str) -> DataFrame:
        keys = parent.select(F.col(pkey).alias("_k")).distinct()
        c = child.filter(F.col(ckey).isNotNull()).groupBy(F.col(ckey).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        missing = c.join(keys, "_k", "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows")).select(
            F.lit(name).alias("relation"), "orphan_rows")
    return (
        orphans(fact, "month_key", date_dim, "date_key", "monthly_fact.month_key->date_dim.date_key")
        .unionByName(orphans(obs, "series_id", series_dim, "series_id",
                             "observations.series_id->series_dim.series_id"))
        .unionByName(orphans(obs, "source_raw_id", payloads, "raw_id",
                             "observations.source_raw_id->payloads.raw_id"))
    )


# Declared rules of the silver tables: not-null columns, keys and text limits.
OBS_NOT_NULL = ("series_id", "observation_date", "is_missing", "native_frequency", "run_id",
                "ingestion_ts_utc")
OBS_MAX_LENGTH = (("series_id", 50), ("native_frequency", 20))
DIM_NOT_NULL = ("series_id", "series_name", "native_frequency", "last_refreshed_ts_utc")
DIM_MAX_LENGTH = (("series_name", 255), ("units", 100), ("seasonal_adjustment", 100), ("source", 100))


def _rule_rows(df: DataFrame, table: str, not_null, max_length, key: list[str]) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    aggs += [F.count_if(F.length(c) > F.lit(n)).alias(f"max_length:{c}") for c, n in max_length]
    counts = df.agg(*aggs)
    names = [f"not_null:{c}" for c in not_null] + [f"max_length:{c}" for c, _ in max_length]
    simple = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("bigint").alias("violations")) for n in names
    ])).alias("r")).select("r.rule", "r.violations")
    nonnull = df
    for k in key:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    dup = nonnull.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1) \
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit("unique:" + ",".join(key)).alias("rule"), "violations")
    return simple.unionByName(dup).select(F.lit(table).alias("table_name"), "rule", "violations")


def constraint_check(obs: DataFrame, series_dim: DataFrame) -> DataFrame:
    """Violations of the declared not-null, uniqueness and length rules, per rule."""
    return _rule_rows(obs, "observations", OBS_NOT_NULL, OBS_MAX_LENGTH,
                      ["series_id", "observation_date"]).unionByName(
        _rule_rows(series_dim, "series_dim", DIM_NOT_NULL, DIM_MAX_LENGTH, ["series_id"]))


def silver_quality_summary(obs: DataFrame) -> DataFrame:
    """One health line per series.

    The first aggregation is by series and date, which spreads a hot series
    over many tasks; the second folds the per-date counts into one line.
    """
    per_date = obs.groupBy("series_id", "observation_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_missing") == F.lit(True)).alias("_missing"),
        F.count_if((F.col("is_missing") == F.lit(False)) & F.col("observation_value").isNull()).alias("_unparsed"),
    )
    d = F.col("observation_date")
    g = per_date.groupBy("series_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_missing").cast("bigint").alias("missing_rows"),
        F.sum("_unparsed").cast("bigint").alias("unparsed_rows"),
        F.coalesce(F.sum(F.when(d.isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_date_rows"),
        F.count_if(d.isNotNull() & (F.col("_rows") > 1)).alias("duplicate_keys"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )
    return g.select("series_id", "rows", "missing_rows", "unparsed_rows", "null_date_rows",
                    "duplicate_keys", (F.col("missing_rows") / F.col("rows")).cast("double").alias("missing_rate"),
                    "first_date", "last_date")


def catalog_drift(series_dim: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attribute-by-attribute disagreements between the dimension and the catalog."""
    pairs = (("series_name", "series_name"), ("native_frequency", "native_frequency"),
             ("units", "units"), ("seasonal_adjustment", "seasonal_adjustment"),
             ("source", "source_name"))
    d = series_dim.select("series_id", *[F.col(a).alias(f"_d_{a}") for a, _ in pairs])
    c = catalog.select("series_id", *[F.col(b).alias(f"_c_{a}") for a, b in pairs])
    j = d.join(c, "series_id", "inner")
    long = j.select("series_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"_d_{a}").alias("dim_value"),
                 F.col(f"_c_{a}").alias("catalog_value")) for a, _ in pairs
    ])).alias("p")).select("series_id", "p.attribute", "p.dim_value", "p.catalog_value")
    return long.filter(~F.col("dim_value").eqNullSafe(F.col("catalog_value"))).distinct()


def table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of two versions of a table and the rows only in each (as multisets).

    Both sides are tagged, unioned and grouped by every column once (grouping
    treats NULL as equal to NULL), so the comparison is one shuffle and a
    final one-row aggregate.
    """
    cols = before.columns
    b = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
    a = after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    g = b.unionByName(a).groupBy(*cols).agg(F.sum("_b").alias("nb"), F.sum("_a").alias("na"))
    return g.agg(
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_before"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_after"),
    )


def lineage_faults(obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rows whose ``source_raw_id`` names a payload that does not hold them, with the first reason that applies.

    Bodies never meet the observations: the join sees one typed row per payload
    and date. It is on both columns, so a payload that wrote many rows is spread.
    """
    judged = obs.filter(F.col("source_raw_id").isNotNull())
    heads = payloads.select(F.col("raw_id").alias("source_raw_id"), F.col("run_id").alias("_run"), F.col("series_id").alias("_series"))
    typed = ingest.flatten_observations(payloads).select(
        "raw_id", "observation_date", "position",
        F.struct(parse_value("value_text").alias("v"), is_missing_marker("value_text").alias("m")).alias("_e"))
    last = typed.groupBy(F.col("raw_id").alias("source_raw_id"), "observation_date").agg(F.max_by("_e", "position").alias("_e"))
    found = judged.join(heads, "source_raw_id", "left").join(last, ["source_raw_id", "observation_date"], "left")
    reason = (F.when(F.col("_run").isNull(), "no_payload").when(~F.col("run_id").eqNullSafe(F.col("_run")), "other_run")
              .when(~F.col("series_id").eqNullSafe(F.col("_series")), "other_series").when(F.col("_e").isNull(), "no_element")
              .when(null_safe_differs([(F.col("observation_value"), F.col("_e.v")), (F.col("is_missing"), F.col("_e.m"))]), "other_value"))
    return found.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "series_id", "observation_date", "observation_value", "is_missing", "run_id", "source_raw_id", "reason")
