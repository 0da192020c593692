"""The stress index as each bronze run left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import month_end, month_key, parse_value
from tessera.operators import silver
from tessera.operators.scoring import ENTITY_TYPES, score_groups
from tessera.spec import PRESET, MartSpec


def stress_index_vintages(elements: DataFrame, spec: MartSpec = PRESET) -> DataFrame:
    """The whole index after each run that has a dated element of its series.

    ``elements`` are those of :func:`silver.run_elements`; runs with a fault are
    skipped. A version of a value holds from its run until the next one with the
    same series and date. What enters a month's mean is the sum of all changes so
    far, so each version counts once, and not once for every later run; only the
    monthly values are repeated for the runs over which they hold.
    """
    legs = {spec.spread.long_leg, spec.spread.short_leg}
    wanted = legs | {c for c, _ in spec.stress_components}
    measures = [m for m in spec.measures if m.column in wanted]
    good = silver.loadable_elements(elements, silver.run_order(elements), silver.run_faults(elements)) \
        .filter(F.col("series_id").isin([m.series_id for m in measures]))
    versions = good.groupBy("first_ingestion_ts_utc", "run_id", "series_id", "observation_date").agg(
        F.max_by(F.struct(parse_value("value_text").alias("v")), F.struct("raw_id", "position")).alias("_v"))
    # One row per run: their number is that of fetches, not of observations.
    runs = versions.select("first_ingestion_ts_utc", "run_id").distinct().withColumn(
        "nth", F.row_number().over(Window.orderBy("first_ingestion_ts_utc", "run_id")))
    until = F.lead("nth").over(Window.partitionBy("series_id", "observation_date").orderBy("nth"))
    last = runs.agg(F.max("nth").alias("last"))
    held = (versions.join(runs.select("run_id", "nth"), "run_id")
            .select("series_id", "observation_date", "nth", F.col("_v.v").alias("v")).withColumn("until", until))

    means = [m.series_id for m in measures if m.rule == "mean"]
    steps = held.filter(F.col("series_id").isin(means) & F.col("v").isNotNull()).select(
        "series_id", month_end("observation_date").alias("month"), F.explode(F.array(
            F.struct(F.col("nth").alias("nth"), F.col("v").alias("v"), F.lit(1).alias("n")),
            F.struct(F.col("until").alias("nth"), (-F.col("v")).cast("decimal(18,6)").alias("v"), F.lit(-1).alias("n")))).alias("s")) \
        .filter("s.nth is not null").groupBy("series_id", "month", "s.nth").agg(F.sum("s.v").alias("v"), F.sum("s.n").alias("n"))
    by_month = Window.partitionBy("series_id", "month").orderBy("nth")
    total, count = F.sum("v").over(by_month).cast("decimal(28,6)"), F.sum("n").over(by_month)
    rolled = steps.select("series_id", "month", "nth", F.lead("nth").over(by_month).alias("until"),
                          F.when(count > 0, F.try_divide(total, count)).alias("v"))
    single = held.filter(~F.col("series_id").isin(means)).select(
        "series_id", month_end("observation_date").alias("month"), "nth", "until", F.col("v").cast(rolled.schema["v"].dataType).alias("v"))

    spans = rolled.unionByName(single).filter("v is not null").crossJoin(F.broadcast(last))
    each = spans.withColumn("nth", F.explode(F.sequence("nth", F.coalesce(F.col("until") - 1, "last"))))
    monthly = each.groupBy("nth", "month").agg(
        *(F.max(F.when(F.col("series_id") == m.series_id, F.col("v"))).alias(m.column) for m in measures))
    spread = F.col(spec.spread.long_leg) - F.col(spec.spread.short_leg)
    typed = monthly.withColumn(spec.spread.column, spread).select(
        "nth", "month", *(F.col(c).cast(ENTITY_TYPES[c]).alias(c) for c, _ in spec.stress_components))
    scored = score_groups(typed, "nth", spec).filter(F.col("stress_index").isNotNull())
    return scored.join(runs, "nth").select(
        "run_id", F.col("first_ingestion_ts_utc").alias("as_of_ts_utc"), month_key("month").alias("month_key"), "stress_index")
