"""Revisions of published values between successive bronze runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import null_safe_differs
from tessera.operators import ingest
from tessera.operators.sizing import broadcast_if_small

KEYS = ["series_id", "observation_date"]


def observation_revisions(payloads: DataFrame) -> DataFrame:
    """Keys whose (value, missing flag) changed between consecutive runs holding them.

    Each run's version of a key is its element with the greatest
    ``(raw_id, position)``. Runs are ordered by first ingestion time, then
    run id. The window runs over one key's versions, at most one per run.
    Elements are dealt by key once, which serves all later steps.
    """
    runs = payloads.groupBy("run_id").agg(F.min("ingestion_ts_utc").alias("_first_ts"))
    flat = ingest.flatten_observations(payloads)
    typed = flat.select(
        "raw_id", "run_id", "series_id", "position", "observation_date",
        ingest.parse_value("value_text").alias("v"), ingest.is_missing_marker("value_text").alias("m"))
    dealt = typed.join(broadcast_if_small(runs), "run_id").repartition(*KEYS)
    versions = dealt.groupBy(*KEYS, "_first_ts", "run_id").agg(
        F.max_by(F.struct("v", "m"), F.struct("raw_id", "position")).alias("_ver")).select(
        *KEYS, F.struct("_first_ts", "run_id").alias("_ord"), "_ver")
    w = Window.partitionBy(*KEYS).orderBy("_ord")
    prev = F.lag("_ver").over(w)
    changed = F.when(prev.isNotNull(), null_safe_differs(
        [(F.col("_ver.v"), prev["v"]), (F.col("_ver.m"), prev["m"])])).otherwise(F.lit(False))
    flagged = versions.withColumn("_changed", changed)
    g = flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("runs_seen"),
        F.count_if("_changed").alias("revisions"),
        F.min_by("_ver", "_ord").alias("_first"),
        F.max_by("_ver", "_ord").alias("_last"),
    ).filter(F.col("revisions") > 0)
    return g.select(*KEYS, "runs_seen", "revisions",
                    F.col("_first.v").alias("first_value"), F.col("_first.m").alias("first_missing"),
                    F.col("_last.v").alias("latest_value"), F.col("_last.m").alias("latest_missing"))
