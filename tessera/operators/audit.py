"""Run audit: final statuses, tracker state, reconciliation and key leaks.

"Latest row per group" is always a ``max_by`` aggregate, never a sort of the
whole log: it combines map-side, so a run with millions of log rows costs
no more shuffle than a run with one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import count_key_leaks, redact_api_key
from tessera.spec import PIPELINE_BRONZE, PIPELINE_SILVER


def final_status_by_run(log: DataFrame) -> DataFrame:
    """Last log row of every (pipeline, run) by ``run_log_id``, newest first.

    ``last_log_ts_utc`` is that row's start time, not its finish time.
    """
    last = F.max_by(F.struct("status", "message", "row_count", "started_utc_dt"), "run_log_id")
    g = log.groupBy("pipeline_name", "run_id").agg(
        last.alias("_last"), F.max("run_log_id").alias("last_run_log_id"))
    return g.select(
        "pipeline_name", "run_id",
        F.col("_last.status").alias("status"),
        F.col("_last.message").alias("message"),
        F.col("_last.row_count").alias("row_count"),
        "last_run_log_id",
        F.col("_last.started_utc_dt").alias("last_log_ts_utc"),
    ).orderBy(F.col("last_run_log_id").desc())


def run_outcome_summary(log: DataFrame) -> DataFrame:
    """Runs per pipeline by final status: succeeded, failed, never finished."""
    last = log.groupBy("pipeline_name", "run_id").agg(F.max_by("status", "run_log_id").alias("s"))
    s = F.col("s")
    return last.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == F.lit("SUCCESS")).alias("succeeded"),
        F.count_if(s == F.lit("FAILED")).alias("failed"),
        F.count_if(~F.coalesce(s.isin("SUCCESS", "FAILED"), F.lit(False))).alias("unfinished"),
    )


def ingest_run_summary(log: DataFrame, pipeline_name: str = PIPELINE_BRONZE) -> DataFrame:
    """Per bronze run, from its per-series log rows: successes, errors, status."""
    rows = log.filter((F.col("pipeline_name") == F.lit(pipeline_name)) & F.col("series_id").isNotNull())
    g = rows.groupBy("run_id").agg(
        F.count_if(F.col("status") == F.lit("SUCCESS")).alias("success_count"),
        F.count_if(F.col("status") == F.lit("FAILED")).alias("error_count"),
    )
    return g.select(
        "run_id", "success_count", "error_count",
        F.when(F.col("error_count") > 0, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.col("success_count").alias("row_count"),
    )


DEFAULT_RECENT_PIPELINES = ("build_gold_consumer_finance_monthly", "refresh_dim_date_daily")


def recent_runs(log: DataFrame, n: int = 20, pipelines=DEFAULT_RECENT_PIPELINES) -> DataFrame:
    """The ``n`` newest log rows by id, optionally only for some pipelines.

    An empty or absent list means every pipeline. ``orderBy`` + ``limit`` plans
    as a top-k, so only ``n`` rows per task reach the final merge.
    """
    rows = log.filter(F.col("pipeline_name").isin(list(pipelines))) if pipelines else log
    return rows.orderBy(F.col("run_log_id").desc()).limit(n)


def tracker_state(tracker: DataFrame) -> DataFrame:
    """Attempts and latest outcome of every (run, pipeline) in the load tracker."""
    cols = ["status", "total_rows_staged", "total_rows_inserted", "total_rows_updated",
            "error_message", "started_utc_dt", "finished_utc_dt"]
    g = tracker.groupBy("run_id", "pipeline_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct(*cols), "silver_load_tracker_id").alias("_l"),
        F.bool_or(F.coalesce(F.col("status") == F.lit("SUCCESS"), F.lit(False))).alias("has_success"),
    )
    return g.select("run_id", "pipeline_name", "attempts",
                    *[F.col(f"_l.{c}").alias(c) for c in cols], "has_success")


def load_count_reconcile(obs: DataFrame, tracker: DataFrame,
                         pipeline_name: str = PIPELINE_SILVER) -> DataFrame:
    """Silver rows still carrying each successful run's id against its staged total.

    Silver is aggregated to one count per run before the join, so the join
    is between two small tables.
    """
    ok = tracker.filter((F.col("pipeline_name") == F.lit(pipeline_name))
                        & (F.col("status") == F.lit("SUCCESS")))
    runs = ok.groupBy("run_id").agg(
        F.max_by("total_rows_staged", "silver_load_tracker_id").cast("bigint").alias("rows_staged"))
    counts = obs.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    j = runs.join(counts, "run_id", "left")
    silver = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select("run_id", "rows_staged", silver.alias("silver_rows"),
                    (silver - F.col("rows_staged")).alias("difference"))


#: Where a URL with its API key may have been stored: table, its id and the text column.
KEY_TEXTS = (
    ("payloads", "raw_id", "source_url"),
    ("responses", "response_id", "source_url"),
    ("run_log", "run_log_id", "message"),
    ("load_tracker", "silver_load_tracker_id", "error_message"),
)


def _leaking_texts(tables: dict[str, DataFrame], name: str, value: Column) -> DataFrame:
    """Every stored text with a leak, and ``value``, which is an expression of its ``text``."""
    parts = [tables[table].select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                                  F.lit(text_col).alias("column_name"), F.col(text_col).alias("text"))
             for table, id_col, text_col in KEY_TEXTS]
    leaking = reduce(DataFrame.unionByName, parts).filter(count_key_leaks("text") > 0)
    return leaking.select("table_name", "row_id", "column_name", value.alias(name))


def leaked_key_scan(payloads: DataFrame, responses: DataFrame, run_log: DataFrame,
                    tracker: DataFrame) -> DataFrame:
    """Stored texts that still expose an API key value, with the number of leaks."""
    tables = {"payloads": payloads, "responses": responses, "run_log": run_log, "load_tracker": tracker}
    return _leaking_texts(tables, "leaks", count_key_leaks("text"))


def leaked_key_removal(tables: dict[str, DataFrame]) -> DataFrame:
    """The texts that :func:`leaked_key_scan` finds, as they read without their keys."""
    return _leaking_texts(tables, "clean_text", redact_api_key("text"))


def assign_ids(rows: DataFrame, order: list[Column], id_col: str, base: int) -> DataFrame:
    """Give new audit rows increasing ids above ``base`` in ``order``.

    A distributed sort followed by ``monotonically_increasing_id`` numbers the
    rows in order without funnelling them through one task; ids are unique
    and increasing but not consecutive.
    """
    ordered = rows.orderBy(*order)
    return ordered.withColumn(id_col, F.lit(base + 1).cast("bigint") + F.monotonically_increasing_id())


def max_id(table: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table: one scalar brought to the driver."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
