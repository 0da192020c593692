"""Audit reports over the run log and the silver load tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import redact_api_key
from tessera.operators import audit
from tessera.session import new_work_root
from tessera.sources.tables import Warehouse, read_table


def final_status_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Final logged status of every pipeline run, newest first."""
    return audit.final_status_by_run(read_table(spark, root, "run_log"))


def run_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per pipeline by final outcome."""
    return audit.run_outcome_summary(read_table(spark, root, "run_log"))


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Successes, errors and status of each bronze ingest run."""
    return audit.ingest_run_summary(read_table(spark, root, "run_log"))


def recent_runs(spark: SparkSession, root: str, n: int = 20,
                pipelines=audit.DEFAULT_RECENT_PIPELINES) -> DataFrame:
    """The newest audit log rows of chosen pipelines (gold and calendar by default)."""
    return audit.recent_runs(read_table(spark, root, "run_log"), n, pipelines)


def tracker_state(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and latest outcome of every run in the load tracker."""
    return audit.tracker_state(read_table(spark, root, "load_tracker"))


def load_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows still carrying each loaded run's id against its staged count."""
    return audit.load_count_reconcile(read_table(spark, root, "observations"),
                                      read_table(spark, root, "load_tracker"))


def leaked_key_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored URLs and messages that still expose an API key."""
    return audit.leaked_key_scan(read_table(spark, root, "payloads"), read_table(spark, root, "responses"),
                                 read_table(spark, root, "run_log"), read_table(spark, root, "load_tracker"))


def copy_without_keys(wh: Warehouse, clean: Warehouse) -> DataFrame:
    """Write the tables of ``wh`` that may hold API keys to ``clean`` without them; returns the changed texts.

    ``clean`` should be a fresh warehouse, to be shared in place of the old one, whose
    earlier generations keep the keys. Every row is copied, and only the keys change.
    """
    tables = {}
    for name, _, column in audit.KEY_TEXTS:
        tables[name] = wh.read(name)
        clean.overwrite(name, tables[name].withColumn(column, redact_api_key(column)))
    return audit.leaked_key_removal(tables)


def leaked_key_removal(spark: SparkSession, root: str) -> DataFrame:
    """Copy the stored texts without their API keys; returns those that had any."""
    return copy_without_keys(Warehouse(spark, root, seed=root), Warehouse(spark, new_work_root(spark, "without-keys")))
