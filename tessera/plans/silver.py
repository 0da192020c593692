"""Silver jobs: flatten and type bronze payloads, load pending runs, rebuild.

Loading all pending runs is one Spark plan: faults are found per payload,
winners per key by one aggregation, changes by one union-and-group with the
stored table. Writes go to new generations of the warehouse tables, in the
order observations, series dimension, tracker, run log, so a job stopped
half-way leaves its runs pending and a rerun finds nothing left to change.
Of the observations, a load reads and writes only the years and series it has keys for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions import cut_error_text
from tessera.operators import ingest, revisions, silver, upsert
from tessera.operators.audit import assign_ids, max_id
from tessera.plans.runlog import append_log
from tessera.session import new_work_root
from tessera.sources.schemas import LOAD_TRACKER, OBSERVATIONS
from tessera.sources.tables import Warehouse, read_table
from tessera.spec import PIPELINE_SILVER

#: Load time used when a job is run without one: the as-of time of the
#: packaged data's loads.
DEFAULT_LOAD_TS = dt.datetime(2026, 7, 1, 0, 0, 0)
BATCH_SIZE = 1000


def observations_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Raw dated rows of every valid payload, with run and payload lineage."""
    return ingest.flatten_observations(read_table(spark, root, "payloads"))


def observations_typed(spark: SparkSession, root: str) -> DataFrame:
    """Flattened rows typed: missing marker, lenient value, catalog frequency."""
    flat = ingest.flatten_observations(read_table(spark, root, "payloads"))
    typed = ingest.type_observations(flat, read_table(spark, root, "series_catalog"))
    return typed.select("raw_id", "run_id", "series_id", "position", "observation_date",
                        "observation_value", "is_missing", "native_frequency")


def payload_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose recorded element count disagrees with their body."""
    return ingest.payload_count_mismatch(read_table(spark, root, "payloads"))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose value changed between successive bronze runs."""
    return revisions.observation_revisions(read_table(spark, root, "payloads"))


def quarantine_bad_payloads(wh: Warehouse) -> DataFrame:
    """Write the payloads that would fail their run to ``payload_quarantine``."""
    faults = ingest.payload_faults(wh.read("payloads"))
    return wh.overwrite("payload_quarantine", faults)


def bad_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Find and set aside payloads that would make their run fail; bronze is unchanged."""
    wh = Warehouse(spark, new_work_root(spark, "quarantine"), seed=root)
    return quarantine_bad_payloads(wh)


def pending_runs(spark: SparkSession, root: str, pipeline_name: str = PIPELINE_SILVER,
                 run_id: str | None = None) -> DataFrame:
    """Bronze runs still to load, in load order (first ingestion time, then id)."""
    runs = silver.pending_runs(read_table(spark, root, "payloads"),
                               read_table(spark, root, "load_tracker"), pipeline_name, run_id)
    return runs.select("run_id", "first_ingestion_ts_utc", "payload_count") \
        .orderBy("first_ingestion_ts_utc", "run_id")


def latest_run_id(payloads: DataFrame) -> str | None:
    """The most recent run by first ingestion time: the default run to act on."""
    row = silver.run_order(payloads).orderBy(
        F.col("first_ingestion_ts_utc").desc(), F.col("run_id").desc()).select("run_id").first()
    return row[0] if row else None


def series_enrich(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Distinct series of one run described from the catalog (latest run by default)."""
    payloads = read_table(spark, root, "payloads")
    run_id = run_id or latest_run_id(payloads)
    return silver.series_enrich(payloads, read_table(spark, root, "series_catalog"), run_id)


def upsert_series_dim(series_dim: DataFrame, enriched: DataFrame, load_ts) -> DataFrame:
    """Upsert the series dimension; the refresh time moves only on change."""
    incoming = enriched.withColumnRenamed("source_name", "source")
    return upsert.upsert(
        series_dim, incoming, ["series_id"],
        ["series_name", "native_frequency", "units", "seasonal_adjustment", "source"],
        stamp_col="last_refreshed_ts_utc", stamp=load_ts)


def series_upsert(spark: SparkSession, root: str, run_id: str | None = None,
                  load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The whole new series dimension after upserting one run's series."""
    payloads = read_table(spark, root, "payloads")
    run_id = run_id or latest_run_id(payloads)
    enriched = silver.series_enrich(payloads, read_table(spark, root, "series_catalog"), run_id)
    return upsert_series_dim(read_table(spark, root, "series_dim"), enriched, load_ts)


def load_runs(wh: Warehouse, load_ts=DEFAULT_LOAD_TS, pipeline_name: str = PIPELINE_SILVER,
              run_id: str | None = None, record: bool = True, only_runs: DataFrame | None = None) -> DataFrame:
    """Load pending runs (or one forced run) into silver and return the changed rows.

    Returns one row per key that was inserted or updated, with ``action``.
    With ``record`` the tracker, run log and series dimension are written too.
    ``only_runs`` restricts loading to the listed run ids (used by streaming).
    """
    spark = wh.spark
    payloads = wh.read("payloads")
    tracker = wh.read("load_tracker")
    catalog = wh.read("series_catalog")
    runs = silver.pending_runs(payloads, tracker, pipeline_name, run_id)
    if only_runs is not None:
        runs = runs.join(only_runs.select("run_id").distinct(), "run_id", "left_semi")
    runs = wh.overwrite("_runs_in_load", runs)
    if runs.isEmpty():
        return spark.createDataFrame([], silver_changes_schema(spark))
    attempts = start_attempts(wh, runs, pipeline_name, load_ts) if record else None
    try:
        elements = wh.overwrite("_elements_in_load", ingest.type_observations(silver.run_elements(payloads, runs), catalog))
        faults = wh.overwrite("_run_faults", silver.run_faults(elements))
        staged = silver.loadable_elements(elements, runs, faults)
        buckets = wh.buckets_of("observations", staged)
        obs = wh.read("observations", buckets=buckets)
        changes = wh.overwrite("_silver_changes", silver.observation_changes(obs, silver.winners(staged, load_ts)))
        if not record:
            wh.replace("observations", silver.apply_changes(obs, changes), buckets)
            return changes
        outcome = wh.overwrite("_run_outcomes", run_outcomes(obs, runs, staged, faults))
        wh.replace("observations", silver.apply_changes(obs, changes), buckets)
        loaded = outcome.filter(~F.col("failed")).select("run_id")
        enriched = silver.series_enrich(payloads.join(loaded, "run_id", "left_semi"), catalog)
        new_dim = upsert_series_dim(wh.read("series_dim"), enriched, load_ts)
        wh.overwrite("series_dim", new_dim.drop("action"))
    except Exception as exc:
        if record:
            finish_attempts(wh, attempts, runs.select(
                "run_id", "first_ingestion_ts_utc", F.lit(True).alias("failed"), F.lit(str(exc)).alias("error"),
                *(F.lit(0).alias(c) for c in ("rows_staged", "rows_inserted", "rows_updated"))), pipeline_name, load_ts)
        raise
    finish_attempts(wh, attempts, outcome, pipeline_name, load_ts)
    return changes


def run_outcomes(obs: DataFrame, runs: DataFrame, staged: DataFrame, faults: DataFrame, acting: DataFrame | None = None) -> DataFrame:
    """Per run: whether it failed and why, and its staged, inserted and updated rows.

    ``acting`` are the staged rows that may change ``obs``, by default all.
    """
    staged_n = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_staged"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_staged", "rows_inserted", "rows_updated")]
    return (runs.join(faults, "run_id", "left").join(staged_n, "run_id", "left")
            .join(silver.per_run_actions(obs, staged if acting is None else acting), "run_id", "left")
            .select("run_id", "first_ingestion_ts_utc", F.coalesce("failed", F.lit(False)).alias("failed"), "error", *counts))


def silver_changes_schema(spark: SparkSession) -> StructType:
    return StructType(list(OBSERVATIONS.fields) + [StructField("action", StringType(), True)])


def start_attempts(wh: Warehouse, runs: DataFrame, pipeline_name: str, load_ts) -> DataFrame:
    """Record in tracker and log that loading ``runs`` begins; returns the new tracker rows.

    They stay ``STARTED`` if the job is stopped, and the next one tries again.
    """
    base = max_id(wh.read("load_tracker"), "silver_load_tracker_id")
    ts = F.lit(load_ts).cast("timestamp_ntz")
    given = {"run_id": F.col("run_id"), "pipeline_name": F.lit(pipeline_name), "source_layer": F.lit("bronze"),
             "target_layer": F.lit("silver"), "status": F.lit("STARTED"), "batch_size": F.lit(BATCH_SIZE),
             "started_utc_dt": ts, "created_utc_dt": ts, "modified_utc_dt": ts}
    fields = [f for f in LOAD_TRACKER.fields if f.name != "silver_load_tracker_id"]
    rows = runs.select("first_ingestion_ts_utc", *(
        given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))
    order = [F.col("first_ingestion_ts_utc"), F.col("run_id")]
    with_ids = assign_ids(rows, order, "silver_load_tracker_id", base)
    attempts = wh.append("load_tracker", with_ids.select(*LOAD_TRACKER.fieldNames()))
    append_log(wh, runs.select(
        "first_ingestion_ts_utc", "run_id", F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(None).cast("string").alias("series_id"), F.lit("STARTED").alias("status"),
        F.lit("Merging the run's observations").alias("message"), F.lit(None).cast("int").alias("http_status_code"),
        F.lit(None).cast("int").alias("row_count"), ts.alias("started_utc_dt"),
        F.lit(None).cast("timestamp_ntz").alias("finished_utc_dt")), order)
    return attempts


def finish_attempts(wh: Warehouse, attempts: DataFrame, outcome: DataFrame, pipeline_name: str, load_ts) -> None:
    """Set the tracker rows of ``attempts`` to SUCCESS with counts or FAILED with the error, and log it."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    failed, ok = F.col("failed"), ~F.col("failed")
    status = F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS"))
    ended = {"status": status, "error_message": F.when(failed, cut_error_text("error")),
             "total_rows_staged": F.when(ok, F.col("rows_staged")), "total_rows_inserted": F.when(ok, F.col("rows_inserted")),
             "total_rows_updated": F.when(ok, F.col("rows_updated")), "finished_utc_dt": ts, "modified_utc_dt": ts}
    done = attempts.join(outcome, "run_id").select(*(
        ended.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LOAD_TRACKER.fields))
    others = wh.read("load_tracker").join(attempts.select("silver_load_tracker_id"), "silver_load_tracker_id", "left_anti")
    wh.overwrite("load_tracker", others.select(*LOAD_TRACKER.fieldNames()).unionByName(done))
    message = F.when(failed, F.col("error")).otherwise(F.concat(
        F.lit("Rows staged: "), F.col("rows_staged").cast("string"),
        F.lit("; new keys: "), F.col("rows_inserted").cast("string"),
        F.lit("; changed keys: "), F.col("rows_updated").cast("string")))
    append_log(wh, outcome.select(
        "first_ingestion_ts_utc", "run_id", F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(None).cast("string").alias("series_id"), status.alias("status"), message.alias("message"),
        F.lit(None).cast("int").alias("http_status_code"), F.when(ok, F.col("rows_staged")).cast("int").alias("row_count"),
        ts.alias("started_utc_dt"), ts.alias("finished_utc_dt")), [F.col("first_ingestion_ts_utc"), F.col("run_id")])


def reload_run(wh: Warehouse, run_id: str | None = None, load_ts=DEFAULT_LOAD_TS,
               pipeline_name: str = PIPELINE_SILVER) -> DataFrame:
    """Load one run again, whatever the tracker says, and return all its attempts in order.

    By default it is the run whose successful load was tracked last. A run that
    bronze lacks is not attempted and gives no rows.
    """
    stored = wh.read("payloads").select("run_id").distinct()
    mine = F.col("pipeline_name") == F.lit(pipeline_name)
    if run_id is None:
        last = wh.read("load_tracker").filter(mine & (F.col("status") == F.lit("SUCCESS"))).join(stored, "run_id", "left_semi") \
            .agg(F.max_by("run_id", "silver_load_tracker_id")).first()
        run_id = last[0]
    if run_id is not None:
        load_runs(wh, load_ts, pipeline_name, run_id=run_id)
    tracked = wh.read("load_tracker").filter(mine & (F.col("run_id") == F.lit(run_id))).join(stored, "run_id", "left_semi")
    nth = F.row_number().over(Window.partitionBy("run_id").orderBy("silver_load_tracker_id"))
    return tracked.select(nth.cast("bigint").alias("attempt"), "run_id", "status", "total_rows_staged",
                          "total_rows_inserted", "total_rows_updated", "error_message")


def run_reload(spark: SparkSession, root: str, run_id: str | None = None, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Reload one run into silver and show its attempts, the new one last."""
    return reload_run(Warehouse(spark, new_work_root(spark, "run-reload"), seed=root), run_id, load_ts)


def silver_load(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Load every pending bronze run into silver, oldest first, recording each attempt.

    Works on a copy-on-write warehouse seeded from ``root``; returns the rows
    inserted or updated, with ``action``.
    """
    wh = Warehouse(spark, new_work_root(spark, "silver-load"), seed=root)
    return load_runs(wh, load_ts)


class Arrivals:
    """Payload rows that one stream has brought, and what of them holds in silver.

    Runs may arrive in parts, late or out of order. For every key that the stream
    has touched, two tables keep its latest version and the rows that silver held
    before; they are laid out like silver. So a batch reads and writes only where
    it has keys, however many batches came before. All elements are logged as well,
    but read again only if a run turns out faulty, or older than thought, after
    part of it was loaded: then its keys are settled anew from the log.

    Each table is written once per batch; a batch that is repeated after a stop ends
    the same, and a finished one is left out.
    """

    def __init__(self, wh: Warehouse, stream: str, pipeline_name: str = PIPELINE_SILVER):
        self.wh, self.pipeline_name = wh, pipeline_name
        self._elements, self._runs, self._winners, self._before, self._done = (
            f"silver_{kind}_{stream}" for kind in ("elements", "runs", "winners", "before", "batches"))

    def _merged_runs(self, elements: DataFrame) -> DataFrame:
        """All runs of the stream so far: ``now`` if in this batch, ``moved`` if earlier parts no longer hold as they were loaded."""
        seen = silver.run_order(elements).drop("payload_count").join(silver.run_faults(elements), "run_id")
        rows = seen.select("*", F.lit(True).alias("now"))
        if self.wh.paths(self._runs):
            rows = rows.unionByName(self.wh.read(self._runs).select(*seen.columns, F.lit(False).alias("now")))
        old = lambda column: F.max(F.when(~F.col("now"), F.col(column)))
        merged = rows.groupBy("run_id").agg(
            F.min("first_ingestion_ts_utc").alias("first_ingestion_ts_utc"), F.bool_or("failed").alias("failed"), F.min("error").alias("error"),
            F.bool_or("now").alias("now"), old("first_ingestion_ts_utc").alias("_since"), old("failed").alias("_failed"))
        moved = ~F.col("_failed") & (F.col("failed") | (F.col("first_ingestion_ts_utc") < F.col("_since")))
        return merged.withColumn("moved", F.coalesce(moved, F.lit(False))).drop("_since", "_failed")

    def load(self, payloads: DataFrame, batch_id: int, load_ts=DEFAULT_LOAD_TS) -> None:
        """Bring silver up to date with one batch of payload rows."""
        wh, tag, keys = self.wh, f"{batch_id:09d}", silver.KEYS
        if wh.has(self._done, tag):
            return
        catalog = wh.read("series_catalog")
        loaded = wh.read("load_tracker").filter((F.col("pipeline_name") == self.pipeline_name) & (F.col("status") == "SUCCESS"))
        if wh.paths(self._runs):  # runs that this stream loads itself may still grow
            loaded = loaded.join(wh.read(self._runs), "run_id", "left_anti")
        pending = payloads.select("run_id").distinct().join(loaded, "run_id", "left_anti")
        new = wh.append(self._elements, ingest.type_observations(silver.run_elements(payloads, pending), catalog), tag)
        runs = wh.overwrite("_runs_in_batch", self._merged_runs(new))
        now = runs.filter("now")
        if now.isEmpty():
            return
        attempts = start_attempts(wh, now, self.pipeline_name, load_ts)

        arrived = silver.loadable_elements(new, runs, runs)
        again = None
        versions = arrived
        if not runs.filter("moved").isEmpty():
            log = wh.read(self._elements, new.schema).filter(F.col("observation_date").isNotNull())
            again = wh.overwrite("_keys_again", log.join(runs.filter("moved"), "run_id", "left_semi").select(*keys).distinct())
            versions = arrived.unionByName(silver.loadable_elements(log.join(again, keys, "left_semi"), runs, runs))
        touched = versions.select(*keys) if again is None else versions.select(*keys).unionByName(again)
        touched = wh.overwrite("_keys_in_batch", touched.distinct())
        buckets = wh.buckets_of("observations", touched)

        obs = wh.read("observations", buckets=buckets)
        held = wh.read(self._winners, versions.schema, buckets)
        before = wh.read(self._before, OBSERVATIONS, buckets).join(held, keys, "left_semi")
        first = obs.join(touched.join(held, keys, "left_anti"), keys, "left_semi")
        wh.replace(self._before, before.unionByName(first.select(*before.columns)), buckets)
        rank = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in ("first_ingestion_ts_utc", "run_id", "raw_id", "position")))
        acting = arrived.alias("new").join(held.alias("held"), keys, "left").filter(
            F.col("held.series_id").isNull() | (rank("new") >= rank("held"))).select("new.*")
        outcome = wh.overwrite("_run_outcomes", run_outcomes(obs, now.select("run_id", "first_ingestion_ts_utc"), arrived,
                                                             runs.select("run_id", "failed", "error"), acting))
        if again is not None:  # a key whose only version has gone stays known, without one
            none = again.select(*(F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in versions.schema))
            held = held.join(again, keys, "left_anti").unionByName(none)
        wh.replace(self._winners, silver.latest_versions(versions.unionByName(held)), buckets)

        latest = wh.read(self._winners, versions.schema, buckets).filter(F.col("run_id").isNotNull()).join(touched, keys, "left_semi")
        before = wh.read(self._before, OBSERVATIONS, buckets).join(touched, keys, "left_semi")
        settled = silver.apply_changes(before, silver.observation_changes(before, silver.winners(latest, load_ts)))
        wh.replace("observations", obs.join(touched, keys, "left_anti").select(*silver.SILVER_COLUMNS).unionByName(settled), buckets)
        enriched = silver.series_enrich(new.join(outcome.filter(~F.col("failed")), "run_id", "left_semi"), catalog)
        wh.overwrite("series_dim", upsert_series_dim(wh.read("series_dim"), enriched, load_ts).drop("action"))
        wh.overwrite(self._runs, runs.drop("now", "moved"))
        finish_attempts(wh, attempts, outcome, self.pipeline_name, load_ts)
        wh.append(self._done, wh.spark.range(1), tag)

    def changes(self, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
        """What the stream has changed in silver so far, one row per key, with ``action``."""
        if not self.wh.paths(self._winners):
            return self.wh.spark.createDataFrame([], silver_changes_schema(self.wh.spark))
        latest = self.wh.read(self._winners).filter(F.col("run_id").isNotNull())
        return silver.observation_changes(self.wh.read(self._before, OBSERVATIONS), silver.winners(latest, load_ts))


def observations_upsert(spark: SparkSession, root: str, run_id: str | None = None,
                        load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Force-load one run (the latest by default) whatever the tracker says."""
    wh = Warehouse(spark, new_work_root(spark, "force-load"), seed=root)
    run_id = run_id or latest_run_id(wh.read("payloads"))
    return load_runs(wh, load_ts, run_id=run_id, record=False)


def per_run_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged, inserted and updated rows per pending run, as if loaded in order."""
    payloads = read_table(spark, root, "payloads")
    runs = silver.pending_runs(payloads, read_table(spark, root, "load_tracker"), PIPELINE_SILVER)
    wh = Warehouse(spark, new_work_root(spark, "action-counts"), seed=root)
    elements = wh.overwrite("elements", silver.run_elements(payloads, runs))
    staged, faults = silver.stage_runs(elements, runs, read_table(spark, root, "series_catalog"))
    ok = ~F.col("failed")
    return run_outcomes(read_table(spark, root, "observations"), runs, staged, faults).select(
        "run_id", F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        *(F.when(ok, F.col(c)).cast("bigint").alias(c) for c in ("rows_staged", "rows_inserted", "rows_updated")))


def rebuild_observations(elements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rebuilt from all elements of bronze, from an empty table, tracker ignored."""
    staged, _ = silver.stage_runs(elements, silver.run_order(elements), catalog)
    return silver.winners(staged)


def silver_rebuild_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Recovery: replay every loadable run in order into a new observations folder.

    The current table stays readable until the new generation is committed.
    """
    wh = Warehouse(spark, new_work_root(spark, "silver-rebuild"), seed=root)
    elements = wh.overwrite("_elements", silver.run_elements(wh.read("payloads")))
    rebuilt = rebuild_observations(elements, wh.read("series_catalog"))
    return wh.overwrite("observations", rebuilt)
