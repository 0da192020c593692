"""Streaming jobs over a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.audit import max_id
from tessera.plans import bronze, silver
from tessera.session import new_work_root
from tessera.sources.schemas import PAYLOADS, RESPONSES, RUN_LOG, RUN_STATUS
from tessera.sources.tables import Warehouse, path_exists


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to watch and an optional file-name filter for table ``name``.

    A table stored as a folder is watched as a whole; a single
    ``name.parquet`` file is watched through its parent folder with a
    file-name filter, since file streams watch folders.
    """
    if path_exists(spark, f"{root}/{name}"):
        return f"{root}/{name}", None
    if path_exists(spark, f"{root}/{name}.parquet"):
        fs_path = f"{root}/{name}.parquet"
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(fs_path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
            return fs_path, None
        return root, f"{name}.parquet"
    raise FileNotFoundError(f"no table {name} under {root}")


def read_stream(spark: SparkSession, source: tuple[str, str | None], schema) -> DataFrame:
    """A file stream over a table under its declared schema."""
    path, glob = source
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id in a stream's checkpoint: a restarted stream keeps it, and no other has it."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def ingest_stream(wh: Warehouse, source: tuple[str, str | None], checkpoint: str, available_now: bool = True):
    """Append arriving landed responses to bronze, each response once."""
    spark = wh.spark
    stream = read_stream(spark, source, RESPONSES)

    def batch(df: DataFrame, batch_id: int) -> None:
        bronze.ingest_responses(wh, df, tag=f"stream-{stream_id(spark, checkpoint)}-{batch_id:09d}")

    return _run(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ingest driven by a stream over the landed responses; returns the stored rows."""
    wh = Warehouse(spark, new_work_root(spark, "bronze-stream"), seed=root)
    before = max_id(wh.read("payloads"), "raw_id")
    ingest_stream(wh, _source(spark, root, "responses"), f"{wh.root}/_checkpoints/bronze")
    return wh.read("payloads").filter(F.col("raw_id") > F.lit(before))


def silver_stream(wh: Warehouse, source: tuple[str, str | None], checkpoint: str, load_ts=silver.DEFAULT_LOAD_TS,
                  available_now: bool = True):
    """Keep silver current as payload rows arrive; see :class:`silver.Arrivals`."""
    spark = wh.spark

    def batch(df: DataFrame, batch_id: int) -> None:
        silver.Arrivals(wh, stream_id(spark, checkpoint)).load(df, batch_id, load_ts)

    return _run(read_stream(spark, source, PAYLOADS).writeStream.foreachBatch(batch), checkpoint, available_now)


def silver_load_stream(spark: SparkSession, root: str) -> DataFrame:
    """Silver load driven by a stream over bronze payloads; returns the net change rows."""
    wh = Warehouse(spark, new_work_root(spark, "silver-stream"), seed=root)
    checkpoint = f"{wh.root}/_checkpoints/silver"
    silver_stream(wh, _source(spark, root, "payloads"), checkpoint)
    return silver.Arrivals(wh, stream_id(spark, checkpoint)).changes()


def run_status_view(spark: SparkSession, source: tuple[str, str | None], target: Warehouse, checkpoint: str,
                    available_now: bool = True):
    """Keep the latest log row of every pipeline run in table ``run_status``.

    The state is one struct per run, kept in the state store and checkpointed;
    a row arriving late with a smaller id never replaces a newer one because
    the aggregate is a maximum over ``run_log_id``. Each batch passes on only the
    runs it has rows of, and rewrites only the parts of the table that hold them.
    """
    log = read_stream(spark, source, RUN_LOG)
    last = F.max(F.struct("run_log_id", "status", "message", "row_count", "started_utc_dt")).alias("_l")
    agg = log.groupBy("pipeline_name", "run_id").agg(last)

    def batch(df: DataFrame, batch_id: int) -> None:
        new = target.overwrite("_status_in_batch", df.select(
            "pipeline_name", "run_id", F.col("_l.status").alias("status"),
            F.col("_l.message").alias("message"), F.col("_l.row_count").alias("row_count"),
            F.col("_l.run_log_id").alias("last_run_log_id"),
            F.col("_l.started_utc_dt").alias("last_log_ts_utc")))
        parts = target.buckets_of("run_status", new)
        others = target.read("run_status", RUN_STATUS, parts).join(new, ["pipeline_name", "run_id"], "left_anti")
        target.replace("run_status", others.unionByName(new), parts)

    return _run(agg.writeStream.outputMode("update").foreachBatch(batch), checkpoint, available_now)


def run_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current final status of every run, maintained from the run log as a stream."""
    wh = Warehouse(spark, new_work_root(spark, "run-status"), seed=root)
    run_status_view(spark, _source(spark, root, "run_log"), wh, f"{wh.root}/_checkpoints/status")
    return wh.read("run_status", RUN_STATUS)
