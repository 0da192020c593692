"""Reading observation files written before and after the lineage column existed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import OBSERVATIONS


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read every observation file in ``path`` under the current, wider schema.

    Files that predate ``source_raw_id`` read it as NULL; no file is
    rewritten, and Parquet's column matching by name keeps the other columns
    aligned whatever order the files store them in.
    """
    return spark.read.schema(OBSERVATIONS).parquet(path)
