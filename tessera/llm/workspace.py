"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for the tables of one run.

    Writing a table there cuts its lineage: later steps read files instead of
    repeating the work, also after executors are lost.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
        self._made = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._made += 1
        path = f"{self.root}/{self._made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
