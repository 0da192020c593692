"""Reading tables under their declared schemas, and a versioned table store.

Parquet files are immutable, so an upsert cannot change rows in place. The
:class:`Warehouse` keeps each table as a folder of numbered *generations*:
a ``base`` generation holds a full snapshot, an ``append`` generation holds
rows added after it. A reader takes the newest committed base (the folder has
Spark's ``_SUCCESS`` marker) plus every committed append after it, so a job
that rewrites a table never overwrites the files it is reading, and a job that
dies mid-write leaves the previous state readable. One writer per table is
assumed; there is no transaction log.

Observations, and what streams keep about them, are laid out in folders by date and
series: a ``part`` generation holds some of these buckets anew, so a load rewrites
only the years that it brings values for. A reader takes the newest copy of each.
A table that comes from elsewhere in one piece is read through a filter for those
buckets that have not been replaced yet.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.schemas import TABLES

_GEN = re.compile(r"^g(\d{6,})\.(base|append|part)(?:\.(.+))?$")

#: Parts of each period, by a hash of the series, and parts of the run status. Like the periods, they belong to the stored format.
GROUPS, STATUS_PARTS = 4, 64
#: Buckets of observations: 86 periods in ``GROUPS`` parts.
BUCKETS = 86 * GROUPS
_LAYOUT = "bucket"


def _bucket(name: str) -> Column | None:
    """Number of the bucket of a row of table ``name``; None if the table is not laid out in buckets.

    Observations, and what streams keep about them, go by date and series: years
    from 2000 on and earlier decades, each in ``GROUPS`` parts. Dates before 1940
    count to the first decade, those after 2079 to the last year, and rows without
    a date to the first decade too, so there are ``BUCKETS`` at most.
    """
    if name == "run_status":
        return F.pmod(F.xxhash64("pipeline_name", "run_id"), F.lit(STATUS_PARTS)).cast("int")
    if not name.startswith(("observations", "silver_winners_", "silver_before_")):
        return None
    year = F.year("observation_date")
    period = F.when(year < 2000, F.greatest(F.floor((year - 1940) / 10), F.lit(0))).otherwise(F.least(year - 1994, F.lit(85)))
    return (F.coalesce(period, F.lit(0)) * GROUPS + F.pmod(F.xxhash64("series_id"), F.lit(GROUPS))).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Accepts ``root/name.parquet`` (file or folder) or ``root/name``; an absent
    table reads as empty. Columns missing from older files read as NULL.
    """
    schema = schema or TABLES[name]
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return spark.read.schema(schema).parquet(candidate)
    return empty_frame(spark, schema)


class Warehouse:
    """A folder of versioned tables, optionally seeded from a read-only folder.

    ``seed`` is a folder of tables (for example the landed inputs) that serves
    as a table's first base until the warehouse writes one of its own.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    # ---- generations -------------------------------------------------
    def _generations(self, name: str) -> list[tuple[int, str, str | None, str]]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            m = _GEN.match(status.getPath().getName())
            if not m:
                continue
            path = status.getPath().toString()
            out.append((int(m.group(1)), m.group(2), m.group(3), path))
        return sorted(out)

    def _committed(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def _next_path(self, name: str, kind: str, tag: str | None) -> str:
        if tag is not None:
            for _, k, t, path in self._generations(name):
                if k == kind and t == tag:
                    return path  # left by an earlier attempt
        return self._new_path(name, kind, tag)

    def _new_path(self, name: str, kind: str, tag: str | None) -> str:
        gens = self._generations(name)
        seq = (gens[-1][0] + 1) if gens else 1
        suffix = f".{tag}" if tag else ""
        return f"{self.root}/{name}/g{seq:06d}.{kind}{suffix}"

    # ---- reads ---------------------------------------------------------
    def _buckets(self, name: str) -> tuple[dict[int, list[str]], list[str], set[int]]:
        """The folders of each bucket, those of rows in no bucket, and the buckets that replace part of the latter."""
        buckets, whole, replaced = {}, [], set()
        for path in self._folders(name):
            found = _GEN.match(path.rsplit("/", 1)[-1])
            part = found and found[2] == "part"
            if part:
                new = {i for i in range(int(found[3], 16).bit_length()) if int(found[3], 16) >> i & 1}
                replaced |= new
                buckets = {i: folders for i, folders in buckets.items() if i not in new}
            fs, p = _fs(self.spark, path)
            inside = {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(p)}
            own = {int(k.split("=")[1]): v for k, v in inside.items() if k.startswith(f"{_LAYOUT}=")}
            for i, folder in own.items():
                buckets.setdefault(i, []).append(folder)
            if not own and not part:
                whole.append(path)
        return buckets, whole, replaced

    def with_bucket(self, name: str, rows: DataFrame, column: str) -> DataFrame:
        """``rows`` of ``name`` with the number of their bucket."""
        return rows.withColumn(column, _bucket(name))

    def buckets_of(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets of ``name`` that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(_bucket(name)).distinct().collect())

    def bucket_versions(self, name: str) -> dict[int, str]:
        """For every bucket that may hold rows of ``name``, a text that changes whenever its rows may have changed.

        It names the folders the bucket is read from. Those of the warehouse never
        change; of files from elsewhere, size and time of change are named too.
        """
        found, whole, replaced = self._buckets(name)
        files = []
        for path in whole:
            fs, p = _fs(self.spark, path)
            files += sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p))
        versions = {i: list(folders) for i, folders in found.items()}
        if whole:
            for i in range(BUCKETS):
                if i not in replaced:
                    versions.setdefault(i, []).extend(files)
        return {i: hashlib.sha256("\n".join(v).encode()).hexdigest() for i, v in versions.items()}

    def paths(self, name: str, buckets: list[int] | None = None) -> list[str]:
        """Committed folders making up the current state of ``name``, or of some of its buckets."""
        if _bucket(name) is None:
            return self._folders(name)
        found, whole, _ = self._buckets(name)
        return whole + [path for i, folders in sorted(found.items()) if buckets is None or i in buckets for path in folders]

    def superseded(self, name: str) -> list[str]:
        """Committed generations that the current state no longer needs.

        They stay for readers that began earlier. Nothing here deletes them: that is
        up to the owner of the warehouse, once no job reads them.
        """
        current = [p.split(":", 1)[-1] + "/" for p in self.paths(name)]
        return [path for *_, path in self._generations(name)
                if self._committed(path) and not any(c.startswith(path.split(":", 1)[-1] + "/") for c in current)]

    def _folders(self, name: str) -> list[str]:
        gens = [g for g in self._generations(name) if self._committed(g[3])]
        bases = [i for i, g in enumerate(gens) if g[1] == "base"]
        if bases:
            return [g[3] for g in gens[bases[-1]:]]
        paths = []
        if self.seed:
            for candidate in (f"{self.seed}/{name}.parquet", f"{self.seed}/{name}"):
                if path_exists(self.spark, candidate):
                    paths.append(candidate)
                    break
        return paths + [g[3] for g in gens]

    def read(self, name: str, schema: StructType | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of ``name``, or of some of its buckets; tables without a declared
        schema (job outputs) are read with the schema stored in their files."""
        schema = schema or TABLES.get(name)
        paths = self.paths(name, buckets)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no rows and no declared schema")
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        bucket = _bucket(name)
        whole, replaced = self._buckets(name)[1:] if bucket is not None else ([], set())
        if not whole or buckets is None and not replaced:
            return reader.parquet(*paths)
        rest = reader.parquet(*whole)
        rest = rest.filter(~bucket.isin(*replaced) if buckets is None else bucket.isin(*(set(buckets) - replaced)))
        others = [path for path in paths if path not in whole]
        return rest.unionByName(reader.parquet(*others)) if others else rest

    def tags(self, name: str) -> set[str]:
        """The tags under which rows were added to ``name``."""
        return {tag for _, kind, tag, path in self._generations(name) if kind == "append" and tag and self._committed(path)}

    def has(self, name: str, tag: str) -> bool:
        """Whether rows were added to ``name`` under ``tag``."""
        return tag in self.tags(name)

    # ---- writes --------------------------------------------------------
    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None) -> DataFrame:
        schema = TABLES.get(name, df.schema)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        path = self._new_path(name, kind, tag) if kind == "part" else self._next_path(name, kind, tag)
        if tag is None or kind == "part" or not self._committed(path):
            if _bucket(name) is not None:  # rebalancing splits a bucket with very many rows
                df.withColumn(_LAYOUT, _bucket(name)).hint("rebalance", F.col(_LAYOUT)) \
                    .write.mode("overwrite").partitionBy(_LAYOUT).parquet(path)
            else:
                df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new full snapshot of ``name``; returns the written rows."""
        return self._write(name, df, "base", None)

    def replace(self, name: str, df: DataFrame, buckets: list[int]) -> None:
        """Write all rows of some buckets of ``name`` anew."""
        if buckets:
            self._write(name, df, "part", f"{sum(1 << i for i in buckets):x}")

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Add rows to ``name``; returns the written rows.

        With a ``tag`` (a streaming batch id, say) the append is idempotent:
        a tag that is already committed is neither written again nor replaced.
        """
        return self._write(name, df, "append", tag)
