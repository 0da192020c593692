"""Near-duplicate texts by one-permutation MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shingles import band_keys, fingerprint, shingle_sets
from tessera.llm.workspace import Workspace

#: Texts compared with one another in one step.
BLOCK = 256


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                prints.append(fingerprint(shingles))
                keys.append(band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "text_hash", "n_shingles", "print", "keys"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            same = pa.array([fingerprint(s) == p for s, p in zip(sets, batch["print"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"], batch["id"], batch["blocks"], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["cluster", "id", "blocks", "shingles"]).filter(same)
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[column] > 1  # others can't be shared
    place = np.cumsum(times > 1) - 1
    row, column = row[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    step = 8192
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, step):
        lo, hi = np.searchsorted(column, [at, at + step])
        there = np.zeros((len(sets), step), np.float32)
        there[row[lo:hi], column[lo:hi] - at] = 1
        shared += (there @ there.T).astype(np.int64)
    return shared


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it can reach."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    roots = np.arange(n)
    while True:
        new = np.where(linked, roots, n).min(axis=1)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], [sets[i] for i in order]
        shared, sizes = shared_counts(sets), np.array([len(s) for s in sets])
        union = sizes[:, None] + sizes - shared
        roots = local_roots(100 * shared >= percent * union)
        moved = roots != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[roots[moved]]})
    return run


def near_duplicate_texts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word shingles overlap by ``percent`` or more.

    Returns a row for each row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included),
    ``kept`` (whether that is its own) and ``text_hash`` (xxhash64 of the text).

    Texts with equal sets are one class from the start. The sketch of each
    class gives it 32 buckets, and every bucket links its members to its
    smallest one only, so candidates grow with the members and not with their
    square. Candidates that hang together are compared on their full sets in
    blocks, which large clusters share out among many tasks. Two texts of 80 %
    similarity miss each other in all buckets about once in ten million times.

    Empty and null texts have no shingles and no links. Rows with a null id get
    a null component and are kept. Rows that repeat an id each go by their own
    text.
    """
    work = Workspace(docs.sparkSession, "near-text")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = work.save(rows.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _sketches(width), "id long, text_hash long, n_shingles long, print binary, keys array<long>"))
    classes = work.save(sketches.filter("n_shingles > 0 and id is not null").groupBy("print")
                        .agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")))

    entries = classes.select("id", F.explode("keys").alias("key"))
    centres = entries.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("last > b")
    stars = entries.join(centres, "key").filter("id > b").select(F.col("id").alias("a"), "b").distinct()
    clusters = components(stars, work)

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (clusters.join(blocks, "component").join(classes.select("id", "print"), F.col("node") == F.col("id"))
               .select(F.col("component").alias("cluster"), "id", "blocks", "print"))
    sets = rows.join(members, "id").select("cluster", "id", "blocks", "print", "text").mapInArrow(
        _sets(width), "cluster long, id long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     "id", "shingles"))
    links = tiles.groupBy("cluster", "x", "y").applyInArrow(_compare(percent), "a long, b long")
    groups = components(links, work)

    named = (classes.select("print", F.col("id").alias("first"))
             .join(groups, F.col("first") == F.col("node"), "left")
             .select("print", F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.drop("keys").join(named, "print", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"), "text_hash"))


def without_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                            width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group, the one with the smallest id.

    Texts without words stay. Of rows that repeat both id and text, one stays.
    """
    found = near_duplicate_texts(docs, id_column=id_column, text_column=text_column, width=width, percent=percent)
    gone = found.filter("not kept").select(F.col(id_column).alias("id"), "text_hash").distinct()
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.xxhash64(F.col(text_column).cast("string")).alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(gone, ["id", "text_hash"], "left_anti").dropDuplicates(["id", "text_hash"]).select("row.*")
