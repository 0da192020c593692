"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.near_text import local_roots
from tessera.llm.vectors import complete, matrix
from tessera.llm.workspace import Workspace

BLOCK = 4096  # vectors of a sequence interval
AXES = 8
_ROWS = 1024  # compared at a time


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of tiny or huge components would not fit
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """The directions in which unit vectors spread most, as columns."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :AXES]


def _grid(axes: np.ndarray, cell: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _unit(matrix(batch["vector"], len(axes))) @ axes
            order = np.zeros(len(at), np.int64)
            for column in np.floor(at.T / cell).astype(np.int64):
                order = order << 6 | np.clip(column + 32, 0, 63)
            # vectors of one cell still have an order, so that a crowded cell can be cut
            tie = np.clip((at[:, 0] / cell % 1 * 4096).astype(np.int64), 0, 4095)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(order << 12 | tie), pa.array(list(at), pa.list_(pa.float64()))],
                [*batch.schema.names, "grid", "at"])
    return run


def partners(low: np.ndarray, high: np.ndarray, block: int, reach: float) -> list[int]:
    """Blocks whose bounding boxes lie within ``reach`` of a block's own.

    The sequence of blocks is halved again and again, and a part is dropped as
    soon as the box around all of it is too far away.
    """
    found, parts = [], [(0, len(low))]
    while parts:
        a, b = parts.pop()
        gap = np.maximum(0, np.maximum(low[a:b].min(axis=0) - high[block], low[block] - high[a:b].max(axis=0)))
        if (gap * gap).sum() > reach * reach:
            continue
        if b - a == 1:
            found.append(a)
        else:
            parts += [(a, (a + b) // 2), ((a + b) // 2, b)]
    return sorted(found)


def _join(cosine: float, width: int):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        order = np.lexsort((ids, block))
        ids, copies, block = ids[order], copies[order], block[order]
        x = _unit(matrix(table["vector"], width))[order]
        split = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
        left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        a, b = np.arange(len(ids))[left], np.arange(len(ids))[right]
        pairs = []
        for at in range(0, len(a), _ROWS):
            rows = a[at:at + _ROWS]
            near = x[rows] @ x[right].T >= cosine
            if not split:
                near[np.arange(len(rows)), rows] = False
            links[rows] += near @ copies[right]
            if split:
                links[b] += copies[rows] @ near
            seen = np.flatnonzero(near.any(axis=1))
            hit = np.flatnonzero(near.any(axis=0))
            if len(seen):  # keep one path between the linked vectors instead of all links
                both = np.unique(np.concatenate([rows[seen], b[hit]]))
                own = np.zeros((len(both), len(both)), bool)
                own[np.ix_(np.searchsorted(both, rows[seen]), np.searchsorted(both, b[hit]))] = near[np.ix_(seen, hit)]
                first = both[local_roots(own | own.T)]
                pairs.append(np.stack([both, first], axis=1)[both != first])
        found = np.concatenate(pairs or [np.zeros((0, 2), np.int64)])
        some = np.flatnonzero(links)
        return pa.table({"id": np.concatenate([ids[some], ids[found[:, 0]]]),
                         "links": np.concatenate([links[some], np.zeros(len(found), np.int64)]),
                         "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[found[:, 1]])])})
    return run


def near_duplicate_vectors(table: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = 0.95, sample: int = 5000) -> DataFrame:
    """Group vectors that links of at least ``cosine`` connect; every link counts.

    Returns a row for each row of ``table``: the id column, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id that links reach,
    its own included) and ``kept`` (whether that is its own).

    Equal vectors are joined as one and counted as many. The rest are sorted by
    their cells in a grid on the leading principal axes, whose cells are as wide
    as the greatest distance of two linked unit vectors, and cut into blocks of
    limited size, however close the vectors are.
    Only blocks whose bounding boxes come that close are compared, in double
    precision. The axes come from ``sample`` vectors; they change the speed only.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing. A shorter vector counts as one that ends in zeros. Rows
    with a null id have no links, a null component, and are kept.
    """
    work = Workspace(table.sparkSession, "near-vectors")
    vector = F.col(vector_column).cast("array<double>")
    usable = complete(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    trimmed = F.when(usable, vector)
    rows = table.select(F.col(id_column).cast("long").alias("id"), trimmed.alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.md5(F.to_json(F.struct("vector")))))
    classes = work.save(rows.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    size = classes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, count = size["width"] or 1, -(-size["n"] // BLOCK)

    some = classes.select("id", "vector").orderBy(F.xxhash64("id")).limit(sample).toArrow()
    axes = principal_axes(_unit(matrix(some["vector"], width))) if some.num_rows else np.eye(width)[:, :AXES]
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    fields = "key string, id long, copies long, vector array<double>"
    placed = work.save(classes.mapInArrow(_grid(axes, reach), f"{fields}, grid long, at array<double>"))
    cuts = placed.agg(F.percentile_approx("grid", [i / count for i in range(1, count)] or [0.5], 100_000)).first()[0] or []
    bounds = sorted(set(cuts)) if count > 1 else []
    block = F.lit(0)
    if bounds:
        block = F.size(F.filter(F.lit(bounds), lambda cut: cut < F.col("grid")))
    blocked = placed.withColumn("block", block)
    # Close vectors can share a grid value; where too many do, a hash deals them to several blocks.
    held = {r["block"]: r["count"] for r in blocked.groupBy("block").count().collect()}
    parts = [max(1, round(held.get(b, 0) / BLOCK)) for b in range(len(bounds) + 1)]
    starts = [sum_ - n for sum_, n in zip(accumulate(parts), parts)]
    part = F.pmod(F.xxhash64("id"), F.get(F.lit(parts), F.col("block"))).cast("int")
    blocked = blocked.withColumn("block", F.get(F.lit(starts), F.col("block")) + part)

    n_axes = axes.shape[1]
    boxes = blocked.groupBy("block").agg(
        F.array(*(F.min(F.get("at", F.lit(i))) for i in range(n_axes))).alias("low"),
        F.array(*(F.max(F.get("at", F.lit(i))) for i in range(n_axes))).alias("high")).orderBy("block").collect()
    low, high = (np.array([b[k] for b in boxes]).reshape(-1, n_axes) for k in ("low", "high"))
    names = [b["block"] for b in boxes]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = {name: i for i, name in enumerate(names)}, {}
        for batch in batches:
            blocks = batch["block"].to_pylist()
            for b in set(blocks) - known.keys():
                known[b] = [names[i] for i in partners(low, high, index[b], reach)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([known[b] for b in blocks], pa.list_(pa.int32()))],
                [*batch.schema.names, "others"])

    tiles = (blocked.select("id", "copies", "vector", "block")
             .mapInArrow(near, "id long, copies long, vector array<double>, block int, others array<int>")
             .withColumn("other", F.explode("others")).withColumn("x", F.least("block", "other"))
             .withColumn("y", F.greatest("block", "other")).drop("other", "others"))
    found = work.save(tiles.groupBy("x", "y").applyInArrow(_join(cosine, width), "id long, links long, other long"))
    groups = components(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")), work)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.select("key", "copies", F.col("id").alias("first")).join(links, F.col("first") == F.col("id"), "left")
             .join(groups, F.col("first") == F.col("node"), "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return rows.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
