"""Exact top-k search by inner product with bounds from segment statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import complete, matrix

QUERIES = 1024  # in a block
CANDIDATES = 16384
_ROWS = 2048  # candidates scored at a time
LEVELS = (4, 16)  # segments, coarse to fine


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the inner product of
    two rows' statistics is no less than that of the rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    mean = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    spread = np.stack([p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.hstack([mean, spread])


def best_matches(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of the ``k`` best rows for each query, itself
    excepted; of equal scores the smaller ids."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    asked = [segment_statistics(queries, n) for n in LEVELS]
    scores, places = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    for at in range(0, len(rows), _ROWS):
        left = np.arange(at, min(at + _ROWS, len(rows)))
        for n, stats in zip(LEVELS, asked):
            bound = stats @ segment_statistics(rows[left], n).T
            left = left[(bound + 1e-9 * (1 + np.abs(bound)) > scores[:, -1:]).any(axis=0)]
            if not len(left):
                break
        if not len(left):
            continue
        exact = queries @ rows[left].T
        exact[query_ids[:, None] == row_ids[left]] = -np.inf
        both = np.hstack([scores, exact])
        where = np.hstack([places, np.broadcast_to(left, exact.shape)])
        best = np.argsort(-both, axis=1, kind="stable")[:, :k]  # earlier rows have smaller ids
        scores, places = np.take_along_axis(both, best, 1), np.take_along_axis(where, best, 1)
    real = np.isfinite(scores)
    return np.repeat(query_ids, real.sum(axis=1)), row_ids[places[real]], scores[real]


def _search(k: int, width: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        x, ids = matrix(table["vector"], width), table["id"].to_numpy()
        query, row, score = best_matches(x[asks], ids[asks], x[~asks], ids[~asks], k)
        return pa.table({"query_id": query, "row_id": row, "score": score})
    return run


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_matches(table: DataFrame, queries: Column, *, id_column: str = "vec_id", vector_column: str = "embedding",
                k: int = 20, scale: int | None = None) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``queries`` selects.

    All rows but the query's own are candidates. Returns ``query_id``, ``rank``
    (from 1), the id column and ``score``; ties go to the smaller id. With
    ``scale`` each component x becomes floor(scale * x), and scores are integers.

    Blocks of queries meet blocks of candidates. There, bounds from the means and
    deviations of a few and then more segments rule out candidates that reach no
    query's best ``k`` so far, and only the others are scored.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows with a null id. A repeated id is a candidate once for each row,
    but never for a query of the same id. Shorter vectors count as if they ended
    in zeros.
    """
    vector = F.col(vector_column).cast("array<double>")
    used = F.transform(vector, lambda x: F.floor(x * scale).cast("double")) if scale else vector
    rows = (table.filter(complete(vector) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), used.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"), F.max(F.size("vector")).alias("width")).first()
    q, c = max(1, -(-size["asks"] // QUERIES)), max(1, -(-size["n"] // CANDIDATES))
    part = F.xxhash64("id")
    asked = rows.filter("asks").select("id", "vector", "asks", F.pmod(part, F.lit(q)).alias("q"),
                                       _each(c).alias("c"))
    offered = rows.select("id", "vector", F.lit(False).alias("asks"), _each(q).alias("q"),
                          F.pmod(part, F.lit(c)).alias("c"))
    found = (asked.unionByName(offered).groupBy("q", "c")
             .applyInArrow(_search(k, max(1, size["width"] or 1)), "query_id long, row_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    score = F.col("score").cast("long") if scale else F.col("score")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("row_id").alias(id_column), score.alias("score")))
