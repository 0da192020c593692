"""Packing tokenized documents into training sequences by best fit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import WordEncoder, word_encoder
from tessera.llm.workspace import Workspace
from tessera.operators.sizing import broadcast_if_small

#: Documents whose tokens a task holds at once.
ROWS = 512


def _cut(definition: str, end_id: int, capacity: int, with_ids: bool):
    """Cut documents into pieces, and number those of each length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks that also hold ids forget their words when they end, which leaves memory to the next job of the process.
        encoder = WordEncoder(definition) if with_ids else word_encoder(definition)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        last, ids = "", np.array([end_id], "<u4")
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            row, start, length, check, number, parts = [], [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                if text != last:  # copies of a repeated document follow one another
                    last, ids = text, np.append(encoder.ids(text), np.array([end_id], "<u4")).astype("<u4", copy=False)
                for at in range(0, len(ids), capacity):
                    part = ids[at:at + capacity]
                    row.append(i)
                    start.append(at)
                    length.append(len(part))
                    check.append(crc32(part.tobytes()))
                    number.append(seen[len(part)])
                    seen[len(part)] += 1
                    if with_ids:
                        parts.append(part)
            start = np.array(start, np.int64)
            columns = {
                "id": batch["id"].take(pa.array(row, pa.int64())), "piece": pa.array((start // capacity).astype(np.int32)),
                "start": pa.array(start), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(check, pa.int64()),
                "task": pa.array(np.full(len(row), task, np.int32)), "number": pa.array(number, pa.int64())}
            if with_ids:
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                values = np.concatenate(parts) if parts else np.zeros(0, "<u4")
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)
    return run


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given only how many there are of each length.

    Sequences with equal gaps and pieces with equal lengths are alike, so both
    are handled as runs. Lengths come in falling order. In each step all pieces
    of a length sweep to the next gap that holds them, the n-th piece takes the
    n-th sequence of that gap, and the gaps shrink; pieces left over take the
    next gap, and new sequences open when none is left.

    Returns rows of length, first rank, first sequence and offset, sorted. A run
    ends where the next of its length begins. There are as many as the lengths
    call for, however many pieces there are.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    room = np.zeros(capacity + 1, bool)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = length + int(room[length:].argmax())
            if not room[gap]:
                new = -(-left // (capacity // length))
                gap = capacity
                gaps[gap].append((opened, new))
                opened += new
            first, size = gaps[gap].pop()
            used = min(size, left)
            if used < size:
                gaps[gap].append((first + used, size - used))
            placed.append((length, rank, first, capacity - gap))
            gaps[gap - length].append((first, used))
            room[gap], room[gap - length] = bool(gaps[gap]), gap > length
            rank, left = rank + used, left - used
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


def _place(runs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(order, batch["length"].to_numpy() << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, definition: str, *, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``capacity`` as best fit finds.

    Each document is its ids and then ``end_id``; only those longer than a
    sequence are cut. Returns a row for each piece: the id column, ``piece``,
    ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit values), with ``with_ids`` the ``ids`` themselves,
    ``sequence_id`` and ``offset``. A sequence is the ids of its pieces by offset.

    Null and empty texts are one ``end_id`` each. Repeated rows are packed each
    for itself.
    """
    work = Workspace(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    ids = ", ids array<int>" if with_ids else ""
    pieces = work.save(rows.mapInArrow(_cut(definition, end_id, capacity, with_ids), f"{fields}, task int, number long{ids}"))

    # Pieces of a length are ranked by task and then by their number there, so they need not be moved for it.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("length").orderBy("task"))
    before = work.save(counts.select("length", "task", "n", (upto - F.col("n")).alias("before")))
    runs = best_fit({r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    ranked = pieces.join(broadcast_if_small(before.drop("n")), ["length", "task"]).select(
        *(c for c in pieces.columns if c not in ("task", "number")), (F.col("number") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_place(runs), f"{fields}{ids}, sequence_id long, offset long").withColumnRenamed("id", id_column)
