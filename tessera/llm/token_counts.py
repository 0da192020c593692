"""Token counts of the sections of a text, from one encoding of the whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import WordEncoder


def line_starts(text: str) -> np.ndarray:
    """Where each line of a text begins; a line ends with its line break."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
    return np.append(0, breaks[breaks < len(text)])


def tokens_by_section(token_starts: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """How many tokens each section gets. A token that crosses a boundary counts
    whole for the section that holds its first character."""
    owner = np.searchsorted(section_starts, token_starts, "right") - 1
    return np.bincount(owner[owner >= 0], minlength=len(section_starts))


def _count(definition: str, with_starts: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition, placed=True)
        for batch in batches:
            texts = batch["text"].to_pylist()
            given = batch["starts"].to_pylist() if with_starts else [None] * len(texts)
            sections, counts = [], []
            for text, starts in zip(texts, given):
                text = text or ""
                starts = np.unique(np.array(starts, np.int64)) if with_starts else line_starts(text)
                sections.append(starts)
                counts.append(tokens_by_section(encoder.starts(text), starts))
            sizes = [len(s) for s in sections]
            ends = [np.append(s[1:], max(len(t or ""), s[-1])) if len(s) else s for s, t in zip(sections, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(np.repeat(np.arange(len(texts)), sizes))),
                 pa.array(np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(np.int32)),
                 *(pa.array(np.concatenate(x or [[]]).astype(np.int64)) for x in (sections, ends, counts))],
                ["id", "section", "start", "end", "n_tokens"])
    return run


def section_token_counts(docs: DataFrame, definition: str, *, id_column: str = "doc_id",
                         text_column: str = "text", starts_column: str | None = None) -> DataFrame:
    """Token counts of every section of every text.

    Sections are lines, or begin at the characters that ``starts_column`` (an
    array of positions, without nulls) lists. Each text is encoded once as a whole and its tokens go to
    sections by their first character, so the counts of a text add up to its
    token count, apart from tokens before the first given start.

    Returns the id column, ``section`` (from 0), ``start``, ``end`` (exclusive)
    and ``n_tokens``. A null or empty text has one empty line. Repeated rows are
    counted each for itself.
    """
    columns = [F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")]
    if starts_column:
        columns.append(F.coalesce(F.col(starts_column).cast("array<bigint>"), F.array().cast("array<bigint>")).alias("starts"))
    rows = docs.select(*columns)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, section int, start long, end long, n_tokens long"
    return rows.mapInArrow(_count(definition, bool(starts_column)), schema).withColumnRenamed("id", id_column)
