"""Removing lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lookup import look_up
from tessera.llm.workspace import Workspace

_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What two lines share that count as the same: white space at the ends and the case of A to Z don't matter."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def _without(text: Column, dropped: Column) -> Column:
    """The lines of a text but for those at the ``dropped`` positions.

    The text is split once and the positions are compared as sets, so the time
    grows with the lines, not with lines times drops.
    """
    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.struct(F.size(lines).cast("long").alias("n"), F.array_join(
            F.transform(places, lambda i: F.get(lines, i)), "\n").alias("text"))

    return F.transform(F.array(F.split(text, "\n", -1)), kept)[0]


def drop_repeated_lines(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines that ``min_documents`` or more documents hold, but for those of the last document.

    Lines end at a line feed. They are the same if their keys are (see
    :func:`line_key`); keys of fewer than ``min_chars`` characters always stay. The
    document with the largest id keeps all its lines of a key, so no passage
    vanishes from the corpus.

    Returns a row for each row of ``docs``: the id column, the text column with the
    lines that stay, ``n_lines`` (before dropping) and ``n_dropped``.

    Each key is told by 128 bits of hash. Null and empty texts are one empty line.
    Rows that share an id count as one document; so do those with a null id, which
    comes before all others.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    numbered = rows.withColumn("row", F.xxhash64("text"))
    keys = (numbered.select("id", "row", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .select("id", "row", "place", line_key(F.col("line")).alias("key")).filter(F.length("key") >= min_chars))
    lines = work.save(keys.select("id", "row", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    repeated = work.save(lines.groupBy("h1", "h2").agg(
        F.count_distinct(F.struct("id")).alias("documents"), F.count("*").alias("times"), F.max("id").alias("last"))
        .filter(F.col("documents") >= min_documents).drop("documents"))
    dropped = (look_up(lines, repeated, ["h1", "h2"], "times").filter(~F.col("id").eqNullSafe(F.col("last")))
               .groupBy(F.col("id").alias("of"), F.col("row").alias("of_row")).agg(F.collect_set("place").alias("dropped")))
    places = F.coalesce("dropped", F.array().cast("array<int>"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row"))
    left = numbered.join(dropped, same, "left").select("id", F.size(places).cast("long").alias("n_dropped"), _without(F.col("text"), places).alias("left"))
    return left.select(F.col("id").alias(id_column), F.col("left.text").alias(text_column), F.col("left.n").alias("n_lines"), "n_dropped")
