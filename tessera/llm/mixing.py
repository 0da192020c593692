"""Mixing sources to target weights without repeating any of them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import WORD
from tessera.llm.workspace import Workspace

#: Shares of its hash range into which each source is divided.
BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: DataFrame, *, share: float, epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """Give each source its ``target`` out of ``share`` times all sizes.

    ``sizes`` has a row for each ``source`` with its ``source_size``. Sources
    take the weights in turn, by code point with null last. A source whose part
    would exceed ``epochs`` times its size stops there, and the others share the
    rest by weight, until none exceeds its limit.

    That is the water level at which all parts add up. Sources reach their
    limits in the order of limit over weight, so running sums in this order find
    it in one pass.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(epochs))
        .withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), "limit"), "limit"))
        .drop("weight", "limit", "level")
    )


def mix_sources(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", share: float = 1.5, epochs: float = 2.0,
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``row`` (all columns of ``docs`` as a struct), ``size`` (words),
    ``source_size``, ``target`` (of the source, see :func:`fill_targets`) and
    ``copies``. A source whose target is 1.4 times its size is taken once whole,
    and then 0.4 of it once more: its documents in the order of their seeded
    hashes, each if it still fits below the target. So none that is left out
    would fit.

    A null source is a source of its own. Texts without words have size 0 and
    fit into any part. Repeated rows count each for itself;
    reruns choose the same rows.
    """
    work = Workspace(docs.sparkSession, "mixing")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("hash"))
    rows = rows.withColumn("bin", F.shiftrightunsigned("hash", 52).cast("int"))
    items = work.save(rows.select("source", "bin", "hash", "size", F.xxhash64("row").alias("tie")))
    targets = fill_targets(items.groupBy("source").agg(F.sum("size").alias("source_size")), share=share, epochs=epochs, weights=weights)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = work.save(targets.withColumn("whole", whole).withColumn("room", F.col("target") - F.col("whole") * F.col("source_size")))
    kind = rows.schema["source"].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        _fill_rooms(items, {r["source"]: r["room"] for r in targets.collect()}, kind),
        f"of {kind}, start int, end int, room double, chosen array<boolean>")

    same = F.col("source").eqNullSafe(F.col("of"))
    planned = (rows.join(F.broadcast(plan), same & (F.col("bin") >= F.col("start")) & (F.col("bin") < F.col("end"))).drop("of")
               .join(F.broadcast(targets.drop("room").withColumnRenamed("source", "of")), same))
    clear = planned.filter("chosen is null").withColumn("again", F.col("size") <= F.col("room"))
    turn = F.row_number().over(Window.partitionBy("source", "bin").orderBy("hash", "size", F.xxhash64("row")))
    edge = planned.filter("chosen is not null").withColumn("turn", turn - 1).withColumn("again", F.get("chosen", F.col("turn"))).drop("turn")
    # Texts without words fit even where nothing is left to fill, but are not repeated more often than the rest.
    most = F.ceil(F.col("target") / F.nullif("source_size", F.lit(0)))
    return clear.unionByName(edge).select(
        "row", "size", "source_size", "target", F.least(F.col("whole") + F.col("again").cast("int"), most).alias("copies"))


def _fill_rooms(items: DataFrame, rooms: dict, kind: str) -> list[tuple]:
    """Choose documents in the order of their hashes, each if it fits into what is left of its source's room.

    Returns ranges of bins: source, start, end, room, chosen. All documents no
    larger than the room are chosen, or in a single bin those that ``chosen``
    marks in order. Each round goes on to the bin where the room runs out, and
    looks at the documents one by one only there.
    """
    plan, at = [], {source: (0, room) for source, room in rooms.items()}
    same = F.col("source").eqNullSafe(F.col("of"))
    while at:
        state = items.sparkSession.createDataFrame([(s, *x) for s, x in at.items()], f"of {kind}, start int, room double")
        sums = (items.join(F.broadcast(state), same).filter("bin >= start and size <= room")
                .groupBy("source", "bin", "room").agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
        edges = (sums.withColumn("upto", upto).filter("upto > room").groupBy("source")
                 .agg(F.min(F.struct("bin", (F.col("upto") - F.col("size")).alias("before"))).alias("edge")).collect())
        edges = {r["source"]: r["edge"] for r in edges}
        plan += [(s, start, edges[s]["bin"] if s in edges else BINS, room, None) for s, (start, room) in at.items()]
        at = {s: (e["bin"] + 1, at[s][1] - e["before"]) for s, e in edges.items()}
        if not at:
            break
        state = items.sparkSession.createDataFrame([(s, e["bin"]) for s, e in edges.items()], f"of {kind}, edge int")
        chosen = {s: [] for s in at}
        for r in items.join(F.broadcast(state), same & (F.col("bin") == F.col("edge"))).orderBy("hash", "size", "tie").select("source", "size").collect():
            after, room = at[r["source"]]
            fits = r["size"] <= room
            chosen[r["source"]].append(fits)
            at[r["source"]] = after, room - r["size"] * fits
        plan += [(s, after - 1, after, None, chosen[s]) for s, (after, _) in at.items()]
    return plan


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; options as for :func:`mix_sources`."""
    chosen = mix_sources(docs, **options).filter("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
