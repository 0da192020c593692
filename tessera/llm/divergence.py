"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.lookup import look_up
from tessera.llm.workspace import Workspace

#: Terms of a language in one slice, on average.
SLICE = 50_000
#: Sources of a language whose pairs one task compares.
BLOCK = 16
#: Distinct terms that a task holds before it passes the counts on.
_TALLIED = 1 << 20

#: Letters A to Z become small, all else below 128 becomes white space; other characters are kept.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each group's terms and the texts that hold them; an empty term stands for the group itself."""
    times, texts = defaultdict(Counter), defaultdict(Counter)

    def gathered() -> pa.RecordBatch:
        sizes = [len(terms) for terms in times.values()]
        group = pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64())
        lang, source = (pa.array([g[i] for g in times], pa.string()).take(group) for i in (0, 1))
        terms = pa.array([t for counts in times.values() for t in counts], pa.binary()).cast(pa.string())
        n = pa.array([n for counts in times.values() for n in counts.values()], pa.int64())
        held = pa.array([texts[g][t] for g, counts in times.items() for t in counts], pa.int64())
        return pa.RecordBatch.from_arrays([lang, source, terms, n, held], ["lang", "source", "term", "n", "texts"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(_TERM_BYTES).split()
            times[lang, source].update(terms)
            times[lang, source][b""] = 0
            texts[lang, source].update(set(terms))
        if sum(map(len, times.values())) > _TALLIED:
            yield gathered()
            times.clear()
            texts.clear()
    yield gathered()


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths; decimals keep large counts exact."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div cast({total} + 2 * kept_terms as decimal(20, 0))")


def _price(p: str, q: str) -> Column:
    """What the difference between two shares counts, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def merge_price(terms: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray],
                absent: int, other_absent: int, size: int) -> int:
    """The summed price of all ``size`` terms of a slice between two sources.

    Each source gives its sorted term ids and their shares; terms that it lacks
    have the share ``absent``. The shorter list looks its ids up in the longer one
    by binary search, so a small source costs little beside a large one.
    """
    if len(terms[0]) > len(others[0]):
        terms, others, absent, other_absent = others, terms, other_absent, absent
    (ids, p), (other_ids, q) = terms, others
    at = np.searchsorted(other_ids, ids)
    shared = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    shared[inside] = other_ids[at[inside]] == ids[inside]
    other_only = np.ones(len(other_ids), bool)
    other_only[at[shared]] = False

    def price(a, b):
        return (a - b) * (a - b) // (a + b)

    total = price(p[shared], q[at[shared]]).sum() + price(p[~shared], other_absent).sum() + price(absent, q[other_only]).sum()
    return int(total) + (size - len(ids) - int(other_only.sum())) * int(price(absent, other_absent))


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Merge the lists of every two sources of a tile: all pairs of one block, or all between two."""
    x, y = key[2].as_py(), key[3].as_py()
    rows = table.sort_by("source").to_pylist()
    lists = [(np.array(r["ids"], np.int64), np.array(r["shares"], np.int64)) for r in rows]
    found = []
    for i, a in enumerate(rows):
        for j in range(i + 1, len(rows)):
            b = rows[j]
            if x == y or a["block"] != b["block"]:
                value = merge_price(lists[i], lists[j], a["absent"], b["absent"], a["size"])
                found += [(a["lang"], a["source"], b["source"], value), (a["lang"], b["source"], a["source"], value)]
    columns = zip(*found) if found else [[]] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.string(),) * 3 + (pa.int64(),))], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, *, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by their words, and show what sets each apart.

    Terms are runs of letters and of characters beyond ASCII; A to Z count as
    lower case. A language keeps the terms that ``min_documents`` of its documents
    hold. A share is in billionths, with two occurrences added to each term, and
    the difference of two shares p and q costs ``(p - q)**2 / (p + q)``. Shares and
    costs are rounded down, so all results are exact whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: the summed cost between the source and each other one, ``item``.
    * part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by their cost.

    Ranks follow falling values, then items by code point.

    Null text, language and source are empty. Sources without terms take part; in
    a language that keeps no terms all pairs cost 0. Repeated rows each count.
    """
    work = Workspace(docs.sparkSession, "divergence")
    columns = {"lang": lang_column, "source": source_column, "text": text_column}
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    counts = work.save(rows.mapInArrow(_tally, "lang string, source string, term string, n long, texts long"))
    kept = work.save(counts.filter("term <> ''").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"), F.count("*").alias("times"))
        .filter(F.col("texts") >= min_documents).drop("texts"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    slices = (langs.agg(F.max("kept_terms")).first()[0] or 0) // SLICE + 1

    # Ids are places within a slice, which is small whatever the number of terms.
    in_slice = Window.partitionBy("lang", "slice").orderBy("term")
    terms = work.save(kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")).withColumn("id", F.row_number().over(in_slice)))
    used = work.save(look_up(counts.select("lang", "source", "term", "n"), terms, ["lang", "term"], "times")
                     .groupBy("lang", "source", "term", "slice", "id", "lang_n").agg(F.sum("n").alias("n")))
    groups = (counts.filter("term = ''").select("lang", "source").distinct().join(langs, "lang", "left")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .na.fill(0, ["kept_terms", "lang_total", "total"])
              .withColumn("block", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / BLOCK).cast("int"))
              .withColumn("blocks", F.max("block").over(Window.partitionBy("lang"))))
    groups = work.save(groups)

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    lists = shares.groupBy("lang", "source", "slice").agg(F.array_sort(F.collect_list(F.struct("id", "p"))).alias("list"))
    sizes = terms.groupBy("lang", "slice").agg(F.count("*").alias("size"))
    parts = (groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
             .join(lists, ["lang", "source", "slice"], "left").join(sizes, ["lang", "slice"], "left")
             .withColumn("absent", F.when(F.col("kept_terms") > 0, _share("0", "total")).otherwise(1)))
    tiles = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks")))).select(
        "lang", "slice", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "source", "block", "absent",
        F.coalesce("size", F.lit(0)).alias("size"), *(F.coalesce(f"list.{c}", F.array().cast("array<long>")).alias(name)
                                                      for c, name in (("id", "ids"), ("p", "shares"))))
    pairs = (tiles.groupBy("lang", "slice", "x", "y").applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    telling = (shares.withColumn("q", _share("lang_n", "lang_total")).filter("p > q")
               .select("lang", "source", F.col("term").alias("item"), _price("p", "q").alias("value"), F.lit("term").alias("part")))

    def ranked(some: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return some.withColumn("rank", F.row_number().over(order)).select("lang", "source", "part", "item", "value", "rank")

    return ranked(pairs).unionByName(ranked(telling).filter(F.col("rank") <= top_terms))
