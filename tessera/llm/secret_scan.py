"""Finding secrets in texts, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms: name, pattern, group whose length counts, and its least length.
FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Strings that the character model judges.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
_SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"

#: Words from which ordinary identifiers are made up.
_WORDS = (
    "account address amount application array average balance buffer builder calendar category channel client column "
    "comment commission configuration connection container content context controller counter country customer database "
    "default delivery description destination development directory document duration element employee environment "
    "error event example exception expression external factory feature field filter format function gateway generator "
    "group handler history identifier implementation index information instance integration interface international "
    "invoice language length library listener location management manager maximum member memory message method minimum "
    "module monitor network number object operation option order organisation package parameter password payment "
    "performance permission position previous price priority process product production profile project property "
    "provider quantity query record reference region register relationship report repository request resource response "
    "result schedule schema section security selection sequence server service session setting shipping source standard "
    "statement status storage strategy string structure subscription summary supplier support system table temporary "
    "template timestamp transaction transfer transformation translation university update utility validation value "
    "variable vector version warehouse window workflow entwicklung gesellschaft geschwindigkeit verantwortung "
    "developpement gouvernement naturellement administracion comunicacion desarrollo informacion universidad"
).split()


def sample_strings(spark: SparkSession, n: int = 2000) -> DataFrame:
    """Labelled samples: ``value`` and ``secret``. Secrets are digests written in
    hexadecimal, base 64, or capitals and digits; the others are identifiers of
    several words in the usual ways of writing them."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = F.translate(F.base64(F.unhex(digest)), "=", "")
    secrets = spark.range(n).select(F.explode(F.array(
        F.substring(digest, 1, 40), random, F.substring(F.upper(F.regexp_replace(random, "[+/]", "")), 1, 24))).alias("value"))
    words = F.lit(_WORDS)
    parts = F.transform(F.array(F.lit(1), F.lit(7), F.lit(31)),
                        lambda k: F.element_at(words, (F.pmod(F.xxhash64("id", k), F.lit(len(_WORDS))) + 1).cast("int")))
    snake, joined = F.array_join(parts, "_"), F.array_join(parts, "")
    camel = F.regexp_replace(F.initcap(F.array_join(parts, " ")), " ", "")
    common = spark.range(n).select(F.explode(F.array(
        snake, F.upper(snake), camel, joined, F.upper(joined), F.array_join(parts, "-"), F.array_join(parts, "/"),
        F.concat(snake, F.lit("_"), F.pmod("id", F.lit(100)).cast("string")))).alias("value"))
    return secrets.withColumn("secret", F.lit(True)).unionByName(common.withColumn("secret", F.lit(False)))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of a Markov model of secrets to one of other strings.

    Entry ``i * n + j`` is for character ``j`` after ``i``, in the order of the
    model's ``n`` symbols. Each model adds one to all counts, so unseen pairs
    have a ratio too. Null values and labels are ignored.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at")
    pairs = (samples.filter("length(value) > 1 and secret is not null").select("secret", "value", at)
             .groupBy("secret", F.expr("substring(value, at, 2)").alias("pair")).count())
    n = len(_SYMBOLS)
    counts = {True: [1] * (n * n), False: [1] * (n * n)}
    for row in pairs.collect():  # at most two for each pair of symbols
        if row["pair"][0] in _SYMBOLS and row["pair"][1] in _SYMBOLS:
            counts[row["secret"]][_SYMBOLS.index(row["pair"][0]) * n + _SYMBOLS.index(row["pair"][1])] += row["count"]
    totals = {k: [sum(c[i * n:i * n + n]) for i in range(n)] for k, c in counts.items()}
    return [log(counts[True][k] / totals[True][k // n]) - log(counts[False][k] / totals[False][k // n]) for k in range(n * n)]


_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
_PART = 64


def _using(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), make)[0]


def _parts(rows: Column) -> Column:
    """An array cut into short ones, of which the last may be empty."""
    return _using(rows, lambda r: F.transform(F.sequence(F.lit(0), F.floor(F.size(r) / _PART).cast("int")),
                                              lambda i: F.slice(r, i * _PART + 1, _PART)))


def _gathered(rows: Column, kind: str, following: Callable[[Column, Column], Column],
              result: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a number that starts at 0, and gather what the rows give, as an array of ``kind``.

    ``following`` is the number after a row; ``result`` says whether a row gives
    anything, and what. Spark copies the state of an aggregation at every step, so
    one over the whole array would take quadratic time. Here the numbers at the
    start of short parts are found first, and then the results part by part.
    """
    def add(state: Column, row: Column) -> Column:
        given, item = result(state["at"], row)
        return F.struct(following(state["at"], row).alias("at"),
                        F.when(given, F.concat(state["found"], F.array(item.cast(kind)))).otherwise(state["found"]).alias("found"))

    def of_parts(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda starts, part: F.concat(
            starts, F.array(F.aggregate(part, F.element_at(starts, -1), following))))
        return _using(starts, lambda starts: F.flatten(F.transform(parts, lambda part, i: F.aggregate(
            part, F.struct(F.get(starts, i).alias("at"), F.array().cast(f"array<{kind}>").alias("found")), add, lambda state: state["found"]))))

    return _using(_parts(rows), of_parts)


def _found(text: Column, pattern: str, group: int, least: int, rank: int, name: str) -> Column:
    """Non-overlapping matches with their places, from the texts between them."""
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(group))
    rows = F.arrays_zip(gaps.alias("gap"), F.transform(whole, F.length).alias("length"), value.alias("value"))
    following = lambda at, row: at + row["gap"] + row["length"]

    def result(at: Column, row: Column) -> tuple[Column, Column]:
        return F.length(row["value"]) >= least, F.struct(
            (at + row["gap"]).alias("start"), F.lit(rank).alias("rank"), following(at, row).alias("end"), F.lit(name).alias("kind"),
            row["value"].alias("value"))

    matches = F.filter(rows, lambda row: row["length"].isNotNull())  # there is one more text between matches than matches
    return F.when(F.regexp_like(text, regex), _gathered(matches, _SPAN, following, result)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(strings: Column, known: Column) -> Column:
    """The strings that overlap no known span. Each is compared with short parts of the sorted spans, and with the spans of those it meets."""
    parts = F.transform(F.filter(_parts(F.array_sort(known)), lambda part: F.size(part) > 0), lambda part: F.struct(
        part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda k: k["end"])).alias("end"), part.alias("spans")))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    apart = _using(parts, lambda parts: F.filter(strings, lambda s: ~F.exists(
        parts, lambda part: meets(part, s) & F.exists(part["spans"], lambda k: meets(k, s)))))
    return F.when((F.size(strings) == 0) | (F.size(known) == 0), strings).otherwise(apart)


def _ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_SYMBOLS), c) - 1)
    pairs = F.zip_with(F.slice(places, 1, F.length(value) - 1), F.slice(places, 2, F.length(value) - 1),
                       lambda a, b: F.get(table, a * len(_SYMBOLS) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """Find the secrets of each text.

    Returns ``row`` (all columns of ``docs`` as a struct) and ``found``, an array
    of ``start``, ``rank``, ``end``, ``kind`` and ``value``, sorted by start and then rank. Places are in
    characters, ends exclusive. Spans of the known forms always count. Other
    strings of 20 characters or more count as kind ``random`` if they are likelier
    random than ordinary, by ``threshold`` a character on average, and overlap no
    known form.

    Null and empty texts have no secrets. Repeated rows are scanned each for itself.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    exact = {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}  # same matches, without the short ones
    known = F.concat(*(_found(text, exact.get(name, pattern), group, least, rank, name)
                       for rank, (name, pattern, group, least) in enumerate(FORMS)))
    strings = _found(text, CANDIDATE, 0, 20, len(FORMS), "random")
    rows = docs.select(F.struct("*").alias("row"), known.alias("known"), strings.alias("strings"))
    random = F.filter(_apart(F.col("strings"), F.col("known")), lambda s: _ratio(s["value"], ratios) >= threshold)
    return rows.select("row", F.array_sort(F.concat("known", random)).alias("found"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each span; overlapping spans share one."""
    def result(at: Column, span: Column) -> tuple[Column, Column]:
        return span["start"] >= at, F.concat(F.substring(text, at + 1, span["start"] - at), F.lit(mark))

    parts = _gathered(spans, "string", lambda at, span: F.greatest(at, span["end"]), result)
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))).otherwise(text)


def without_secrets(docs: DataFrame, ratios: list[float], *, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` with their secrets masked, and their length in characters, if there is such a column, brought up to date."""
    found = find_secrets(docs, ratios, text_column=text_column)
    clean = found.select("row", F.size("found").alias("times"), masked(F.col("row")[text_column], F.col("found")).alias("clean"))
    changed = {text_column: F.col("clean")}
    if length_column in docs.columns:
        changed[length_column] = F.when(F.col("times") > 0, F.length("clean").cast(docs.schema[length_column].dataType)).otherwise(
            F.col("row")[length_column])
    return clean.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
