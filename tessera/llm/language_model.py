"""Scoring texts with a Katz backoff bigram model learned from the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, row_slices, text_bytes, word_hashes
from tessera.llm.workspace import Workspace

#: Bytes of text that form a block. A block asks once for each of its words and pairs.
BLOCK = 1 << 23
#: Tokens for each part of the words and pairs; a task adds up one part at a time.
PART = 1 << 20
#: The pairs of a first word with at least this share of all tokens are dealt to several parts, each of which
#: gets about the second share of all pairs. The shares change the speed only.
WORD_SHARE = 0.005
PAIR_SHARE = 0.001
#: Added to every word's count; one more word stands for all that were never seen.
ADDED = 0.1
#: Pairs seen more often than this keep their whole count.
DISCOUNTED = 5

_END = np.uint64(0)  # stands for the end of a text, which also precedes its first word
_LOW = (1 << 32) - 1
_MOST_PARTS = 64  # for one first word


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers from 0 on, byte by byte: first the lowest byte of each."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` was given."""
    out = np.zeros((n, 8), np.uint8)
    out[:, :data[0]] = np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd"), np.uint8).reshape(data[0], n).T
    return out.view("<i8").ravel()


def _sorted(steps: bytes, n: int) -> np.ndarray:
    """The ``n`` sorted hashes whose differences were packed."""
    return np.cumsum(unpack(steps, n).view(np.uint64))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts in blocks that list their distinct words, and each text as places in that list."""
    block = (context.partitionId() if (context := TaskContext.get()) else 0) << 32
    for batch in batches:
        raw, ends = text_bytes(batch["text"])
        for lo, hi in row_slices(ends, BLOCK):
            words, at = word_hashes(raw[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
            words, tokens = np.unique(np.insert(words, at[1:], _END), return_inverse=True)
            sizes, learned = np.diff(at) + 1, batch["learned"].slice(lo, hi - lo).to_numpy(zero_copy_only=False)
            times = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "ids": pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch["id"].slice(lo, hi - lo)),
                "sizes": pa.array([sizes]), "learned": pa.array([learned]), "n_words": [len(words)], "n_learned": [int(times.sum())],
                "words": [pack(np.diff(words, prepend=_END))], "times": [pack(times)], "tokens": [pack(tokens)]})
            block += 1


def _cuts(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The parts that occur in sorted ``part``, and where each begins and ends."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return zip(part[first].tolist(), first.tolist(), [*first[1:].tolist(), len(part)])


def _ask_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, times = _sorted(row["words"], row["n_words"]), unpack(row["times"], row["n_words"])
                part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                asked = [(p, row["block"], b - a, pack(np.diff(words[a:b], prepend=_END)), pack(times[a:b])) for p, a, b in _cuts(part)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*asked))], ["part", "block", "n", "words", "times"])
    return run


def _count_words(parts: int):
    """Number the words of a part, and tell each block the numbers and counts of its own."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        part, ends = rows[0]["part"], np.cumsum([r["n"] for r in rows])[:-1]
        words, where = np.unique(np.concatenate([_sorted(r["words"], r["n"]) for r in rows]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([unpack(r["times"], r["n"]) for r in rows])).astype(np.int64)
        own = np.split(where, ends)
        return pa.table({
            "block": table["block"], "part": table["part"], "numbers": [pack(w * parts + part) for w in own],
            "counts": [pack(counts[w]) for w in own], "n": table["n"], "distinct": [int((counts > 0).sum())] + [0] * (len(rows) - 1)})
    return run


class _Pairs:
    """The distinct pairs of a block, in the order in which it asks for them."""

    def __init__(self, row: dict, total: int, parts: int):
        answers = row["answers"]
        self.numbers, self.counts = (np.concatenate([unpack(a[c], a["n"]) for a in answers]) for c in ("numbers", "counts"))
        self.sizes = np.array(row["sizes"])
        self.tokens = unpack(row["tokens"], int(self.sizes.sum()))
        # Sorted by second words, whose numbers and counts then come in runs, which compress well.
        pairs, self.of_token = np.unique(self.tokens << 32 | np.append(0, self.tokens[:-1]), return_inverse=True)
        self.n, first, second = len(pairs), pairs & _LOW, pairs >> 32

        # Each part that may hold pairs of a frequent first word is asked for that word, too, by a pair that never occurs.
        spread = np.where(self.counts >= WORD_SHARE * total, self.counts / max(PAIR_SHARE * total, 1), 1)
        spread = np.clip(spread, 1, min(parts, _MOST_PARTS)).astype(np.int64)
        often = np.flatnonzero(spread > 1)
        more = np.repeat(often, spread[often])
        nth = np.arange(len(more)) - np.repeat(np.cumsum(spread[often]) - spread[often], spread[often])
        by_word = (mix(self.numbers.astype(np.uint64) + np.uint64(1)) >> np.uint64(2)).astype(np.int64)
        first, nth = np.append(first, more), np.append(by_word[second] % spread[first], nth)
        part = (by_word[first] // _MOST_PARTS + nth) % parts
        self.order = np.argsort(part, kind="stable")
        self.part, self.first = part[self.order], first[self.order]
        self.second = np.append(self.numbers[second], np.full(len(more), _LOW))[self.order]
        self.follows = np.append(self.counts[second], np.zeros(len(more), np.int64))[self.order]


def _ask_pairs(total: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = _Pairs(row, total, parts)
                learned = np.repeat(np.array(row["learned"], bool), pairs.sizes)
                times = np.bincount(pairs.of_token[learned], minlength=len(pairs.order))[pairs.order]
                columns = pairs.numbers[pairs.first], pairs.second, pairs.follows, times
                asked = [(p, row["block"], b - a, *(pack(x[a:b]) for x in columns)) for p, a, b in _cuts(pairs.part)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*asked))], ["part", "block", "n", "first", "second", "follows", "times"])
    return run


def _count_pairs(table: pa.Table) -> pa.Table:
    """Tell each block how often its pairs occur, and of each first word how many pairs occur once, twice and so on.

    The last figure of a first word is ten times the smoothed counts of all words
    that follow it.
    """
    rows = table.to_pylist()
    first, second, follows, times = (np.concatenate([unpack(r[c], r["n"]) for r in rows]) for c in ("first", "second", "follows", "times"))
    pairs, at, where = np.unique(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64), return_index=True, return_inverse=True)
    counts = np.bincount(where, times).astype(np.int64)
    words, of_pair = np.unique(first[at], return_inverse=True)
    figures = [np.bincount(of_pair, counts == r) for r in range(1, DISCOUNTED + 1)]
    figures = np.stack([*figures, np.bincount(of_pair, np.where(counts > 0, 10 * follows[at] + round(10 * ADDED), 0))]).astype(np.int64)
    ends = np.cumsum([r["n"] for r in rows])[:-1]
    often = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 2)[:DISCOUNTED + 2].tolist()
    return pa.table({
        "block": table["block"], "part": table["part"], "n": table["n"], "counts": [pack(counts[w]) for w in np.split(where, ends)],
        "figures": [pack(figures[:, np.searchsorted(words, np.unique(f))].ravel()) for f in np.split(first, ends)],
        "often": pa.array([often] + [[0] * len(often)] * (len(rows) - 1), pa.list_(pa.int64()))})


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts from 0 to ``DISCOUNTED``, from how many pairs have each count.

    Where there are too few pairs for a factor between 0 and 1, half a count is taken off.
    """
    k, n = DISCOUNTED, [times.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(k + 1)
    top = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def _score(total: int, distinct: int, parts: int, factors: np.ndarray):
    whole = total + ADDED * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                pairs = _Pairs(row, total, parts)
                n, figures = pairs.counts, np.zeros((DISCOUNTED + 1, len(pairs.counts)), np.int64)
                times = np.zeros(len(pairs.order), np.int64)
                for (_, a, b), answer in zip(_cuts(pairs.part), row["pairs"], strict=True):
                    times[pairs.order[a:b]] = unpack(answer["counts"], b - a)
                    _, at = np.unique(pairs.numbers[pairs.first[a:b]], return_index=True)
                    figures[:, pairs.first[a:b][at]] += unpack(answer["figures"], len(figures) * len(at)).reshape(len(figures), -1)

                # A word is followed as often as it occurs.
                taken = np.arange(1, DISCOUNTED + 1) * (1 - factors[1:])
                kept = np.where(n > 0, n - taken @ figures[:-1], 1)
                # If all pairs after a word keep their whole count, half a count is taken off them together, or nothing else could follow.
                share = np.where(n > 0, np.minimum(kept, n - 0.5) / np.maximum(n, 1), 0)
                left = np.maximum(1 - figures[-1] / 10 / whole, ADDED / whole)  # words never seen have not followed
                backoff, base = np.log10((1 - share) / left), np.log10((n + ADDED) / whole)
                times, first, second = times[:pairs.n], np.zeros(pairs.n, np.int64), np.zeros(pairs.n, np.int64)
                first[pairs.of_token], second[pairs.of_token] = np.append(0, pairs.tokens[:-1]), pairs.tokens
                own = times * factors[np.where(times > DISCOUNTED, 0, times)] * share[first] / kept[first]
                model = np.where(times > 0, np.log10(np.where(times > 0, own, 1)), base[second] + backoff[first])
                starts = np.cumsum(pairs.sizes) - pairs.sizes
                known, plain, score = (np.add.reduceat(x, starts) for x in (
                    (n > 0).astype(np.int64)[pairs.tokens], base[pairs.tokens], model[pairs.of_token]))
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"].slice(i, 1).flatten(), *map(pa.array, (pairs.sizes, known, np.full(len(known), total), plain, score))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, training: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of the rows that ``training`` selects.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (log10 probability under the
    model).

    A word's probability comes from its pair with the word before, discounted by
    Good-Turing, or else from its own count times the backoff weight of the word
    before. All words and pairs count, however rare, and the probabilities after
    any word add up to one. Texts are handled in blocks. Each block sends its
    distinct words, and then its distinct pairs, to the parts of the model that
    count them, and gets the counts of the whole corpus back.

    Null and empty texts consist of their end. Repeated rows count and score each
    for itself. With no training rows all words are alike.
    """
    work = Workspace(docs.sparkSession, "language-model")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("learned"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = work.save(rows.mapInArrow(_read_blocks, f"block long, ids array<{kind}>, sizes array<long>, learned array<boolean>, "
                                                     "n_words long, n_learned long, words binary, times binary, tokens binary"))
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    size = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in ((tokens, "all"), (F.col("n_learned"), "learned")))).first()
    total, parts = size["learned"], size["all"] // PART + 1

    words = work.save(blocks.select("block", "n_words", "words", "times").mapInArrow(
        _ask_words(parts), "part long, block long, n long, words binary, times binary").groupBy("part").applyInArrow(
        _count_words(parts), "block long, part long, numbers binary, counts binary, n long, distinct long"))
    distinct = words.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    answers = words.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "numbers", "counts"))).alias("answers"))
    known = blocks.select("block", "ids", "sizes", "learned", "tokens").join(answers, "block")

    pairs = work.save(known.drop("ids").mapInArrow(
        _ask_pairs(total, parts), "part long, block long, n long, first binary, second binary, follows binary, times binary")
        .groupBy("part").applyInArrow(_count_pairs, "block long, part long, n long, counts binary, figures binary, often array<long>"))
    often = pairs.agg(*(F.sum(F.col("often")[r]) for r in range(DISCOUNTED + 2))).first()
    factors = discounts({r: n or 0 for r, n in enumerate(often)})
    found = pairs.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "counts", "figures"))).alias("pairs"))
    return known.drop("learned").join(found, "block").mapInArrow(
        _score(total, distinct, parts, factors),
        f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
