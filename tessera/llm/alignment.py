"""Aligning the tokens of two tokenizers, with corpus-wide counts of the pairs that meet."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tessera.llm.bitmaps import pack, unpack
from tessera.llm.lookup import look_up
from tessera.llm.tokens import byte_values
from tessera.llm.words import row_slices
from tessera.llm.workspace import Workspace

#: Texts, and runs of text that start with a blank, in one block of the index.
BLOCK_TEXTS, BLOCK_RUNS = 4096, 1 << 19
#: Characters encoded in one go.
_BATCH = 1 << 13
#: The parts into which byte-level tokenizers cut a text before they merge bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BREAK = re.compile(r"(?<=\S)(?=[ \n])")
_OTHERWISE = -1  # stands for a run that ends in white space, which only the end of a text may do


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class RunAligner:
    """Encodes runs of text with both tokenizers and remembers how their tokens meet.

    A run starts with a blank or line feed that follows another character, where
    both tokenizers always cut. So a text's tokens are those of its runs, and each
    run is encoded once however often it occurs. ``whole`` is set if the second
    vocabulary has pieces across such places; each text is then one run.
    """

    def __init__(self, definition: str, model: bytes):
        self._slow = Tokenizer.from_str(definition)
        self._slow.encode_special_tokens = True
        parts = json.loads(definition)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self._second = SentencePieceProcessor(model_proto=model)
        values = byte_values()
        added = {t["id"] for t in parts["added_tokens"]}  # special tokens, whose names are ordinary text here
        vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if i not in added}
        if [vocabulary[a + b] for a, b in merges] != sorted(set(vocabulary.values()))[len(vocabulary) - len(merges):]:
            raise ValueError("the ids of the first tokenizer must follow its merges")
        self._first_bytes = {i: bytes(values[c] for c in token) for token, i in vocabulary.items()}
        self._first = Encoding("first", pat_str=_PARTS, mergeable_ranks={b: i for i, b in self._first_bytes.items()}, special_tokens={})
        pieces = [self._second.id_to_piece(i) for i in range(self._second.vocab_size())]
        self._second_bytes = [bytes([int(p[3:-1], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode()
                              for i, p in enumerate(pieces)]
        self.whole = any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self.forget()

    def forget(self) -> None:
        """Start the memory anew."""
        self._known: dict[str | tuple[str], int] = {}
        self.groups: list[str | None] = []  # None: the second tokenizer changes the text
        self._sizes, self._links, self.used = [], [], 0

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends in bytes by both tokenizers; None if the second changes the text."""
        # The fast encoder fails on very long white space.
        first = self._first.encode_ordinary(text) if len(text) < 4 * _BATCH else self._slow.encode(text, add_special_tokens=False).ids
        # The second puts a blank before every text but an empty one. It stands for our own, or is a token by itself before a line feed.
        if text == " ":  # the last blank of a text
            second = [self._second.piece_to_id("▁")]
        else:
            second = self._second.encode(text[1:]) if text[0] == " " else self._second.encode(text)[1:]
        parts = [self._second_bytes[i] for i in second]
        if b"".join(parts) != text.encode():
            return None
        ends = np.cumsum([len(self._first_bytes[i]) for i in first]), np.cumsum([len(p) for p in parts])
        return np.array(first), ends[0], np.array(second), ends[1]

    def _learn(self, runs: list[str], keys: list) -> None:
        """Encode runs in one go and cut the result at their ends."""
        found = self._tokens("".join(runs))
        if found is None and len(runs) > 1:
            for run, key in zip(runs, keys):
                self._learn([run], [key])
            return
        at = len(self.groups)
        self._known.update(zip(keys, range(at, at + len(runs))))
        self.used += sum(map(len, runs)) * 8 + 300 * len(runs)
        if found is None:
            self.groups.append(None)
            self._sizes.append(np.zeros((1, 4), np.int64))
            self._links.append(np.zeros(0, np.int64))
            return
        a, a_ends, b, b_ends = found
        ends = np.cumsum([len(r.encode()) for r in runs])
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        lowest = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
        times = np.searchsorted(b_ends, a_ends, "left") - lowest + 1
        first = np.cumsum(times) - times
        partner = np.arange(times.sum()) - np.repeat(first - lowest, times)
        self._links.append(np.repeat(a, times) << 32 | b[partner])
        upto = np.stack([np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, both)], axis=1)
        links = np.append(first, times.sum())[upto[:, :1]]
        self._sizes.append(np.diff(np.hstack([upto, links]), axis=0, prepend=0))
        a_at, b_at = (np.searchsorted(x, both, "right").tolist() for x in (a_ends, b_ends))
        a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups = [a[i] + "|" + b[j] if k - i == m - j == 1 else ",".join(a[i:k]) + "|" + ",".join(b[j:m])
                  for i, k, j, m in zip([0, *a_at], a_at, [0, *b_at], b_at)]
        places = upto[:, 2].tolist()
        self.groups += [";".join(groups[i:k]) for i, k in zip([0, *places], places)]

    def _learn_all(self, keys: list) -> None:
        """Encode runs in batches; those that end in white space, given in a tuple, one by one."""
        ordinary = [k for k in keys if isinstance(k, str)]
        for k in keys:
            if isinstance(k, tuple):
                self._learn([k[0]], [k])
        at, size = 0, 0
        for i, k in enumerate(ordinary):
            size += len(k)
            if size >= _BATCH or i + 1 == len(ordinary):
                self._learn(ordinary[at:i + 1], ordinary[at:i + 1])
                at, size = i + 1, 0

    def runs(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's runs; their entries are in ``groups`` and :meth:`tables`."""
        # Texts are first cut before every blank and line feed, which is right unless white space precedes one.
        keys = [[" " + t] if self.whole or "\0" in t else (" " + t).replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
                for t in texts]
        new = set().union(*keys).difference(self._known)
        spaced = {k for k in new if k[-1].isspace() or "\0" in k}
        self._known.update(dict.fromkeys(spaced, _OTHERWISE))
        self._learn_all(list(new - spaced))
        found = [list(map(self._known.get, k)) for k in keys]
        for i, text in enumerate(texts):
            if _OTHERWISE in found[i]:
                runs = [" " + text] if self.whole else _BREAK.split(" " + text)
                if runs[-1][-1].isspace() or "\0" in runs[-1]:
                    runs[-1] = runs[-1],
                rest = [(k,) if self._known.get(k) == _OTHERWISE else k for k in runs]
                self._learn_all([k for k in dict.fromkeys(rest) if k not in self._known])
                found[i] = list(map(self._known.get, rest))
        return found

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run its tokens by either tokenizer, groups and links; and all links, run after run."""
        self._sizes, self._links = [np.concatenate(self._sizes)], [np.concatenate(self._links)]
        return self._sizes[0], self._links[0]


_TEXT = "n_first long, n_second long, n_groups long, n_links long, groups string"
_BITMAP = "first long, second long, plane int, n long, texts binary"


def _index(runs: list[np.ndarray], sizes: np.ndarray, links: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """The inverted index of a block: for each plane the pairs, numbers of texts and bitmaps of texts.

    Plane -1 holds the texts in which a pair is linked at all. Plane k holds those
    in which its further links, written as a binary number, have bit k set.
    """
    run = np.concatenate(runs)
    text = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    key, times = np.unique(text * len(sizes) + run, return_counts=True)
    text, run = np.divmod(key, len(sizes))
    n = sizes[run, 3]
    ends = np.cumsum(n)
    place = np.arange(n.sum()) + np.repeat((np.cumsum(sizes[:, 3]) - sizes[:, 3])[run] - ends + n, n)
    pairs, pair = np.unique(links[place], return_inverse=True)
    key = pair * len(runs) + np.repeat(text, n)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    more = np.add.reduceat(np.repeat(times, n)[order], first) - 1 if len(first) else np.zeros(0, np.int64)
    pair, text = np.divmod(key[first], len(runs))
    for plane in range(-1, int(more.max(initial=0)).bit_length()):
        chosen = more >> plane & 1 == 1 if plane >= 0 else np.ones(len(first), bool)
        which, counts, sets = pack(pair[chosen], text[chosen], len(runs))
        yield plane, pairs[which], counts, sets


def _encode(definition: str, model: bytes, kind: pa.DataType, room: int = 3 << 25):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = RunAligner(definition, model)
        part, blocks = TaskContext.get().partitionId() << 32, 0
        names = ["block", "place", "id", *(c.split()[0] for c in (_TEXT + ", " + _BITMAP).split(", "))]

        def record(rows: int, **columns: pa.Array) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), kind, *[pa.int64()] * 4, pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([columns[c].cast(k) if c in columns else pa.nulls(rows, k) for c, k in zip(names, kinds)], names)

        def block(ids: list[pa.Array], runs: list[np.ndarray], groups: list[str]) -> Iterator[pa.RecordBatch]:
            number = pa.array([part + blocks])
            sizes, links = aligner.tables() if aligner.groups else (np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            sums = np.array([sizes[r].sum(axis=0) for r in runs]).reshape(-1, 4)
            yield record(len(runs), block=number.take(pa.array(np.zeros(len(runs), int))), place=pa.array(np.arange(len(runs))),
                         id=pa.concat_arrays(ids), groups=pa.array(groups, pa.string()),
                         **{c: pa.array(sums[:, i]) for i, c in enumerate(("n_first", "n_second", "n_groups", "n_links"))})
            for plane, pairs, n, texts in _index(runs, sizes, links):
                same = pa.array(np.zeros(len(n), int))
                yield record(len(n), block=number.take(same), first=pa.array(pairs >> 32), second=pa.array(pairs & 0xFFFFFFFF),
                             plane=pa.array([plane]).take(same), n=pa.array(n), texts=texts)

        ids, runs, groups, held = [], [], [], 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy() + 256  # at most 4096 texts at once
            for lo, hi in row_slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), 1 << 20):
                texts = batch["text"].slice(lo, hi - lo).to_pylist()
                for text, found in zip(texts, aligner.runs([t or "" for t in texts])):
                    parts = [aligner.groups[r] for r in found] if text else [None]
                    whole = None not in parts
                    runs.append(np.array(found if whole else [], np.int64))
                    groups.append(";".join(parts) if whole else "")
                    held += len(found)
                ids.append(batch["id"].slice(lo, hi - lo))
                if len(runs) >= BLOCK_TEXTS or held > BLOCK_RUNS or aligner.used > room:
                    yield from block(ids, runs, groups)
                    blocks += 1
                    ids, runs, groups, held = [], [], [], 0
                    if aligner.used > room:
                        aligner.forget()
        if runs:
            yield from block(ids, runs, groups)
    return run


def _collect(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Give the scores of all pairs of a block back to its texts."""
    texts = texts.sort_by("place")
    sums, best = np.zeros((2, texts.num_rows), np.int64)
    row, place = unpack(pairs["n"].to_numpy(), pairs["texts"], texts.num_rows)
    weight = np.left_shift(1, np.maximum(pairs["plane"].to_numpy(), 0).astype(np.int64))
    np.add.at(sums, place, (weight * pairs["count"].to_numpy())[row])
    np.add.at(best, place, (weight * pairs["best"].to_numpy())[row])
    return texts.drop_columns(["block", "place"]).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(sums))


def align_tokens(docs: DataFrame, definition: str, model: bytes, *, id_column: str = "doc_id", text_column: str = "text",
                 groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens that two tokenizers make of each text, and score the links by the whole corpus.

    ``definition`` is a byte-level tokenizer in JSON whose ids follow its merges, ``model`` a SentencePiece
    model; both encode the text after a blank. Two tokens are linked if they share
    bytes. The count of a pair of ids is the number of texts in which it is linked.

    Returns the id column, ``n_first`` and ``n_second`` (tokens), ``n_groups``
    (stretches between places where both tokenizers cut), ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids of either tokenizer by group), ``n_best`` (links
    whose count is the highest of their first id) and ``count_sum`` (the counts of
    all links). ``groups`` may be given as a function, which is applied before the
    column is stored; it then has that function's result, which must be text.

    Texts are encoded once. Each block of them is stored as an inverted index that
    has compressed bitmaps of texts for each pair. Counts add up over the blocks,
    and the bitmaps take them back to the texts.

    Null and empty texts, and those that the second tokenizer changes, have no
    tokens. Repeated rows count each for itself.
    """
    work = Workspace(docs.sparkSession, "alignment")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    id_type = rows.limit(0).toArrow().schema.field("id").type
    encoded = rows.mapInArrow(_encode(definition, model, id_type), f"block long, place int, id {kind}, {_TEXT}, {_BITMAP}")
    encoded = work.save(encoded.withColumn("groups", groups(F.col("groups"))))
    bitmaps = encoded.filter("plane is not null").select("block", "first", "second", "plane", "n", "texts")
    counts = bitmaps.groupBy("first", "second").agg(
        F.sum(F.when(F.col("plane") < 0, F.col("n"))).alias("count"), F.count("*").alias("times"))
    highest = F.max("count").over(Window.partitionBy("first"))
    counts = work.save(counts.withColumn("best", F.col("count") == highest))
    scored = look_up(bitmaps, counts, ["first", "second"], "times").select(F.col("block").alias("of"), "plane", "n", "texts", "count", "best")
    texts = encoded.filter("place is not null").select("block", "place", "id", *(c.split()[0] for c in _TEXT.split(", ")))
    return (texts.groupBy("block").cogroup(scored.groupBy("of"))
            .applyInArrow(_collect, f"id {kind}, {_TEXT}, n_best long, count_sum long").withColumnRenamed("id", id_column))
