"""The main text of web pages, found by a conditional random field over their blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody "
    "td tfoot th thead tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head iframe noscript script style svg template textarea title".split())
#: What can stand in a head. Anything else ends it, since its end tag is optional.
_IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
_NAME = re.compile(r"[a-z]+")
#: Marks the elements of a labelled page: 1 for main text, 0 for the rest.
LABEL = "data-main"


class _Blocks(HTMLParser):
    """Cuts a page into leaf blocks: their text, features and, if marked, labels."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, frozenset[str], int | None]] = []
        self._open: list[tuple[str, frozenset[str], int | None, bool]] = [("", frozenset(), None, False)]
        self._places: dict[str, list[int]] = {}  # where in the list the open elements of each tag are
        self._parts: list[str] = []
        self._linked = 0
        self._links = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            tag, around, label, _ = self._open[-1]
            words = text.count(" ") + 1
            own = {f"words {min(words.bit_length(), 6)}", f"linked {round(4 * min(1, self._linked / len(text)))}",
                   f"stop {text[-1] in '.!?…:'}"}
            if text[0] == "©":
                own.add("copyright")
            self.found.append((text, around | own, label))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close("head")
        if tag in _BLOCKS:
            self._flush()
            self._close("p")
        elif tag in ("br", "img"):
            self._parts.append(" ")
        if tag in _EMPTY:
            return
        _, around, label, unseen = self._open[-1]
        new, own = set(), dict(attrs)
        if tag in _BLOCKS:
            new.add(f"in {tag}")
        if tag in _BLOCKS or own:
            for key in ("class", "id", "role"):
                new.update(f"named {name}" for name in _NAME.findall((own.get(key) or "").lower()))
        if own.get(LABEL):
            label = int(own[LABEL])
        self._links += tag == "a"
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, around if new <= around else around | new, label, unseen or tag in _UNSEEN))

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self._flush()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost element with this tag, if one is open, and all within it."""
        if self._places.get(tag):
            first = self._places[tag][-1]
            while len(self._open) > first:
                inner = self._open.pop()[0]
                self._places[inner].pop()
                self._links -= inner == "a"

    def handle_data(self, data):
        if self._open[-1][0] == "head" and not data.isspace():
            self._close("head")
        if not self._open[-1][3]:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)


def page_blocks(html: str) -> list[tuple[str, frozenset[str], int | None]]:
    """Text, features and label of each block of a page, in order. White space in a
    text is single spaces; character references are decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.found


@dataclass
class BlockModel:
    """Weights of features for main text, and of one block's label after another's."""

    features: dict[str, float]
    steps: np.ndarray  # from, to

    def emissions(self, blocks: list[frozenset[str]]) -> list[float]:
        get = self.features.get
        return [sum(get(f, 0.0) for f in b) + get("", 0.0) for b in blocks]

    def decode(self, blocks: list[frozenset[str]]) -> list[bool]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for e in self.emissions(blocks):
            to_other, to_main = other + oo < main + mo, other + om < main + mm
            back.append((to_other, to_main))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + e
        state, out = main > other, []
        for step in reversed(back):
            out.append(state)
            state = step[state]
        return out[::-1]


def _marginals(e: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances that each block is main text, and expected counts of the steps."""
    n, m = len(e), np.exp(steps)
    scores = np.stack([np.ones(n), np.exp(np.clip(e, -30, 30))], axis=1)
    ahead, behind = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = scores[0] / scores[0].sum()
    for i in range(1, n):
        a = (ahead[i - 1] @ m) * scores[i]
        ahead[i] = a / a.sum()
    for i in range(n - 2, -1, -1):
        b = m @ (scores[i + 1] * behind[i + 1])
        behind[i] = b / b.sum()
    chance = ahead * behind
    chance /= chance.sum(axis=1, keepdims=True)
    pairs = ahead[:-1, :, None] * m * (scores[1:] * behind[1:])[:, None, :]
    return chance[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def train_blocks(pages: list[str], *, rounds: int = 12) -> BlockModel:
    """Fit the field to pages whose elements carry the label attribute.

    Blocks without a label count as not main. Pages without blocks are ignored.
    """
    parsed = [b for b in map(page_blocks, pages) if b]
    names = {name: i for i, name in enumerate(sorted({f for page in parsed for _, fs, _ in page for f in fs} | {""}))}
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares, step_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    data = []
    for page in parsed:
        which = [[names[f] for f in fs] + [names[""]] for _, fs, _ in page]
        sizes = [len(w) for w in which]
        data.append((np.concatenate(which), np.append(0, np.cumsum(sizes)[:-1]), np.repeat(np.arange(len(page)), sizes),
                     np.array([bool(label) for *_, label in page], int)))
    for _ in range(rounds):
        for which, starts, row, y in data:
            chance, counts = _marginals(np.add.reduceat(weights[which], starts), steps)
            g = np.bincount(which, (y - chance)[row], len(names)) - 1e-3 * weights
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:-1], y[1:]), 1)
            h = seen - counts - 1e-3 * steps
            squares += g * g
            step_squares += h * h
            weights += 0.3 * g / np.sqrt(squares)
            steps += 0.3 * h / np.sqrt(step_squares)
    return BlockModel({name: float(weights[i]) for name, i in names.items()}, steps)


def _extract(model: BlockModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch["html"].to_pylist():
                blocks = page_blocks(html or "")
                main = model.decode([features for _, features, _ in blocks])
                texts.append("\n\n".join(text for (text, *_), keep in zip(blocks, main) if keep))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             [*batch.schema.names[:-1], "text"])
    return run


def main_texts(pages: DataFrame, model: BlockModel, *, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """The id and url columns, ``text`` and ``n_chars`` of each page.

    The blocks that the model takes for main text are joined by empty lines.
    Null and empty pages, and pages without main text, have an empty text.
    Repeated rows are read each for itself.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "url")]
    return (rows.mapInArrow(_extract(model), f"id {kinds[0]}, url {kinds[1]}, text string")
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars")))
