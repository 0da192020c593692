"""A text-quality classifier that attends to the telling passages of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SLICE, row_slices, text_bytes, word_hashes

PASSAGE = 64  # words
_CLASSES = 129  # each ASCII byte, and all others
FEATURES = _CLASSES + 4


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of the passages of each text, in blocks: a matrix, and the offsets of the texts' rows.

    Features are the shares of byte values, how often a word repeats the one
    before or appears again in the passage, the length of words, and whether
    there are any. A text without words has one passage of white space.
    """
    raw, ends = text_bytes(texts)
    for lo, hi in row_slices(ends, SLICE):
        piece, at = raw[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        words, word_at = word_hashes(piece, at)
        counts = np.diff(word_at)
        passages = np.maximum(1, -(-counts // PASSAGE))
        first = np.append(0, np.cumsum(passages))
        text_of = np.repeat(np.arange(hi - lo), counts)
        own = first[text_of] + (np.arange(len(words)) - word_at[text_of]) // PASSAGE

        space = (piece == 32) | (piece >= 9) & (piece <= 13)
        start = ~space
        start[1:] &= space[:-1] | np.isin(np.arange(1, len(piece)), at)
        nth = np.cumsum(start)  # bytes up to the first word of a text go to its first passage
        text_of_byte = np.repeat(np.arange(hi - lo), np.diff(at))
        place = np.clip(nth - 1 - word_at[text_of_byte], 0, None) // PASSAGE + first[text_of_byte]
        n = int(first[-1])
        value = np.minimum(piece, 128).astype(np.int64)
        share = np.bincount(place * _CLASSES + value, minlength=n * _CLASSES).reshape(n, _CLASSES).astype(np.float32)
        size = np.maximum(share.sum(axis=1), 1)

        in_passage = np.maximum(np.bincount(own, minlength=n), 1)
        again = np.append(False, (words[1:] == words[:-1]) & (own[1:] == own[:-1]))[:len(words)]
        order = np.lexsort((words, own))
        seen = np.append(False, (words[order][1:] == words[order][:-1]) & (own[order][1:] == own[order][:-1]))[:len(words)]
        more = np.stack([np.bincount(own[again], minlength=n) / in_passage,
                         np.bincount(own[order][seen], minlength=n) / in_passage,
                         np.minimum(size / in_passage, 40) / 20, np.bincount(own, minlength=n) > 0], axis=1)
        yield np.hstack([np.sqrt(share / size[:, None]), more.astype(np.float32)]), first


@dataclass
class PassageModel:
    """Weights of the encoder, the two gates of the attention, and the classifier."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, first[:-1]), np.diff(first))
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        p = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"], -30, 30)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, first)
        error = (f["p"] - y) / len(y)
        sizes = np.diff(first)
        dz = np.repeat(error[:, None] * w["classify"], sizes, axis=0)
        da = (dz * f["h"]).sum(axis=1)
        ds = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first[:-1]), sizes))
        dt = ds[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["view"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "view": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ ds, "classify": f["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, *, width: int = 24, epochs: int = 30, seed: int = 0) -> PassageModel:
    """Learn from documents, given as matrices of passages, and their labels 0 or 1."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "view": (width, width), "gate": (width, width),
              "attend": (width,), "classify": (width,), "bias": (1,)}
    model = PassageModel({k: rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()})
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(epochs if len(bags) else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), 64):
            chosen = order[at:at + 64]
            first = np.append(0, np.cumsum([len(bags[i]) for i in chosen]))
            step += 1
            for k, g in model.gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen]).items():
                g = g + 1e-5 * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model.weights[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [x[a:b].astype("<f4").tobytes() for x, first in encode_passages(batch["text"]) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(bags, pa.binary())], ["id", "label", "bag"])


def train_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", documents: int = 4000) -> PassageModel:
    """Fit the classifier to at most ``documents`` labelled documents, chosen by the hash of
    their id, and all passages of each.

    Labels other than 0 and 1, and labels without a document, are ignored.
    Without any labels every score is 0.5 or near it.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .filter("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(documents))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "label", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_bags, f"id {kind}, label int, bag binary").collect()
    found.sort(key=lambda r: (str(r["id"]), r["label"], bytes(r["bag"])))
    return fit([np.frombuffer(r["bag"], "<f4").reshape(-1, FEATURES) for r in found],
               np.array([r["label"] for r in found], float))


def _scores(model: PassageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.forward(x, first)["p"] for x, first in encode_passages(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(scores or [[]]).astype(float))],
                [*batch.schema.names[:-1], "score"])
    return run


def score_quality(docs: DataFrame, model: PassageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``text_hash`` (xxhash64 of the text) and ``score`` (0 to 1, higher: better) of each row.

    All of a text counts. Null and empty texts score as one empty passage; equal
    texts score alike.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_scores(model), f"id {kind}, text_hash long, score double")
            .withColumnRenamed("id", id_column))


def keep_good(docs: DataFrame, model: PassageModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.forward(x, first)["p"] for x, first in encode_passages(batch[text_column])]
            yield batch.filter(pa.array(np.concatenate(scores or [[]]) >= threshold, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
