"""Encoding whole texts with a tokenizer whose tokens never span white space."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

#: Latin letters that lower-case one by one and need no normalising, and then punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:*#%&$|]*)")
#: The characters by which byte-level vocabularies write bytes: printable ones as they are, the others from 256 on.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTES = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}
_CODES = frozenset(_BYTES.values())
_PROBES = ("the", "Straße,", "ÉTÉ...", "x|", "Niño", "straightforwardly!!")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    return {c: b for b, c in _BYTES.items()}


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    Jobs read it once and send the text along, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met.

    The tokenizer must drop white space and treat words apart from one another;
    then the ids of a text are those of its words in order, at a small part of
    the cost. If it lower-cases letters and keeps punctuation apart, new words of
    that form go to its merges directly. The memory of words starts anew when it
    reaches ``room`` bytes. Only with ``placed`` does it know where tokens start.
    """

    def __init__(self, definition: str, placed: bool = False, room: int = 1 << 26):
        self._tokenizer, self._placed = Tokenizer.from_str(definition), placed
        self._merges = self._tokenizer.model
        self._room, self._used = room, 0
        self._ids: dict[str, bytes] = {"": b""}
        self._starts: dict[str, bytes] = {"": b""}  # of words in _ids, if placed
        self._marks: dict[str, tuple[list[int], list[int]]] = {}
        self._direct = all(self._plain(w) == self._whole(w) for w in _PROBES)

    def _whole(self, word: str) -> tuple[bytes, bytes]:
        found = self._tokenizer.encode(word, add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes(), np.array([a for a, _ in found.offsets if self._placed], "<u4").tobytes()

    def _plain(self, word: str) -> tuple[bytes, bytes] | None:
        """The same for a word of the plain form; None for others."""
        parts = _PLAIN.fullmatch(word)
        if not parts:
            return None
        letters, marks = parts.groups()
        if letters.isascii():
            found = self._merges.tokenize(letters.lower())
            ids, starts = [t.id for t in found], [t.offsets[0] for t in found] if self._placed else []
        else:
            found = self._merges.tokenize("".join(map(_BYTES.__getitem__, letters.lower().encode())))
            ids, starts, at = [t.id for t in found], [], 0
            place = [i for i, c in enumerate(letters) for _ in c.encode()] if self._placed else []
            for token in found if self._placed else ():
                starts.append(place[at])
                at += sum(c in _CODES for c in token.value.removesuffix("</w>"))
        if marks:
            if marks not in self._marks:
                self._marks[marks] = tuple(np.frombuffer(x, "<u4").tolist() for x in self._whole(marks))
            more, places = self._marks[marks]
            ids, starts = ids + more, starts + [len(letters) + a for a in places]
        return pack(f"<{len(ids)}I", *ids), pack(f"<{len(starts)}I", *starts)

    def _learn(self, words: list[str]) -> None:
        if self._used > self._room:
            self._ids, self._starts, self._marks, self._used = {"": b""}, {"": b""}, {}, 0
        for word in set(words).difference(self._ids):
            ids, starts = self._direct and self._plain(word) or self._whole(word)
            self._ids[word] = ids
            if self._placed:
                self._starts[word] = starts
            self._used += 250 + len(word) + len(ids) + len(starts)

    def _words(self, text: str) -> tuple[list[str], np.ndarray]:
        """A text's words and their ids."""
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        try:
            ids = b"".join(map(self._ids.__getitem__, words))
        except KeyError:  # there are new words
            self._learn(words)
            ids = b"".join(map(self._ids.__getitem__, words))
        return words, np.frombuffer(ids, "<u4")

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        return self._words(text)[1]

    def starts(self, text: str) -> np.ndarray:
        """The position in the text of each token's first character."""
        words, _ = self._words(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        found = list(map(self._starts.__getitem__, words))
        times = np.fromiter(map(len, found), np.int64, len(words)) // 4
        return np.repeat(np.cumsum(sizes) - sizes, times) + np.frombuffer(b"".join(found), "<u4")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """An encoder that lives as long as its Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)
