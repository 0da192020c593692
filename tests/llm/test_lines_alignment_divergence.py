"""Repeated lines, token alignment and source divergence against brute force, on small invented rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment, divergence, lookup
from tessera.llm.alignment import align_tokens, read_model
from tessera.llm.bitmaps import pack, unpack
from tessera.llm.divergence import source_divergence
from tessera.llm.repeated_lines import drop_repeated_lines
from tessera.llm.tokens import read_definition

SCHEMA = "doc_id long, text string, lang string, source string, n long, row int, block int, last long"
BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, s, 1, 2, 3, 4) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    lines = ["".join(r.choices("abcdefgh ÄÉß", k=r.randint(5, 40))) for _ in range(25)]
    out = [(i, "\n".join(r.choice((str.upper, str, lambda x: f" \t{x}\r"))(r.choice(lines)) for _ in range(r.randint(1, 12))),
            r.choice(("en", "de")), r.choice(("s1", "s2", "S", "é"))) for i in range(60)]
    strange = ["", None, "\n", " ", "  two  blanks \n and\n\n\tmore \n", "a\0b c\n\0", "▁x under ▁", "<|endoftext|> <s> </s>", "日本語 テキスト。　x",
               "don't we'll\xa0\xa0x  😀", "x" * 3000, "\n " * 50_000 + "a b", "\nab", "tail  ", "tail ", "{\r\n\t x}\r", "é é ﬁ"]
    out += [(100 + i, t, None if i % 2 else "en", None if i % 3 else "s1") for i, t in enumerate(strange)]
    return out + [(7, out[7][1], "en", "s1"), (None, out[8][1], "fr", "lone"), (None, out[8][1], "fr", "lone")]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


@pytest.mark.parametrize("frequent", (1, 100_000))
def test_repeated_lines(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(lookup, "FREQUENT", frequent)  # 1: all by the shuffle; many: all by the broadcast
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        expected.append((-1 if i is None else i, "\n".join(left), len(lines), len(lines) - len(left)))
    got = [(-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(frame(spark, rows)).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(r[3] for r in got) > 50


def test_repeated_lines_of_an_empty_table(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0


def whole_text_tokens():
    """Plain encoding of whole texts: ids and bytes of each token."""
    first = Tokenizer.from_str(read_definition(BYTES))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    from tessera.llm.tokens import byte_values
    values = byte_values()

    def encode(text):
        if not text:
            return [], []
        found = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(values[c] for c in first.id_to_token(i))) for i in found.ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode()
        return (a, b) if same else ([], [])
    return encode


def aligned(a, b):
    """Groups and links by walking through both lists token by token."""
    groups, links, i, j = [], [], 0, 0
    while i < len(a):
        left, right, ends = [a[i][0]], [b[j][0]], [len(a[i][1]), len(b[j][1])]
        links.append((a[i][0], b[j][0]))
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                i += 1
                left.append(a[i][0])
                ends[0] += len(a[i][1])
            else:
                j += 1
                right.append(b[j][0])
                ends[1] += len(b[j][1])
            links.append((a[i][0], b[j][0]))
        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        i, j = i + 1, j + 1
    return groups, links


@pytest.mark.parametrize("texts", (5, 4096))
def test_aligned_tokens(spark, rows, monkeypatch, texts):
    monkeypatch.setattr(alignment, "BLOCK_TEXTS", texts)
    encode = whole_text_tokens()
    tokens = [(i, *encode(t)) for i, t, *_ in rows]
    found = [(i, a, b, *aligned(a, b)) for i, a, b in tokens]
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = [(-1 if i is None else i, len(a), len(b), len(groups), len(links), ";".join(groups),
                 sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)) for i, a, b, groups, links in found]
    got = align_tokens(frame(spark, rows), read_definition(BYTES), read_model(PIECES)).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(expected)
    assert sum(not a for _, a, _ in tokens) >= 3


def test_aligned_tokens_of_an_empty_table(spark):
    assert align_tokens(frame(spark, []), read_definition(BYTES), read_model(PIECES)).count() == 0


def test_bitmaps_round_trip():
    r = np.random.default_rng(1)
    member = r.random((50, 300)) < r.random((50, 1)) ** 3
    which, places = np.nonzero(member)
    names, sizes, sets = pack(which, places, 300)
    row, place = unpack(sizes, sets, 300)
    back = np.zeros_like(member)
    back[names[row], place] = True
    assert (back == member).all() and len(names) == member.any(axis=1).sum()


def share(n, total, terms):
    return 1 + 1_000_000_000 * (n + 2) // (total + 2 * terms)


def price(p, q):
    return (p - q) ** 2 // (p + q)


@pytest.mark.parametrize("block", (2, 16))
def test_source_divergence(spark, rows, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "SLICE", 7)
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [key(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    expected = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in texts[lang].items() if n >= 5]
        whole = Counter()
        for (other, _), c in counts.items():
            whole.update(c if other == lang else {})

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: share(c[t], total, len(kept)) for t in kept}

        p, q = shares(own), shares(whole)
        pairs = [(-sum(price(p[t], o) for t, o in shares(c).items()), other) for (of, other), c in counts.items() if of == lang and other != source]
        telling = [(-price(p[t], q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", sorted(telling)[:3])):
            expected += [(lang, source, part, item, -v, i + 1) for i, (v, item) in enumerate(sorted(found))]
    got = source_divergence(frame(spark, rows), min_documents=5, top_terms=3).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert len({r.lang for r in got if r.part == "term"}) >= 2


def test_source_divergence_of_an_empty_table(spark):
    assert source_divergence(frame(spark, [])).count() == 0
