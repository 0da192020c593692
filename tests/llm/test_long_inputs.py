"""Secrets and page blocks where there are very many of them, and overlapping ones, on invented text."""

import hashlib
import random
import re
import time

from tessera.llm.page_text import page_blocks
from tessera.llm.secret_scan import FORMS, find_secrets, sample_strings, train_ratios, without_secrets


def test_secrets_of_long_lists_and_overlaps(spark):
    r = random.Random(4)
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]  # made-up checksums
    pieces = ["token: ", "AKIA" + "Q7Z2" * 4, "password=", "plain words ", "é", *digests[:3], "Xk9" * 8, "/", "-", " ", "ordinary_identifier_name "]
    texts = ["\n".join(f"{d}  file" for d in digests), *("".join(r.choices(pieces, k=12)) for _ in range(60))]
    ratios = [5.0] * 66 ** 2  # every string is taken for random, so that only overlaps decide
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    since = time.time()
    found = {row.row.doc_id: [tuple(s)[:4] for s in row.found] for row in find_secrets(docs, ratios).collect()}
    assert len(found[0]) == len(digests) and time.time() - since < 60
    for i, text in enumerate(texts[1:], 1):
        known = [(m.start(), rank, m.end(), name) for rank, (name, pattern, group, least) in enumerate(FORMS)
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        strings = [(m.start(), 3, m.end(), "random") for m in re.finditer(r"[A-Za-z0-9+/_-]{20,}", text)]
        apart = [s for s in strings if not any(k[0] < s[2] and s[0] < k[2] for k in known)]
        assert found[i] == sorted(known + apart), text
    clean = {r.doc_id: r.text for r in without_secrets(docs.filter("doc_id > 0"), ratios).collect()}
    for i, text in enumerate(texts[1:], 1):
        out, at = "", 0
        for start, _, end, _ in found[i]:
            out += text[at:start] + "[secret]" if start >= at else ""
            at = max(at, end)
        assert clean[i] == out + text[at:]


def test_a_block_ends_a_paragraph_however_deep():
    blocks = page_blocks("<p>one" + "<b>" * 20 + "two<div>three</div>")
    assert [t for t, *_ in blocks] == ["onetwo", "three"] and "in p" in blocks[0][1] and "in p" not in blocks[1][1]


def test_many_unclosed_elements_take_linear_time():
    since = time.time()
    page_blocks("<span>x</i>" * 100_000 + "</span>" * 100_000)
    assert time.time() - since < 20
