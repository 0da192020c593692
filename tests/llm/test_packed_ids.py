"""Packed sequences against the tokenizer itself, alone and at the end of the corpus pipeline."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.jobs import TOKENIZER
from tessera.llm.packing import pack_documents
from tessera.llm.tokens import read_definition
from tessera.llm.workspace import Workspace


def _check(pieces, texts, capacity):
    """Whether sequences are gapless and pieces join up to the tokens of ``texts``, which are pairs of id and text."""
    tokenizer = Tokenizer.from_str(read_definition(TOKENIZER))
    sequences, cut = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.start == p.piece * capacity
        assert p.ids_crc32 == crc32(np.array(p.ids, "<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
        cut[p.doc_id, p.piece].append(p.ids)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= capacity
    expected = defaultdict(list)
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), capacity):
            expected[i, at // capacity].append(ids[at:at + capacity])
    assert {k: sorted(v) for k, v in cut.items()} == {k: sorted(v) for k, v in expected.items()}


def test_pieces_hold_the_ids_of_their_documents(spark):
    texts = ["", None, "one", "one", "Über 3 words, and more!", "a b c " * 40, "word " * 64, "x" * 300, "tail\n\n"]
    rows = [(i // 2, t) for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    _check(pack_documents(docs, read_definition(TOKENIZER), capacity=64, with_ids=True).collect(), rows, 64)
    empty = pack_documents(docs.limit(0), read_definition(TOKENIZER), with_ids=True)
    assert empty.count() == 0 and "ids" in empty.columns


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """What each stage of the pipeline returns for the smallest tables."""
    root, work, found = os.path.join(data_root, "sf0.001"), Workspace(spark, "pipeline-test"), {}
    docs = found["documents"] = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = work.save(stage(spark, docs, root))
    return found


def test_pipeline_returns_the_tokens_of_the_mixed_texts(stages):
    mixed = [(r.doc_id, r.text) for r in stages["mixing"].select("doc_id", "text").collect()]
    assert mixed
    _check(stages["packing"].collect(), mixed, 4096)


def test_stages_keep_the_columns_and_pass_on_what_is_left(stages):
    names = list(stages)
    for before, after in zip(names, names[1:-1]):
        assert stages[after].columns == stages["documents"].columns
        left = stages[after].select("doc_id").distinct()
        assert left.exceptAll(stages[before].select("doc_id").distinct()).count() == 0
    assert stages["near-duplicates"].count() == stages["secrets"].count()
