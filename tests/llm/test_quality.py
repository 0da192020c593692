"""Learning from all of a labelled document."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tessera.llm import quality


def test_training_sees_every_passage(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda bags, labels: seen.extend(map(len, bags)))
    docs = spark.createDataFrame([(1, "word " * 20_000), (2, "word"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "doc_id long, quality int")
    quality.train_quality(docs, labels)
    assert seen == [int(np.ceil(20_000 / quality.PASSAGE)), 1, 1]


def test_many_texts_take_little_memory():
    texts = pa.array(["some words of an invented text " * 100] * 2700)
    for _ in quality.encode_passages(texts.slice(0, 1)):
        pass
    tracemalloc.start()
    try:
        for _ in quality.encode_passages(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
