"""Filling what is left of a source's target."""

import random

from tessera.llm.mixing import mix_sources


def test_nothing_left_out_would_fit(spark):
    r = random.Random(2)
    rows = [(i, "w " * (3000 if i % 100 < 3 else r.randint(5, 40)), f"s{i % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:5] + [(None, "", "s0"), (None, None, None)], "doc_id long, text string, source string")
    for seed in range(3):
        got = mix_sources(docs, share=0.5, seed=seed).collect()
        assert len(got) == 3007
        for source in ("s0", "s1", "s2"):
            own = [x for x in got if x["row"]["source"] == source]
            left = own[0]["target"] - sum(x["size"] * x["copies"] for x in own)
            fewest = min(x["copies"] for x in own)
            assert 0 <= left < min(x["size"] for x in own if x["copies"] == fewest)
