"""Short benchmark items, documents that share an id, dense toxic text and clusters of long texts."""

from __future__ import annotations

import random
import time

import numpy as np

import corpus_pipeline
from tessera.llm import decontamination, near_duplicates, toxicity

DOCS = "doc_id long, text string"


def test_short_items_match_word_for_word(spark):
    # Made-up texts.
    docs = [(1, "He said: Seven grey owls sat still, then left."), (2, "seven grey owls sat there still"), (3, "Good day!"), (4, "A good day indeed"), (5, None), (1, "none"), (6, "one two three four five six seven eight nine ten eleven twelve")]
    items = [(10, "seven GREY owls sat still"), (11, "good day"), (12, ""), (13, None), (14, "two three four five six seven eight nine ten eleven twelve"), (10, "seven GREY owls sat still")]
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 5, 2), (3, 11, 2, 0), (6, 14, 11, 1)]


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(f"{rng.choice('bcdfg')}{rng.randrange(999)}" for _ in range(40)) for _ in range(4))  # made up
    docs = spark.createDataFrame([(1, a), (2, a + " end"), (2, b), (2, b), (3, c), (3, d), (None, a), (4, d)], DOCS)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (4, d)], key=str)


def test_long_texts_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [(i, " ".join([*base[:290], *(f"own{i}" for _ in range(10))])) for i in range(40)] + [(50, "another text of six words here")]
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**dict.fromkeys(range(40), 0), 50: 50}


def test_dense_hits_take_time_in_proportion():
    # Hits so far apart that none joins another, each beginning lower than the one before.
    def seconds(n):
        start = time.process_time()
        assert len(toxicity.segments(np.arange(n) * 200, np.ones(n), 0.02)) == n
        assert len(toxicity.segments(np.arange(n), np.ones(n), 0.02)) == 1
        assert sum(b - a for a, b, _ in toxicity.segments(np.arange(n) * 3, 1.0 + np.arange(n) % 7, 1.0)) > 0
        return time.process_time() - start

    seconds(1000)
    assert seconds(200_000) < 5
