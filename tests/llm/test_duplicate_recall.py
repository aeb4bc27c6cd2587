"""Near-duplicate classes against all pairs of a small corpus with large families."""

from __future__ import annotations

import random

import numpy as np

from statwright.llm import near_duplicates


def test_links_of_all_pairs(spark):
    draw = random.Random(9)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    texts = []
    passage = fresh(90)  # opens texts that otherwise differ, some of them with a near copy
    for _ in range(120):
        texts.append(passage + fresh(draw.randrange(40, 70)))
        if draw.random() < 0.3:
            texts.append([*texts[-1][:100], "edited", *texts[-1][101:]])
    for edits, size in ((2, 60), (4, 60), (6, 40)):  # without the original, so that many pairs lie near the threshold
        original = fresh(200)
        for _ in range(size):
            copy = list(original)
            for _ in range(edits):
                copy[draw.randrange(200)] = f"e{draw.randrange(10**9)}"
            texts.append(copy)
    hashed = [np.array([hash(w) % 2**31 for w in t], np.int64) for t in texts]
    similar = [(a, b) for b in range(len(texts)) for a in range(b) if near_duplicates.ordered_similarity(hashed[a], hashed[b]) >= 0.8]
    component = list(range(len(texts)))
    for a, b in similar:
        if component[a] != component[b]:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert all(component[a] == component[c] for a, c in got.items())
    found = sum(got[a] == got[b] for a, b in similar) / len(similar)
    assert found >= 0.99, found


def _pairs_under_one_passage() -> list[str]:
    """Made-up texts that all share most of their words; only texts 2 n and 2 n + 1 share enough to be similar."""
    draw = random.Random(4)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    passage, texts = fresh(170), []
    for _ in range(40):
        common = fresh(12)
        texts += [passage + common + fresh(18), passage + common + fresh(18)]
    return [" ".join(t) for t in texts]


def test_every_pair_of_a_large_bucket(spark):
    docs = spark.createDataFrame(list(enumerate(_pairs_under_one_passage())), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_one_text_of_every_pair_is_kept(spark):
    docs = spark.createDataFrame(list(enumerate(_pairs_under_one_passage())), "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.drop_duplicates(docs).collect()) == list(range(0, 80, 2))
