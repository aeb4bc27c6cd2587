"""Packing: plans that fill sequences, and pieces whose ids come back whole."""

from __future__ import annotations

import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from statwright.llm import sequence_packing


def best_fit(lengths, capacity):
    """Sequences that best-fit decreasing needs, piece by piece."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_gapless_and_as_short_as_best_fit(seed):
    pick, capacity = random.Random(seed), 60
    top = [60, 20, 31, 45][seed % 4]
    lengths = [pick.randint(1, top) for _ in range(pick.choice([1, 7, 400]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    filled, ranks = {}, {n: [] for n in counts}
    for length, first, end, sequence, each, offset in sequence_packing.plan_packing(counts, capacity):
        ranks[length] += range(first, end)
        for r in range(end - first):
            filled.setdefault(sequence + r // each, []).append((offset + r % each * length, length))
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(filled) == list(range(len(filled)))
    assert len(filled) <= max(best_fit(lengths, capacity), 1.02 * sum(lengths) / capacity + 1)


def test_plan_stays_short_for_many_documents():
    pick = random.Random(1)
    counts = {n: pick.randrange(10**7) for n in range(1, 2049)}
    plan = sequence_packing.plan_packing(counts)
    assert len(plan) < 50_000
    used = 1 + max(first + (end - begin - 1) // each for _, begin, end, first, each, _ in plan)
    assert used >= sum(n * c for n, c in counts.items()) / 2048


def test_ids_come_back_from_the_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  World\n\n it's\ta İΣ test", "", None, " ", "x" * 9000, "word " * 5000, "a<|endoftext|>b é́ 中文 12",
             "\x1c control \x85 spaces　here", *["short text"] * 40]
    docs = spark.createDataFrame([(i // 2, t, "old", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, length int")
    pieces = sequence_packing.cut_documents(docs, sequence_packing.encode_documents(spark, F.col("text"), path), 100)
    packed = sequence_packing.pack_pieces(pieces, 100).cache()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i // 2, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in enumerate(texts))
    sequences = {r.sequence_id: r.ids for r in sequence_packing.joined_sequences(packed).collect()}
    documents = {}
    for r in packed.collect():
        ids = sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        assert ids == r.ids and r.start == 100 * r.piece
        documents.setdefault((r.doc_id, r.text), {}).setdefault(r.piece, []).append(ids)
    got = []
    for (doc_id, _), parts in documents.items():
        for copy in range(len(parts[0])):
            whole = b"".join(parts[p][copy] for p in sorted(parts))
            got.append((doc_id, struct.unpack(f"<{len(whole) // 4}I", whole)))
    assert sorted(got) == want
    assert sequence_packing.pack_pieces(pieces.limit(0), 100).count() == 0


def test_known_words_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    words, tokenizer, pick = sequence_packing._WordIds(vocabulary), Tokenizer.from_str(vocabulary), random.Random(2)
    parts = ["the", "Th", "ing", "er", "tion", "a", "x", "qu", "ZZ", "ess", ",", ".", "'s", "!?", "é", "7", "<|", "É", "ßen", "µ", " ", "\n", "'", "ly"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(4000)]
    assert words.encode(texts) == [struct.pack(f"<{len(x)}I", *x) for x in (
        t.ids for t in tokenizer.encode_batch(texts, add_special_tokens=False))]
