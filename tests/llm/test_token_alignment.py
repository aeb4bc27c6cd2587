"""Token alignment against pairs that are found one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from statwright.llm import token_alignment


@pytest.mark.parametrize("work", [1, 2, 3, 10, 1000])
def test_common_ends(work):
    pick = np.random.default_rng(work)
    for size in (0, 1, 5, 60):
        a, b = (np.unique(pick.integers(0, 90, n)) for n in (size, size // 2 + 1))
        in_a, in_b = token_alignment.common_ends(a, b, work)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def slow_alignment(texts, a, b):
    """Every document's values from its printed groups, link by link."""
    docs = []
    for text in texts:
        spaced = (" " + text).encode() if text else b""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spell_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        spell_a = [token_bytes(a.id_to_token(i)) for i in ids_a]
        groups, at_a, at_b = [], 0, 0
        if text and b"".join(spell_b) == spaced and b"".join(spell_a) == spaced:
            ends_a, ends_b = np.cumsum([len(s) for s in spell_a]).tolist(), np.cumsum([len(s) for s in spell_b]).tolist()
            for end in sorted(set(ends_a) & set(ends_b)):
                next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
                groups.append((ids_a[at_a:next_a], ids_b[at_b:next_b]))
                at_a, at_b = next_a, next_b
        docs.append(groups)
    links = [Counter((x, y) for ga, gb in groups for x in ga for y in gb) for groups in docs]
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    out = []
    for groups, found in zip(docs, links):
        printed = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), found.total(),
                    sum(n for (x, y), n in found.items() if counts[x, y] == highest[x]),
                    sum(n * counts[p] for p, n in found.items()), hashlib.sha256(printed.encode()).hexdigest() if printed else ""))
    return out


def token_bytes(token):
    """The bytes behind the characters of a byte-level token."""
    shown = {b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173}
    table = {chr(b): b for b in shown}
    table |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - shown))}
    return bytes(table[c] for c in token)


@pytest.mark.parametrize("common", [3, 200_000])
def test_documents(spark, monkeypatch, common):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    pick = random.Random(3)
    words = ["alignment", "tokens", "unbelievable", "naïve", "中文字", "12345", "e-mail", "\n\n", "  ", "🙂", "x" * 70, "<s>", "<0x41>", "<|endoftext|>"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "ab" * 3000, "\ta \r\n b", "don't  we'll", "é́́", texts[0], "=" * 999, " " * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(docs, *paths).collect()}
    assert [got[i] for i in range(len(texts))] == slow_alignment(texts, a, b)
    assert token_alignment.align_documents(docs.limit(0), *paths).count() == 0


def test_last_text_of_a_batch_may_fill_it(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_CHARACTERS", 10)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = spark.createDataFrame([(1, "short"), (2, "longer than a batch")], "doc_id long, text string").coalesce(1)
    got = token_alignment.align_documents(rows, *files).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [1, 2] and all(r.n_groups > 0 for r in got)
