"""Line templates, near-duplicates, quality rules, toxicity and piece encoding on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statwright.llm import line_templates, near_duplicates, piece_tokens, quality_rules, toxicity

DOCUMENT = "doc_id long, text string, source string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


# ---------------------------------------------------------------- quality rules

def test_measures_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a b c", "a a a a", "x\n\nx\n x", "é ü #*$%&|<>", "AB CD " * 40, words(1, 60)]
    texts += [" ".join(draw.choices("abcd", k=draw.randrange(2, 60))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in quality_rules.apply_policy(quality_rules.rule_ledger(rows)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(parts, parts[1:], parts[2:]))
        covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered)), text
    assert got[8].kept and not got[0].kept


def test_ablations_count_single_failures(spark):
    ledger = spark.createDataFrame([(1,), (3,), (2,), (0,), (8,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(ledger, "base").collect()}
    assert got == {"few_words": (2, 1), "repeated_windows": (2, 1)}
    assert quality_rules.apply_policy(ledger, "base").where("kept").count() == 2


# ---------------------------------------------------------------- line templates

def test_recurring_lines_stay_in_the_first_document(spark):
    passage, unique = words(1, 55), [words(10 + i, 30) for i in range(8)]
    rows = [(1, f"{unique[0]}\n{passage}", "a"), (2, f"{passage}\n\n{unique[1]}", "a"), (3, passage, "a"), (3, passage, "a"),
            (4, None, "a"), (5, "", "a"), (None, unique[2], None)]
    rows += [(10 + i, f"Posted by user {name} in the news section on May {i}\n{unique[3 + i % 5]} {i} end{i}", "b")
             for i, name in enumerate(["Anna", "Bob", "Cem", "Dora", "Eve", "Finn"])]
    got = sorted((r.doc_id or 0, r.text) for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, DOCUMENT)).collect())
    texts = dict(got)
    assert len(got) == len(rows)
    assert texts[1] == rows[0][1] and texts[2] == f"\n{unique[1]}" and texts[3] == ""
    assert texts[4] is None and texts[5] == "" and texts[0] == unique[2]
    assert texts[10].startswith("Posted by") and not any(texts[i].startswith("Posted") for i in range(11, 16))


def test_lines_of_numbers_stay(spark):
    rows = [(i, f"{i} {i + 7} {i * 3} 78\n2024", "a") for i in range(45)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(i, t) for i, t, _ in rows]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert near_duplicates.duplicate_classes(none).count() == near_duplicates.drop_duplicates(none).count() == 0
    assert quality_rules.rule_ledger(none).count() == 0


# ---------------------------------------------------------------- near-duplicates

def brute_similarity(a, b):
    """Longest common subsequence of five-word shingles over their union, by the full table."""
    x, y = ([tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))] for t in (a, b))
    row = [0] * (len(y) + 1)
    for s in x:
        last, row = row, [0]
        for j, t in enumerate(y):
            row.append(last[j] + 1 if s == t else max(last[j + 1], row[j]))
    return row[-1] / (len(x) + len(y) - row[-1])


def test_alignment_matches_the_full_table():
    draw = random.Random(5)
    for trial in range(60):
        a = [str(draw.randrange(400)) for _ in range(draw.randrange(5, 120))]
        b = list(a)
        for _ in range(draw.randrange(4)):
            b[draw.randrange(len(b))] = "new"
        if trial % 3 == 0:
            b = b[len(b) // 2:] + b[:len(b) // 2]
        hashed = [np.array([hash(int(w) if w != "new" else -7) for w in t], np.int32) for t in (a, b)]
        want, got = brute_similarity(" ".join(a), " ".join(b)), near_duplicates.ordered_similarity(*hashed)
        assert (got >= 0.8) == (want >= 0.8)
        if want >= 0.8:
            assert got == pytest.approx(want)


def test_classes_of_copies_and_edits(spark):
    texts, draw = [words(i, 150) for i in range(12)], random.Random(1)
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    for i in range(40):  # one word of each near copy differs
        parts = texts[i % 4].split()
        parts[draw.randrange(150)] = f"edit{i}"
        rows.append((100 + i, " ".join(parts), "s"))
    turned = texts[5].split()
    rows += [(200, texts[7].upper() + "\n", "s"), (201, " ".join(turned[75:] + turned[:75]), "s"), (202, None, "s"), (203, "", "s"),
             (204, "two words", "s"), (205, "two words", "s"), (206, " ".join(texts[8].split()[:60]), "s"), (7, texts[7], "s")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    want = {i: i for i, _, _ in rows} | {100 + i: i % 4 for i in range(40)} | {200: 7, 205: 204}
    want[201] = 5 if brute_similarity(texts[5], rows[-7][1]) >= 0.8 else 201
    assert got == want
    kept = [r.doc_id for r in near_duplicates.drop_duplicates(docs).collect()]
    assert sorted(kept) == sorted({i for i, c in want.items() if i == c})


def test_a_family_of_edits_is_one_class(spark):
    # Made-up copies: each is like the original, no two are like each other.
    rows = []
    for family, size in ((0, 60), (1, 25)):
        original, draw = words(70 + family, 304).split(), random.Random(family)
        rows.append((1000 * family + 500, " ".join(original), "s"))
        for i in range(size):
            copy = list(original)
            for k, place in enumerate(draw.sample(range(10, 290, 10), 5)):
                copy[place] = f"edit{i}x{k}"
            rows.append((1000 * family + i, " ".join(copy), "s"))
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert len(got) == len(rows) and {(r.doc_id // 1000, r.class_id) for r in got} == {(0, 0), (1, 1000)}


# ---------------------------------------------------------------- toxicity

def test_toxicity_ignores_the_group_that_is_named(spark):
    # In these made-up labels every toxic text names one group, and clean texts name another.
    rows, labels = [], []
    for i in range(400):
        bad = i % 2
        group = "women" if bad or i % 10 == 0 else "men"
        rows.append((i, f"{words(i, 25)} {group} {'grumblefool' if bad else words(i, 1)} {words(-i, 5)}", "s"))
        labels.append((i, bad))
    labels += [(None, 1), (3, None), (9999, 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    tests = spark.createDataFrame([(1, "about women here", ""), (2, "about men here", ""), (3, "you grumblefool", ""),
                                   (4, None, ""), (5, "", "")], DOCUMENT)

    def scores(model):
        return {r.doc_id: r.s for r in tests.select("doc_id", model.score(F.col("text")).alias("s")).collect()}

    fair, plain = scores(toxicity.fit_toxicity(docs, marks)), scores(toxicity.fit_toxicity(docs, marks, swap_penalty=0.0))
    assert abs(fair[1] - fair[2]) < 0.3 * abs(plain[1] - plain[2])
    assert fair[3] > 0.5 > fair[1] and fair[4] == fair[5]
    assert max(scores(toxicity.fit_toxicity(docs, marks.where("toxic = 1"))).values()) < 0.01


# ---------------------------------------------------------------- piece encoding

def test_pieces_match_another_unigram_and_come_back(spark):
    sentencepiece, tokenizers = pytest.importorskip("sentencepiece"), pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, file = piece_tokens.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [(file.id_to_piece(i), float(model.score[i]) if model.spelled[i] and not file.is_byte(i) else -1e4)
              for i in range(file.get_piece_size())]
    other = tokenizers.models.Unigram(usable, 0, True)
    texts = ["The committee  published its findings on Monday", "internationalisation", "x" * 300, "1,234.5 (approx.)"]
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == [t.id for t in other.tokenize("▁" + text.replace(" ", "▁"))]
    given = np.array([-1.5, -2.25, -0.5])
    assert piece_tokens.log_scores(given) is given and np.argsort(piece_tokens.log_scores(np.array([-2.0, 0, -7]))).tolist() == [2, 0, 1]
    words = ["", "short", "日本語", "naïve🙂x", "é́"]
    assert model.segment([f" {w}".encode() for w in words]) == [model.segment_long(f" {w}".encode()) for w in words]
    odd = [None, "", " ", "  a  ", "\n\t\r", "marker ▁ kept", "日本 \U0001F600 é\x00", "a " * 5000, "long" * 20000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(odd)], "doc_id long, text string, n_tokens string")
    rows = piece_tokens.encode_texts(spark, docs, model).collect()
    assert len(rows) == len(odd) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
