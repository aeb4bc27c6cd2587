"""The trie of shared openings against one that is grown turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from statwright.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def grown_trie(rows):
    """Every node by its turns, computed from the definitions."""
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple((r, t) for _, r, t in sorted(ts)) for c, ts in talks.items() if c is not None}
    nodes = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in members if talks[c] == node)))
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                 sum(len(m) == len(node) + 1 for m in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [4, 9, 1000])
def test_trie_equals_the_grown_one(spark, block):
    # Made-up turns; few different ones, so that many openings are shared.
    pick = random.Random(5)
    rows = [(c, t, pick.choice(["user", None]), pick.choice(["a b", "a  b c", "", None]))
            for c in [*range(60), 5000, 12345] for t in range(pick.randrange(1, 6))]
    rows += [(c, 0, "user", "the same") for c in range(100, 1300, 7)] + [(7, None, "user", "first"), (7, None, "user", "first"), (None, 1, "user", "x")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(5)
    got = prefix_trie.prefix_trie(prefix_trie.keyed_turns(table), block=block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == grown_trie(rows)


def test_no_turns_and_long_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(prefix_trie.keyed_turns(empty)).count() == 0
    silent = spark.createDataFrame([(4, []), (3, [])], "conv_id long, turns array<struct<key: long, words: long>>")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(silent).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    long = spark.createDataFrame([(c, t, "user", "w" if t < 2990 else f"w{c}", "") for c in (1, 2) for t in range(3000)], SCHEMA)
    nodes = prefix_trie.prefix_trie(prefix_trie.keyed_turns(long)).collect()
    assert len(nodes) == 1 + 2990 + 20 and max(r.saved_tokens for r in nodes) == 2990
