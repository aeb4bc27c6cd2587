"""A trie of the openings that conversations share.

Conversations are sorted by their turns, so those with a common opening are neighbours, and
the number of turns that two neighbours share is an edge between them.  Edges are taken from
the deepest to the shallowest with a union-find: every merge of two components makes or
widens a branching node, and the turns up to the next merge are its single-child ancestors.

Tasks build such forests over blocks of sorted conversations.  Only nodes on the first and the
last path of a block can go on in a neighbouring one.  They are contracted to those two paths,
and the paths of all blocks are merged in the same way until one block holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

BLOCK = 20_000  # paths in a forest
ENDS_PER_ROW = 1_000  # span of ids that are joined to one text before the digest
NO_ENDS = hashlib.sha256(b"").hexdigest()

_LONGS = pa.list_(pa.int64())
_PART = pa.struct([*[(name, pa.int64()) for name in ("depth", "n", "low", "kids", "leaves", "saved")], ("ends", pa.string())])
#: A finished node, with keys for links between blocks; or, in the last three columns, an open path.
_FOREST = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()), ("_key", pa.int64()), ("_parent", pa.int64()),
    ("_turns", _LONGS), ("_words", _LONGS), ("_parts", pa.list_(_PART))])
_FOREST_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
               "ends_sha256 string, _key long, _parent long, _turns array<long>, _words array<long>, "
               "_parts array<struct<depth: long, n: long, low: long, kids: long, leaves: long, saved: long, ends: string>>")
_PARENT_ID, _PARENT_KEY, _WIDTH = 2, 9, 10


@dataclass(slots=True)
class _Part:
    """What is known of one node: its conversations, their smallest id, and sums over its children."""

    n: int = 0
    low: int | None = None
    kids: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    children: list[int] = field(default_factory=list)  # rows that wait for this node's id

    def add(self, other: _Part) -> None:
        self.n, self.kids = self.n + other.n, self.kids + other.kids
        self.leaves, self.saved = self.leaves + other.leaves, self.saved + other.saved
        self.low = min((x for x in (self.low, other.low) if x is not None), default=None)
        self.ends = self.ends or other.ends
        if len(self.children) < len(other.children):
            self.children, other.children = other.children, self.children
        self.children.extend(other.children)


@dataclass(slots=True)
class _Path:
    """The turns of a conversation, their words, and the parts known of the nodes on the way."""

    turns: list[int]
    words: list[int]
    parts: dict[int, _Part]


def _shared_turns(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _prefix_keys(turns: list[int]) -> list[int]:
    """A 64-bit key for every node on a path, from the root on."""
    keys = [0]
    for turn in turns:
        digest = hashlib.blake2b(f"{keys[-1]},{turn}".encode(), digest_size=8).digest()
        keys.append(int.from_bytes(digest, "little", signed=True))
    return keys


class _Forest:
    """The trie over one block of sorted, distinct paths.

    Components are named by one of their paths.  ``top`` is the depth of the node that a component
    has reached and ``here`` its part; deeper nodes are finished.
    """

    def __init__(self, paths: list[_Path], merging: bool, whole: bool):
        """merging: the paths come from other blocks.  whole: there is no other block."""
        self.paths, self.rows, last = paths, [], len(paths) - 1
        self.up = list(range(len(paths)))
        self.top = [len(p.turns) for p in paths]
        self.here = [p.parts.pop(len(p.turns), None) or _Part() for p in paths]
        #: The edge of the block that a component contains; its nodes stay open.
        self.edge = {} if whole else {0: 0, last: last}
        self.open: dict[int, dict[int, _Part]] = {i: {} for i in self.edge}
        self.keys = {i: _prefix_keys(paths[i].turns) for i in (range(len(paths)) if merging else self.edge)}

    def build(self) -> list[list]:
        """The finished nodes, then the open paths."""
        edges = [_shared_turns(a.turns, b.turns) for a, b in zip(self.paths, self.paths[1:])]
        for i in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
            a, b = self._find(i), self._find(i + 1)
            self._rise(a, edges[i])
            self._rise(b, edges[i])
            self._merge(a, b)
        self._rise(self._find(0), -1)
        for i, parts in self.open.items():
            packed = [{"depth": d, "n": p.n, "low": p.low, "kids": p.kids, "leaves": p.leaves, "saved": p.saved, "ends": p.ends}
                      for d, p in parts.items()]
            self.rows.append([None] * _WIDTH + [self.paths[i].turns, self.paths[i].words, packed])
        return self.rows

    def _find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def _rise(self, c: int, depth: int) -> None:
        """Finish the nodes of a component that lie deeper than ``depth``, or lay them aside if open."""
        part, path, edge, keys = self.here[c], self.paths[c], self.edge.get(c), self.keys.get(c)
        for at in range(self.top[c], depth, -1):
            if edge is None:
                saved = part.saved + (part.n - 1) * (path.words[at - 1] if at else 0)
                leaves = part.leaves if part.kids else 1
                for child in part.children:
                    self.rows[child][_PARENT_ID] = part.low
                self.rows.append([part.low, at, None, part.n, part.kids, leaves, saved, part.ends or NO_ENDS,
                                  keys[at] if keys else None, None, None, None, None])
                part = _Part(part.n, part.low, 1, leaves, saved, None, [len(self.rows) - 1])
            else:
                for child in part.children:
                    self.rows[child][_PARENT_KEY] = self.keys[edge][at]
                self.open[edge][at], part = part, _Part()
            known = path.parts.pop(at - 1, None)
            if known:
                part.add(known)
        self.top[c], self.here[c] = depth, part

    def _merge(self, a: int, b: int) -> None:
        """Join two components that have reached the same node; the one with more known parts stays."""
        if len(self.paths[a].parts) < len(self.paths[b].parts):
            a, b = b, a
        self.up[b] = a
        self.here[a].add(self.here[b])
        known = self.paths[a].parts
        for depth, part in self.paths[b].parts.items():
            known.setdefault(depth, _Part()).add(part)
        edges = [self.edge[c] for c in (a, b) if c in self.edge]
        if edges:
            self.edge[a] = min(edges)


def _conversation_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[_Path]:
    """One path for each run of rows with equal turns; the ids of its conversations only pass by."""
    turns, words, part, digest = None, None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["_turns"] != turns:
                if part:
                    part.ends = digest.hexdigest()
                    yield _Path(turns, words, {len(turns): part})
                turns, words, part, digest = row["_turns"], row["_words"], _Part(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["_ids"].encode())
            part.add(_Part(row["_n"], row["_low"]))
    if part:
        part.ends = digest.hexdigest()
        yield _Path(turns, words, {len(turns): part})


def _open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[_Path]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _Path(row["_turns"], row["_words"], {p.pop("depth"): _Part(**p) for p in row["_parts"]})


def _forests(rows: DataFrame, block: int, merging: bool, whole: bool = False) -> DataFrame:
    """Forests over the sorted rows of each partition, all in one block if whole."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[_Path]) -> pa.RecordBatch:
            columns = zip(*_Forest(held, merging, whole).build())
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOREST)], schema=_FOREST)

        held: list[_Path] = []
        for path in (_open_paths if merging else _conversation_paths)(batches):
            held.append(path)
            if len(held) == block and not whole:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return rows.mapInArrow(build, _FOREST_SQL)


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns``: an array of key (64 bits of role and text) and words.

    Turns are ordered by turn (null first), equal ones by role and text.  A null role or text
    counts as empty; repeated rows are turns of their own.  Null ids form one conversation.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])

    def keyed(t: Column) -> Column:
        return F.struct(F.xxhash64(t["role"], t["text"]).alias("key"),
                        F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))

    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
            .select("conv_id", F.transform("_turns", keyed).alias("turns")))


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The nodes of the trie over conversations (conv_id, turns as of ``keyed_turns``).

    A node is a distinct sequence of first turns; its members are the conversations that begin
    with it, and conv_id is the smallest of them.  Returns per node conv_id, depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (words that
    need no second pass if members share their opening) and ends_sha256 (of the ids of the members
    that end here, ascending and joined by commas).

    Conversations without turns belong to the root; rows with a null id are left out.  No
    conversations give no node.  A conversation's turns, 16 bytes each, must fit a task.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    # Copies of one conversation may be any number; a row has those of a small span of ids.
    rows = (conversations.where("conv_id IS NOT NULL")
            .select("conv_id", F.expr(f"conv_id div {ENDS_PER_ROW}").alias("_span"), F.col("turns.key").alias("_turns"),
                    F.col("turns.words").alias("_words"))
            .groupBy("_turns", "_span")
            .agg(F.first("_words").alias("_words"), F.count("*").alias("_n"), F.min("conv_id").alias("_low"),
                 F.array_join(ids.cast("array<string>"), ",").alias("_ids")))
    nodes = materialize(_forests(rows.repartitionByRange("_turns").sortWithinPartitions("_turns", "_span"), block, merging=False))
    levels = [nodes]
    while (count := (paths := levels[-1].where("_turns IS NOT NULL")).count()) > block:
        merged = paths.repartitionByRange(1 + count // (2 * block), "_turns").sortWithinPartitions("_turns")
        levels.append(materialize(_forests(merged, block, merging=True)))
    levels.append(materialize(_forests(paths.coalesce(1).sortWithinPartitions("_turns"), block, merging=True, whole=True)))

    columns = _FOREST.names[:_WIDTH]
    found = levels[0].where("_turns IS NULL").select(columns)
    shared = levels[1].where("_turns IS NULL").select(columns)
    for level in levels[2:]:
        shared = shared.unionByName(level.where("_turns IS NULL").select(columns))
    found = found.unionByName(shared)
    parents = shared.select(F.col("_key").alias("_parent"), F.col("conv_id").alias("_id"))
    linked = (found.where("_parent IS NOT NULL").join(parents, "_parent").withColumn("parent_conv_id", F.col("_id")))
    names = columns[:8]
    return found.where("_parent IS NULL").select(names).unionByName(linked.select(names))
