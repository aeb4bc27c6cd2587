"""Packing documents into training sequences of a fixed length.

Only the number of pieces of each length decides how full the sequences get, so the packing is
planned on these counts, one number for each length up to the capacity:

1. Pieces above a third of the capacity fit at most twice into a sequence.  From the longest
   on, each takes the longest partner that still fits.
2. Smaller pieces, again from the longest on, go where the gap is tightest.

The plan says which ranks among the pieces of one length go to which sequences.  It is as short
for a billion documents as for a thousand.  Every piece then finds its place by its rank.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .byte_level import token_bytes

CAPACITY = 2048
SEPARATOR = 0  # follows the ids of every document
ID_BYTES = 4
CACHED_WORDS = 300_000
KEPT_WORDS = 100_000  # of a full cache: those met first, which are the frequent ones
BATCH_TEXTS = 500
RANKED_TOGETHER = 50_000  # pieces of one length that a window orders at a time, about

END = "</w>"  # of a token that ends a word
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
PLAN = "length int, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of every length go, as rows of ``PLAN``.

    counts: pieces by length, 1 to capacity.  The piece of rank r from first_rank on goes into
    sequence first_sequence + (r - first_rank) // per_sequence, after first_offset and its
    neighbours there.
    """
    left, taken, plan = dict(sorted(counts.items())), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # ranges of sequences by free room
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, number: int, first: int, each: int, offset: int) -> None:
        plan.append((length, taken[length], taken[length] + number, first, each, offset))
        taken[length] += number
        left[length] -= number

    def free(gap: int, first: int, end: int) -> None:
        if gap and end > first:
            if gap not in gaps:
                insort(open_gaps, gap)
            gaps.setdefault(gap, []).append((first, end))

    large = [length for length in left if 3 * length > capacity and left[length]]
    while large:
        longest = large[-1]
        fitting = bisect_left(large, capacity - longest + 1)
        partner = large[fitting - 1] if fitting else None
        number = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if not number:  # the last one of its length fits a twin, but there is none
            partner, number = large[fitting - 2] if fitting > 1 else None, 1
        put(longest, number, sequences, 1, 0)
        if partner is not None:
            put(partner, number, sequences, 1, longest)
        free(capacity - longest - (partner or 0), sequences, sequences + number)
        sequences += number
        large = [length for length in large if left[length]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                new = -(-left[length] // (capacity // length))
                free(capacity, sequences, sequences + new)
                sequences += new
                continue
            gap = open_gaps[at]
            first, end = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(gap // length, left[length])
            full = min(end - first, left[length] // each)
            put(length, full * each, first, each, capacity - gap)
            free(gap - each * length, first, first + full)
            free(gap, first + full, end)
    return plan


class _WordIds:
    """A tokenizer that never joins text across white space, with the ids of words seen before.

    Most new words are plain letters, perhaps with marks behind.  The same merges run on these many
    times faster in a plain table of merges, where a zero byte stands for the end of a word.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        ids = self.tokenizer.get_vocab(False)
        ends = {token_bytes(token[:-len(END)]) + b"\0": number for token, number in ids.items() if token.endswith(END)}
        inner = {token_bytes(token): number for token, number in ids.items() if not token.endswith(END)}
        inner[b"\0"] = len(ids)  # always merged away
        self.letters = tiktoken.Encoding("letters", pat_str=r"[^\x00]+\x00", special_tokens={}, mergeable_ranks=inner | ends)
        self.last = np.zeros(len(ids) + 1, bool)
        self.last[list(ends.values())] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.marks = dict(islice(self.known.items(), KEPT_WORDS)), {"": b""}
        self._learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def _learn(self, new: set[str]) -> None:
        plain = [m for m in map(_PLAIN.fullmatch, new) if m]
        self.marks |= self._tokenized({m[2] for m in plain}.difference(self.marks))
        self.known |= self._tokenized(new.difference(m[0] for m in plain))
        ids = np.array(self.letters.encode_ordinary("".join(f"{m[1].lower()}\0" for m in plain)), "<u4")
        joined, at = ids.tobytes(), 0
        for m, end in zip(plain, ((np.flatnonzero(self.last[ids]) + 1) * ID_BYTES).tolist()):
            self.known[m[0]] = joined[at:end] + self.marks[m[2]]
            at = end

    def _tokenized(self, words: set[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(list(words), add_special_tokens=False)
        return {word: np.array(x.ids, "<u4").tobytes() for word, x in zip(words, found)}


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> _WordIds:
    """Kept from task to task by a Python worker."""
    return _WordIds(vocabulary)


def encode_documents(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The ids of a text column as binary, unsigned 32-bit little-endian, with the separator at the end.

    vocabulary: path of a tokenizer file whose words end at white space.  Null counts as empty.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a few MB

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, end = _word_ids(shared.value), SEPARATOR.to_bytes(ID_BYTES, "little")
        for batch in batches:
            out: list[bytes] = []
            for at in range(0, len(batch), BATCH_TEXTS):
                out += [x + end for x in words.encode(batch.iloc[at:at + BATCH_TEXTS].tolist())]
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(ids, "binary")(F.coalesce(text, F.lit("")))


def cut_documents(documents: DataFrame, ids: Column, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: all columns, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents above the capacity are cut, and only their last piece is shorter.  Existing
    columns with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("piece", "start", "length", "ids")]
    whole, size = F.col("_ids"), capacity * ID_BYTES
    pieces = F.sequence(F.lit(0), F.floor((F.octet_length(whole) - 1) / size).cast("int"))
    cut = documents.select(*kept, ids.alias("_ids")).select(*kept, "_ids", F.explode(pieces).alias("piece"))
    part = F.substring(whole, F.col("piece") * size + 1, F.lit(size))
    return cut.select(*kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      (F.octet_length(part) / ID_BYTES).cast("long").alias("length"), part.alias("ids"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to capacity.

    The pieces of a sequence lie one behind the other from offset 0.  Repeated rows are pieces
    of their own, and pieces of equal length take their places in the order of their columns' hash.
    Every column moves through a shuffle, so large ones are better joined later.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]))
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} ids")
    plan = spark.createDataFrame(plan_packing(counts, capacity), PLAN)
    groups = spark.createDataFrame([(n, 1 + c // RANKED_TOGETHER) for n, c in counts.items()], "length int, _groups int")

    # A rank is the place within a group of bounded size plus the sizes of the groups before it.
    order = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    grouped = (pieces.withColumn("_order", order).join(F.broadcast(groups), "length")
               .withColumn("_group", F.pmod("_order", "_groups")))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = sizes.select("length", "_group", (F.sum("_size").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_group").orderBy("_order")) - 1
    ranked = grouped.withColumn("_place", place).join(before, ["length", "_group"]).withColumn("_rank", F.col("_place") + F.col("_before"))

    # The plan has at most some ten rows for each of at most 2 x capacity ranges of sequences.
    plan = F.broadcast(plan.withColumnRenamed("length", "_length"))
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(plan, fits).select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence (sequence_id, ids) from packed pieces that still have theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a capacity's worth of ids at most
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))
