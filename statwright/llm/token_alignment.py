"""Aligning the tokens of two tokenizers over the same text.

Both token sequences end at byte offsets of the text.  Offsets where both have an end cut the
tokens into groups, and every pair of tokens in a group is a link.  The ends of both sides are
merged along diagonals: a binary search on every n-th diagonal finds where the merge has come to
by then, which gives pieces of equal work that need nothing of each other, however long a text
is.  Groups that begin in one piece and end in another are stitched from the pieces' cuts.

How many documents hold a pair linked is counted over the whole corpus.  Pairs of frequent ids
are in nearly every document: their counts go to the documents; the others are joined by shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize
from .byte_level import token_bytes

WORK = 1 << 16  # ends of both sides in a piece of the merge
BATCH_CHARACTERS = 500_000  # text that is aligned at a time
SMALL_GROUP = 64  # links of a group that are written out before they are counted
COMMON_PAIRS = 200_000  # pairs whose counts are broadcast, at most
#: Where byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def merge_path(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of a and of b come before every work-th diagonal of their merge.

    Both arrays ascend strictly; of equal elements that of a comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)  # is a[middle] among the elements before the diagonal?
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of the elements that both have."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at_a, at_b = merge_path(a, b, work)
    for i, i_end, j, j_end in zip(at_a, at_a[1:], at_b, at_b[1:]):
        if i_end < len(a) or i_end > i:
            # A twin of the piece's last element of a may be the first element of b behind the diagonal.
            twin = j_end < len(b) and i_end > i and a[i_end - 1] == b[j_end]
            part = b[j:j_end + twin]
            place = np.searchsorted(part, a[i:i_end])
            hit = np.flatnonzero((place < len(part)) & (np.append(part, -1)[np.minimum(place, len(part))] == a[i:i_end]))
            in_a.append(i + hit)
            in_b.append(j + place[hit])
    return np.concatenate(in_a), np.concatenate(in_b)


class _Side:
    """The ids, byte lengths and printed forms of one tokenizer."""

    def __init__(self, spelled: list[bytes], group_end: str):
        self.spelled = spelled
        self.size = np.array([len(s) for s in spelled], np.int64)
        self.inner = np.array([f"{i}," for i in range(len(spelled))], object)
        self.last = np.array([f"{i}{group_end}" for i in range(len(spelled))], object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.spelled.__getitem__, ids)) == text


class Aligner:
    """A byte-level tokenizer (a) and a SentencePiece vocabulary (b), from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        described = json.loads(byte_level)
        special = {t["id"] for t in described["added_tokens"]}
        ids = {token_bytes(token): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        spelled = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            spelled[i] = token
        self.a = _Side(spelled, "|")

        self.pieces = SentencePieceProcessor(model_proto=pieces)
        spelled = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            spelled.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else b"" if self.pieces.is_control(i)
                           else piece.replace("▁", " ").encode())
        self.b = _Side(spelled, ";")

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """One row of ``_ALIGNED`` for each text."""
        count, wanted = len(texts), [i for i, t in enumerate(texts) if t]
        sides: tuple[list[list[int]], list[list[int]]] = ([[]] * count, [[]] * count)
        for i, b_ids in zip(wanted, self.pieces.encode([texts[i] for i in wanted], num_threads=1)):
            spaced = " " + texts[i]
            a_ids, text = self.byte_level.encode_ordinary(spaced), spaced.encode()
            if self.a.spells(a_ids, text) and self.b.spells(b_ids, text):
                sides[0][i], sides[1][i] = a_ids, b_ids
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in sides)
        a, b = (np.fromiter((x for ids in side for x in ids), np.int64, n.sum()) for side, n in zip(sides, (n_a, n_b)))

        # Both sides of a text have the same length, so texts end in common ends and stay apart.
        cut_a, cut_b = common_ends(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]))
        of_a, of_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        text = np.searchsorted(np.cumsum(n_a), cut_a, side="right")
        pairs, times, found = self._count_links(a, b, cut_a - of_a + 1, cut_b - of_b + 1, of_a, of_b, text, count)

        printed = np.empty(len(a) + len(b), object)
        group_a, group_b = np.repeat(np.arange(len(cut_a)), of_a), np.repeat(np.arange(len(cut_a)), of_b)
        for side, ids, cut, place in ((self.a, a, cut_a, np.arange(len(a)) + (cut_b - of_b + 1)[group_a]),
                                      (self.b, b, cut_b, np.arange(len(b)) + (cut_a + 1)[group_b])):
            words = side.inner[ids]
            words[cut] = side.last[ids[cut]]
            printed[place] = words
        ends, links = np.cumsum(n_a + n_b), np.cumsum(found)
        return pd.DataFrame({
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text, minlength=count),
            "n_links": [int(t.sum()) for t in np.split(times, links[:-1])],
            "groups": ["".join(part.tolist())[:-1] for part in np.split(printed, ends[:-1])],
            "pairs": np.split(pairs, links[:-1]), "times": np.split(times, links[:-1])})

    def _count_links(self, a, b, from_a, from_b, of_a, of_b, text, count):
        """Distinct pairs of each text, how often each is linked, and how many pairs a text has."""
        width, span = len(self.b.size), len(self.a.size) * len(self.b.size)
        links = of_a * of_b
        small = np.flatnonzero(links <= SMALL_GROUP)
        group = np.repeat(small, links[small])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        keys = [text[group] * span + a[from_a[group] + nth // of_b[group]] * width + b[from_b[group] + nth % of_b[group]]]
        weights = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(links > SMALL_GROUP):  # counted by id first: long runs repeat few ids
            ids_a, n_a = np.unique(a[from_a[g]:from_a[g] + of_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[from_b[g]:from_b[g] + of_b[g]], return_counts=True)
            keys.append((text[g] * span + ids_a[:, None] * width + ids_b).ravel())
            weights.append(np.outer(n_a, n_b).ravel())
        keys, weights = np.concatenate(keys), np.concatenate(weights)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(weights[order], first) if len(first) else weights
        keys = keys[first]
        return keys % span, times, np.bincount(keys // span, minlength=count)


@lru_cache(maxsize=1)
def _aligner(files: tuple[str, bytes]) -> Aligner:
    """Kept from task to task by a Python worker."""
    return Aligner(*files)


def align_tokens(spark: SparkSession, text: Column, byte_level: str, pieces: str) -> Column:
    """A struct of n_a, n_b, n_groups, n_links, groups, pairs and times for a text column.

    byte_level and pieces are the paths of the two vocabularies.  Both read a text with a space
    in front.  groups prints the ids as ``a1,a2|b1;a3|b2,b3``.  pairs are the distinct linked
    pairs as id a * (size of vocabulary b) + id b, times how often each is linked.  Texts that are
    null or empty, or that a tokenizer does not give back byte by byte, have no tokens.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))  # a few MB

    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(shared.value)
        for batch in batches:
            texts, size = [], 0
            for text in batch:
                texts.append(text)
                size += len(text or "")
                if size > BATCH_CHARACTERS:
                    yield aligner.align(texts)
                    texts, size = [], 0
            if texts:
                yield aligner.align(texts)

    return F.pandas_udf(aligned, _ALIGNED)(text)


def pair_counts(links: DataFrame, width: int) -> DataFrame:
    """(pair, documents, best) over all rows of links (pairs): rows that hold a pair, and whether its id a has no better one."""
    counts = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = materialize(counts.withColumn("_a", F.floor(F.col("pair") / width)))
    highest = counts.groupBy("_a").agg(F.max("documents").alias("_highest"))
    return counts.join(highest, "_a").select("pair", "documents", (F.col("documents") == F.col("_highest")).alias("best"))


def align_documents(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every document (doc_id, text), with the counts of its links over all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of the printed groups; empty
    without tokens), n_best (links to a partner that their id a has most often) and count_sum
    (documents that hold a link's pair, summed over the links).  Repeated rows count each time.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/alignment-{uuid.uuid4().hex}"
    aligned = documents.select("doc_id", F.monotonically_increasing_id().alias("_row"),
                               align_tokens(spark, F.col("text"), byte_level, pieces).alias("_to"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    (aligned.select("doc_id", "_row", "_to.*").withColumn("groups_sha256", digest).drop("groups")
     .write.option("compression", "zstd").parquet(folder))
    aligned = spark.read.parquet(folder)

    from sentencepiece import SentencePieceProcessor
    counts = materialize(pair_counts(aligned, SentencePieceProcessor(model_file=pieces).get_piece_size()))
    # At most COMMON_PAIRS pairs can reach this share of all rows.
    least = 1 + (counts.agg(F.sum("documents")).first()[0] or 0) // COMMON_PAIRS
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select("_row", "_link.pairs", "_link.times")
    common, rare = counts.where(F.col("documents") >= least), counts.where(F.col("documents") < least)
    scores = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
              F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    same = F.col("pairs") == F.col("pair")
    near = links.join(F.broadcast(common), same).groupBy("_row").agg(*scores)
    far = links.join(F.broadcast(common.select("pair")), same, "left_anti").join(rare, same).groupBy("_row").agg(*scores)
    sums = near.unionByName(far).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
