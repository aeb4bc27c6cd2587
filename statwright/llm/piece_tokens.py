"""Encoding and decoding texts with the pieces of a SentencePiece vocabulary.

A unigram model picks the segmentation with the highest sum of log scores (Viterbi).  Pieces
lie in a double-array trie over UTF-8 bytes; the white-space marker of the vocabulary stands
for a plain space there, so a marker character in a text is an ordinary unknown character.
Characters without a piece become their bytes, so every text comes back exactly.

No piece has a space after another character, so words are independent.  Each task keeps the
words it has seen; new ones are segmented together, one byte position at a time for all.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
CACHED_WORDS = 200_000
KEPT_WORDS = 100_000  # of a full cache: those met first, which are the frequent ones
BATCH_TEXTS = 200  # texts whose words are in memory at a time
BATCH_WORDS = 4_096
LONG_WORD = 64  # characters from which a run without spaces is segmented alone
#: Added to the lowest log score for a character that only its bytes can spell.
UNKNOWN_PENALTY = -10.0


def ranked_log_scores(n: int) -> np.ndarray:
    """Log probabilities of ranks 0 to n - 1 after Zipf and Mandelbrot.

    For vocabularies whose pieces come in order of frequency but without probabilities.
    """
    weight = 1.0 / (np.arange(n) + 2.7)
    return np.log(weight / weight.sum())


@dataclass
class PieceModel:
    """A vocabulary as arrays: the trie, scores by trie node, and each id's bytes."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a trie node, or -1
    score: np.ndarray  # by id
    spelled: list[bytes]  # by id; empty for control pieces
    byte_ids: np.ndarray  # id of each byte's own piece
    longest: int
    known: dict[str, bytes] = field(default_factory=dict)  # words seen so far and their ids

    @classmethod
    def build(cls, pieces: list[str | None], scores: np.ndarray, byte_ids: np.ndarray) -> PieceModel:
        """pieces: by id, with the marker for spaces; None for control and byte pieces."""
        spelled = [b"" if p is None else p.replace(MARKER, " ").encode() for p in pieces]
        if any(re.search(rb"[^ ] ", s) for s in spelled):
            raise ValueError("a piece goes on after a space; words are not independent in this vocabulary")
        nodes: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, text in enumerate(spelled):
            at = 0
            for byte in text:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                    ends.append(-1)
                at = nodes[at][byte]
            if at:
                ends[at] = number
        base, check, place = cls._pack(nodes)
        piece = np.full(len(check), -1, np.int32)
        piece[place] = ends
        for byte, number in enumerate(byte_ids):
            spelled[number] = bytes([byte])
        return cls(base, check, piece, np.asarray(scores, float), spelled, np.asarray(byte_ids, np.int32),
                   max(map(len, spelled)))

    @staticmethod
    def _pack(nodes: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place the children of every node at base + byte, where check names their parent."""
        size = len(nodes) + 320 * (1 + sum(len(n) > 1 for n in nodes))  # room for every branching node
        base, check, used = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, bool)
        place, used[0], free, hint = np.zeros(len(nodes), np.int32), True, 1, 1
        queue = [0]
        for node in queue:
            children = np.fromiter(nodes[node], np.int64)
            if not len(children):
                continue
            if len(children) == 1:  # fits the first gap
                while used[free] or free <= children[0]:
                    free += 1
                start = free - int(children[0])
            else:  # the search goes on where the last one ended
                while (fits := ~used[(hint + np.arange(64))[:, None] + children].any(axis=1)).sum() == 0:
                    hint += 64
                start = hint + int(fits.argmax())
            base[place[node]] = start
            for byte, child in nodes[node].items():
                place[child], used[start + byte], check[start + byte] = start + byte, True, place[node]
                queue.append(child)
        end = int(np.flatnonzero(used).max()) + 257
        return base[:end], check[:end], place

    def segment(self, words: list[bytes]) -> list[bytes]:
        """The best ids of each word, 32-bit; all words advance through their bytes together."""
        count, lengths = len(words), np.array([len(w) for w in words])
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), np.uint8).reshape(count, width + 1)
        begins = (text & 0xC0) != 0x80
        best = np.full((count, width + 1), -np.inf)
        best[:, 0] = 0
        came, used = np.zeros((count, width + 1), np.int32), np.full((count, width + 1), -1, np.int32)
        unknown = self.score.min() + UNKNOWN_PENALTY
        for i in range(width):
            rows = np.flatnonzero((i < lengths) & begins[:, i] & np.isfinite(best[:, i]))
            if not len(rows):
                continue
            char_end = i + np.select([text[rows, i] < 0x80, text[rows, i] < 0xE0, text[rows, i] < 0xF0], [1, 2, 3], 4)
            alone, live, state = np.zeros(len(rows), bool), np.arange(len(rows)), np.zeros(len(rows), np.int32)
            for j in range(i, min(i + self.longest, width)):
                following = self.base[state] + text[rows[live], j]
                fits = (self.check[following] == state) & (j < lengths[rows[live]])
                live, state = live[fits], following[fits]
                if not len(live):
                    break
                ends = self.piece[state] >= 0
                hit, number = live[ends], self.piece[state[ends]]
                alone[hit[char_end[hit] == j + 1]] = True
                self._relax(best, came, used, rows[hit], i, np.full(len(hit), j + 1), self.score[number], number)
            bare = np.flatnonzero(~alone)
            self._relax(best, came, used, rows[bare], i, np.minimum(char_end[bare], lengths[rows[bare]]),
                        np.full(len(bare), unknown), np.full(len(bare), -1))
        # The way back, also for all words at once; ids fill the rows from the right.
        ids, size = np.empty((count, width), np.int32), np.zeros(count, np.int64)
        rows, end, spelled_out = np.arange(count), lengths, np.zeros(count, bool)
        while len(rows):
            size[rows] += 1
            ids[rows, width - size[rows]] = number = used[rows, end]
            spelled_out[rows[number < 0]] = True
            end = came[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        joined = ids[np.arange(width) >= width - size[:, None]].tobytes()
        ends = np.cumsum(size) * 4
        out = [joined[a:b] for a, b in zip((ends - size * 4).tolist(), ends.tolist())]
        for row in np.flatnonzero(spelled_out).tolist():
            out[row] = self._way(words[row], came[row].tolist(), used[row].tolist())
        return out

    def segment_long(self, word: bytes) -> bytes:
        """The same for one word of any length, byte by byte."""
        base, check, piece, score = (memoryview(x) for x in (self.base, self.check, self.piece, self.score))
        unknown, length = float(self.score.min()) + UNKNOWN_PENALTY, len(word)
        best, came, used = [-np.inf] * (length + 1), [0] * (length + 1), [-1] * (length + 1)
        best[0] = 0.0
        for i, byte in enumerate(word):
            here = best[i]
            if byte & 0xC0 == 0x80 or here == -np.inf:
                continue
            char_end, state, alone = i + (1 if byte < 0x80 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4), 0, False
            for j in range(i, length):
                following = base[state] + word[j]
                if check[following] != state:
                    break
                state = following
                number = piece[state]
                if number >= 0:
                    alone = alone or j + 1 == char_end
                    if here + score[number] > best[j + 1]:
                        best[j + 1], came[j + 1], used[j + 1] = here + score[number], i, number
            if not alone and here + unknown > best[char_end]:
                best[char_end], came[char_end], used[char_end] = here + unknown, i, -1
        return self._way(word, came, used)

    def _way(self, word: bytes, came: list[int], used: list[int]) -> bytes:
        """The ids from the end of a word back to its start; characters without a piece as bytes."""
        ids, end = [], len(word)
        while end:
            start, number = came[end], used[end]
            ids += [number] if number >= 0 else self.byte_ids[list(word[start:end])][::-1].tolist()
            end = start
        return np.array(ids[::-1], np.int32).tobytes()

    @staticmethod
    def _relax(best, came, used, rows, start, ends, gain, number):
        total = best[rows, start] + gain
        better = total > best[rows, ends]
        rows, ends = rows[better], ends[better]
        best[rows, ends], came[rows, ends], used[rows, ends] = total[better], start, number[better]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, each read as if a space came first; null and empty give none."""
        if len(self.known) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))
        known = self.known
        # Every word has one space more in front than its entry here; only texts with runs of
        # spaces have entries that begin with a space.
        parts = [[] if not t else _WORDS.findall(" " + t) if "  " in t else t.split(" ") for t in texts]
        new = sorted(set().union(*parts).difference(known), key=len)
        usual = bisect_left(new, LONG_WORD, key=len)
        for at in range(0, usual, BATCH_WORDS):
            group = new[at:min(at + BATCH_WORDS, usual)]
            known.update(zip(group, self.segment([f" {w}".encode() for w in group])))
        long = {w: self.segment_long(f" {w}".encode()) for w in new[usual:]}  # seldom met again
        return [np.frombuffer(b"".join([known[w] if w in known else long[w] for w in p] if long else map(known.__getitem__, p)), np.int32)
                for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the space that encoding put first."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_WORDS = re.compile(" ( *[^ ]*)")


def log_scores(given: np.ndarray) -> np.ndarray:
    """The scores of a vocabulary; where they are whole numbers that only rank the pieces, log scores by rank."""
    if (given != np.round(given)).any():
        return given
    ranks = np.argsort(np.argsort(-given, kind="stable"), kind="stable")
    return ranked_log_scores(len(given))[ranks]


def load_pieces(path: str) -> PieceModel:
    """Read a vocabulary file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    ids = range(file.get_piece_size())
    plain = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
    scores = np.zeros(len(ids))
    scores[plain] = log_scores(np.array([file.get_score(i) for i in plain], float))
    scores[np.setdiff1d(ids, plain)] = scores[plain].min()
    chosen = set(plain)
    return PieceModel.build([file.id_to_piece(i) if i in chosen else None for i in ids], scores, np.array([file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))


def encode_texts(spark: SparkSession, documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` (array of int), ``n_tokens`` and ``round_trip`` to documents with a text.

    round_trip says whether decoding gives the text back, a null one counting as empty.
    Existing columns with these names are replaced; every row stays.
    """
    shared = spark.sparkContext.broadcast(model)  # a vocabulary, about 2 MB

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for at in range(0, max(1, len(batch)), BATCH_TEXTS):
                texts = batch.iloc[at:at + BATCH_TEXTS].tolist()
                ids = model.encode(texts)
                yield pd.DataFrame({
                    "token_ids": ids, "n_tokens": list(map(len, ids)),
                    "round_trip": [model.decode(x) == (t or "") for x, t in zip(ids, texts)]})

    added = ("token_ids", "n_tokens", "round_trip")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    encoded = F.pandas_udf(tokens, "token_ids array<int>, n_tokens long, round_trip boolean")
    return documents.select(*kept, encoded(F.col("text")).alias("_tokens")).select(*kept, "_tokens.*")
