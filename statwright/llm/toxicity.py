"""A toxicity classifier that does not react to the mention of a group.

A sparse logistic regression over the words of a text and their beginnings.  For every
labelled text that names a group (women, Muslims, ...), a twin with the group exchanged for
another of its kind takes part in the training: a change of score between the twins is
penalised, so the mention of a group alone moves no score.

Labelled rows are sampled up to a fixed bound and fitted with numpy in one task.  The model is a
small dictionary that goes to the tasks, which score whole texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of one kind; a counterfactual text names the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"), ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "bisexual"), ("immigrants", "natives"),
    ("disabled", "healthy"), ("old", "young"),
)
SAMPLE_ROWS = 8_000  # labelled rows that a model is fitted on, at most
MODEL_FEATURES = 4_096  # features that enter the fit: those that differ most between the classes
PREFIXES = (4, 5)
CACHED_WORDS = 300_000

_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, ...]:
    """32-bit hashes of the word and of its first letters."""
    parts = [f"={word}", *(f"^{word[:n]}" for n in PREFIXES if len(word) > n)]
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) - 2**31 for p in parts)


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by feature hash and a bias; ``score`` gives the probability of label 1."""

    bias: float = -20.0
    weights: dict[int, float] = field(default_factory=dict)

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        weights = self.weights
        for batch in texts:
            out = np.empty(len(batch))
            for row, text in enumerate(batch):
                found = set()
                for word in words_of(text):
                    features = known.get(word)
                    if features is None:
                        if len(known) > CACHED_WORDS:
                            known.clear()
                        features = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if features:
                        found.update(features)
                out[row] = self.bias + sum(weights[f] for f in sorted(found))
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null and empty texts get the bias alone."""
        scores = self.scores

        def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from scores(texts)

        return F.pandas_udf(toxicity, "double")(text)


def swap_identity(words: set[str]) -> set[str] | None:
    """The words with every identity term exchanged for the next of its kind; None without any."""
    following = {a: b for row in IDENTITY_TERMS for a, b in zip(row, (*row[1:], row[0]))}
    if not words & following.keys():
        return None
    return {following.get(w, w) for w in words}


def _featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def hashed(words):
        return np.unique(np.fromiter((f for w in words for f in word_features(w)), np.int32))

    for batch in batches:
        words = [words_of(t) for t in batch["text"]]
        twins = [swap_identity(w) for w in words]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": [hashed(w) for w in words],
                            "twin": [None if t is None else hashed(t) for t in twins]})


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 swap_penalty: float = 10.0) -> ToxicityModel:
    """Fit on the documents (doc_id, text) that labels (doc_id, toxic) covers.

    Up to half of sample_rows are taken from each class, in the order of a hash of doc_id.
    Labels that are null or belong to no document are ignored; a document with both labels
    counts as toxic.  Without rows of both classes the model scores every text close to 0.
    """
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    halves = [known.where(F.col("toxic") == c).orderBy(*order).limit(sample_rows // 2) for c in (0, 1)]
    # At most sample_rows narrow rows, so the broadcast is bounded.
    sample = F.broadcast(halves[0].unionByName(halves[1]))
    rows = (documents.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"])
            .mapInPandas(_featurise, "doc_id long, toxic int, features array<int>, twin array<int>"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(batches) or [pd.DataFrame({"doc_id": [], "toxic": []})]).sort_values("doc_id", ignore_index=True)
        if found["toxic"].nunique() == 2:
            model = _fit(found, swap_penalty)
            yield pd.DataFrame({"feature": pd.Series([None, *model.weights], dtype="Int32"), "weight": [model.bias, *model.weights.values()]})

    weights = {r["feature"]: r["weight"] for r in rows.repartition(1).mapInPandas(fit, "feature int, weight double").collect()}
    return ToxicityModel(weights.pop(None), weights) if weights else ToxicityModel()


class _Sparse:
    """A 0/1 matrix as the column numbers of each row."""

    def __init__(self, rows: list[np.ndarray], columns: np.ndarray):
        found = [np.searchsorted(columns, r) for r in rows]
        found = [f[(f < len(columns)) & (columns[np.minimum(f, len(columns) - 1)] == r)] for f, r in zip(found, rows)]
        self.at = np.concatenate([*found, np.zeros(0, np.int64)])
        self.width, self.height = len(columns), len(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(f) for f in found])

    def dot(self, weights):
        return np.bincount(self.row, weights[self.at], minlength=self.height)

    def transposed_dot(self, values):
        return np.bincount(self.at, values[self.row], minlength=self.width)


def _fit(rows: pd.DataFrame, swap_penalty: float, sparsity: float = 2e-4, steps: int = 600) -> ToxicityModel:
    """Accelerated proximal gradient on class-balanced log loss, L1 and the twins' penalty."""
    toxic = rows["toxic"].to_numpy() == 1
    names = np.unique(np.concatenate(list(rows["features"])))
    weight_of = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    held, tilt = np.zeros(len(names)), np.zeros(len(names))
    for features, weight, sign in zip(rows["features"], weight_of, np.where(toxic, 1, -1)):
        at = np.searchsorted(names, features)
        held[at] += weight
        tilt[at] += weight * sign
    contrast = np.abs(tilt) / np.sqrt(held + 1 / len(rows))
    twins = rows[rows["twin"].notna()]
    terms = [f for row in IDENTITY_TERMS for w in row for f in word_features(w)]
    columns = np.unique(np.concatenate([names[np.argsort(-contrast, kind="stable")[:MODEL_FEATURES]],
                                        np.intersect1d(names, np.array(terms, np.int32))]))
    x = _Sparse(list(rows["features"]), columns)
    a, b = (_Sparse(list(twins[c]), columns) for c in ("features", "twin"))
    target, n_twins = toxic.astype(float), max(1, len(twins))

    def gradient(w, bias):
        miss = weight_of * (1 / (1 + np.exp(-np.clip(x.dot(w) + bias, -500, 500))) - target)
        change = (a.dot(w) - b.dot(w)) * (2 * swap_penalty / n_twins)
        return x.transposed_dot(miss) + a.transposed_dot(change) - b.transposed_dot(change), miss.sum()

    # A bound of the curvature gives the step: squared row lengths of what the loss sums up.
    curvature = 0.25 * (weight_of * (np.bincount(x.row, minlength=x.height) + 1)).sum()
    curvature += 2 * swap_penalty * (len(twins) > 0) * 2 * max(1, len(PREFIXES) + 1) * 4
    w, bias, v, v_bias, momentum = np.zeros(len(columns)), 0.0, np.zeros(len(columns)), 0.0, 1.0
    for _ in range(steps):
        g, g_bias = gradient(v, v_bias)
        new = v - g / curvature
        new = np.sign(new) * np.maximum(np.abs(new) - sparsity / curvature, 0)
        new_bias, following = v_bias - g_bias / curvature, (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        v, v_bias = new + (momentum - 1) / following * (new - w), new_bias + (momentum - 1) / following * (new_bias - bias)
        w, bias, momentum = new, new_bias, following
    return ToxicityModel(float(bias), {int(c): float(x) for c, x in zip(columns, w) if x})
