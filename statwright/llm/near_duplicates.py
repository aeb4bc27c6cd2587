"""Near-duplicate documents by order-sensitive MinHash.

A text becomes its five-word shingles, each labelled with its occurrence number.  A sketch
takes the smallest of them under one hash function and keeps these in text order, so that two
texts share a sketch when they share shingles in the same order.  Texts that share a sketch
are in one bucket and are candidates.  A banded alignment of the shingles gives the share that
both texts have in common order.

In a bucket all texts meet the one that most others may be like, which links a family of copies
through its original.  Small buckets are compared in full.  Texts of larger ones that are not
linked by then get finer sketches: several at once must be equal, so buckets fall apart into
ever more similar texts.  That joins most families with few comparisons, however large a group is.

What large buckets may still hide are similar texts of different classes.  They are found surely:
texts that are similar enough must share one of their rarest shingles, and few that do so without
being similar pass the comparison of their fingerprints.

Equal texts are one text from the start, and word arrays move only for candidates.
"""

from __future__ import annotations

import random
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .bloom import bloom_filter, probe

SHINGLE_WORDS = 5
SKETCHES = 12
SIMILARITY = 0.8
SMALL_BUCKET = 8  # texts in a bucket whose pairs are all compared
FINE_SKETCHES = 24  # of texts in larger buckets; finer keys combine 2, 4, 8, ... of them
FINGERPRINT_BITS = 1024

def materialize(rows: DataFrame) -> DataFrame:
    """Rows written to the shared folder and read again.

    Unlike a checkpoint, a table carries no constraints of the plans before it; over several rounds
    these grow until planning takes longer than the work.
    """
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/near-duplicates-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; each bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def labelled_shingles(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles in text order, and where each text begins.

    A text of fewer than five words has one shingle of all its words.  The n-th occurrence
    of a shingle in a text has a hash of its own.  Texts must have words.
    """
    lengths = np.array([len(w) for w in words])
    width = np.minimum(lengths, SHINGLE_WORDS)
    flat = np.concatenate(words).astype(np.int64).astype(np.uint64)
    flat = np.concatenate([flat, np.zeros(SHINGLE_WORDS, np.uint64)])
    counts = lengths - width + 1
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    text = np.repeat(np.arange(len(words)), counts)
    at = np.arange(counts.sum()) - starts[text] + (np.cumsum(lengths) - lengths)[text]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = np.where(k < width[text], _mix(hashes * _ODD + flat[at + k] + np.uint64(1)), hashes)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    run = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = (np.arange(len(order)) - run).astype(np.uint64)
    return _mix(hashes + occurrence * _ODD), starts


def order_sketches(words: list[np.ndarray], sketches: int = SKETCHES) -> np.ndarray:
    """One row per text and one 64-bit sketch per hash function, from its two smallest shingles."""
    shingles, starts = labelled_shingles(words)
    text = np.repeat(np.arange(len(starts)), np.diff([*starts, len(shingles)]))
    out = np.empty((len(starts), sketches), np.uint64)
    top = np.uint64(2**64 - 1)
    for s in range(sketches):
        values = _mix(shingles ^ _mix(np.full(1, s + 1, np.uint64) * _ODD))
        least = np.minimum.reduceat(values, starts)
        first = np.flatnonzero(values == least[text])
        first = first[np.unique(text[first], return_index=True)[1]]
        values[first] = top
        second_least = np.minimum.reduceat(values, starts)
        second = np.flatnonzero(values == second_least[text])
        second = second[np.unique(text[second], return_index=True)[1]]
        early, late = np.minimum(first, second), np.maximum(first, second)
        out[:, s] = _mix(_mix(shingles[early]) * _ODD + shingles[late] + np.uint64(s))
    return out


def ordered_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles in common order over all shingles of two texts; exact from ``least`` on.

    Labelled shingles occur once in a text, so the longest alignment is the longest rising
    run of partner positions.  An alignment that reaches ``least`` leaves out at most
    (1 - least) / (1 + least) of all shingles, and so never leaves the band of that width.
    """
    x, starts = labelled_shingles([a, b])
    x, y = x[:starts[1]], x[starts[1]:]
    band = int((len(x) + len(y)) * (1 - least) / (1 + least)) + 1
    if abs(len(x) - len(y)) > band:
        return 0.0
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    if (np.diff(j) > 0).all():
        common = len(j)
    else:
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (len(x) + len(y) - common)


def _sketched(batches: Iterator[pd.Series], sketches: int) -> Iterator[pd.Series]:
    for batch in batches:
        out, full = pd.Series([None] * len(batch), dtype=object), [i for i, w in enumerate(batch) if len(w)]
        if full:
            found = order_sketches([np.asarray(batch.iloc[i]) for i in full], sketches).view(np.int64)
            for i, row in zip(full, found):
                out.iat[i] = row
        yield out


def _sketch_column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from _sketched(batches, SKETCHES)


def _fine_column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    yield from _sketched(batches, FINE_SKETCHES)


def _shingle_column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The labelled shingles of texts with words, and of each fingerprint bit whether an odd number of them falls on it.

    Two fingerprints differ in at most as many bits as there are shingles in only one of the texts.
    """
    for batch in batches:
        found = []
        for words in batch:
            shingles, _ = labelled_shingles([np.asarray(words)])
            odd = np.bincount((shingles % np.uint64(FINGERPRINT_BITS)).astype(np.int64), minlength=FINGERPRINT_BITS) % 2
            found.append((shingles.view(np.int64), np.packbits(odd.astype(bool)).view(np.int64)))
        yield pd.DataFrame(found, columns=["shingles", "print"])


def _similar_column(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in batches:
        yield pd.Series([ordered_similarity(np.asarray(a), np.asarray(b)) for a, b in zip(left, right)], dtype=float)


def _words(text: Column) -> Column:
    """32-bit hashes of a text's lower-case words."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""), lambda w: F.hash(w))


def _text_key(words: Column, doc_id: Column) -> Column:
    """Equal for equal words.  Texts without words are never copies; their key is the document's."""
    return F.when(F.size(words) > 0, F.xxhash64(words)).otherwise(F.xxhash64(F.lit("empty"), doc_id))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b); a component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the label's own
    label, which halves the distance to the component's smallest node.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("_least"))
                         .select(F.col("a").alias("node"), F.least("a", "_least").alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("_near")))
        closer = (labels.join(near, F.col("node") == F.col("a"))
                  .select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")))
        own = labels.select(F.col("node").alias("_new"), F.col("component").alias("_jump"))
        moved = materialize(closer.join(own, "_new", "left").select(
            "node", "_old", F.least("_new", F.coalesce("_jump", "_new")).alias("component")))
        labels = moved.select("node", "component")
        if moved.where("_old <> component").isEmpty():
            return labels


def _first_buckets(texts: DataFrame) -> DataFrame:
    """Rows (_bucket, _text, _size, _reach) of buckets with several texts; reach counts the texts of all its buckets."""
    keys = texts.select("_text", "_size", F.posexplode("_sketches").alias("_at", "_key")).select(
        F.xxhash64("_at", "_key").alias("_bucket"), "_text", "_size")
    shared = keys.join(keys.groupBy("_bucket").agg(F.count("*").alias("_all")).where("_all > 1"), "_bucket")
    reach = shared.groupBy("_text").agg(F.sum("_all").alias("_reach"))
    return shared.drop("_all").join(reach, "_text")


def _finer_buckets(texts: DataFrame, level: int) -> DataFrame:
    """Buckets of texts that agree in 2 ** level of their fine sketches, for several choices of these."""
    pick = random.Random(level)
    choices = [pick.sample(range(FINE_SKETCHES), 2**level) for _ in range(SKETCHES * min(level, 2))]
    chosen = F.array(*[F.array(*map(F.lit, choice)) for choice in choices])
    keys = F.transform(chosen, lambda choice: F.xxhash64(choice, F.transform(choice, lambda at: F.get("_fine", at))))
    return texts.select(F.explode(keys).alias("_bucket"), "_text", "_size", "_reach", "_class")


def _open_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets with several classes, with the bucket's size and its text of most reach (_x, _xs, _xc)."""
    buckets = members.groupBy("_bucket").agg(
        F.count("*").alias("_all"), F.min("_class").alias("_low"), F.max("_class").alias("_high"),
        F.max(F.struct("_reach", "_text", "_size", "_class")).alias("_head")).where("_low <> _high")
    return members.drop("_reach").join(buckets.select("_bucket", "_all", F.col("_head._text").alias("_x"), F.col("_head._size").alias("_xs"),
                                                      F.col("_head._class").alias("_xc")), "_bucket")


def _bodies(words: DataFrame, members: DataFrame) -> DataFrame:
    """The words of the members, once for each text; a few other texts may be among them."""
    return (probe(words.select("_text", "_words"), "_text", bloom_filter(members, "_text")).where("_maybe")
            .groupBy("_text").agg(F.first("_words").alias("_words")))


def _similar_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts that are similar enough."""
    bodies = _bodies(words, pairs.select(F.explode(F.array("a", "b")).alias("_text")))
    left = bodies.select(F.col("_text").alias("a"), F.col("_words").alias("_left"))
    right = bodies.select(F.col("_text").alias("b"), F.col("_words").alias("_right"))
    similar = F.pandas_udf(_similar_column, "double")
    return pairs.join(left, "a").join(right, "b").where(similar("_left", "_right") >= SIMILARITY).select("a", "b")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of different classes: all of a small bucket; with the text of most reach in a larger one."""
    columns = ["_bucket", "_text", "_size", "_class"]
    small = members.where(F.col("_all") <= SMALL_BUCKET).select(columns)
    others = small.select("_bucket", F.col("_text").alias("_x"), F.col("_size").alias("_xs"), F.col("_class").alias("_xc"))
    small = small.join(others, "_bucket").where("_text < _x")
    large = members.where(F.col("_all") > SMALL_BUCKET).select(*columns, "_x", "_xs", "_xc")
    # Texts whose sizes differ by more than the least similarity cannot be similar.
    fits = F.least("_size", "_xs") / F.greatest("_size", "_xs") >= SIMILARITY
    return (small.unionByName(large).where((F.col("_class") != F.col("_xc")) & fits)
            .select(F.least("_text", "_x").alias("a"), F.greatest("_text", "_x").alias("b")).distinct())


def _pairs_across_classes(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different classes, from rows (_text, _class, _words): all similar ones and few others.

    Of n shingles a similar text has at least 0.8 n too.  So only texts count that share as many with other
    classes, and of these shingles, rarest first, two similar texts have one in common before the last 0.8 n.
    """
    shingle = F.pandas_udf(_shingle_column, "shingles array<long>, print array<long>")
    known = materialize(texts.select("_text", "_class", shingle("_words").alias("_s")).select(
        "_text", "_class", F.col("_s.shingles").alias("_shingles"), F.col("_s.print").alias("_print")))
    single = known.select("_text", "_class", F.size("_shingles").alias("_size"), F.explode("_shingles").alias("_shingle"))
    shared = (single.groupBy("_shingle").agg(F.count("*").alias("_texts"), F.min("_class").alias("_low"), F.max("_class").alias("_high"))
              .where("_low <> _high").select("_shingle", "_texts"))
    least = F.ceil(F.col("_size") * SIMILARITY - 1e-6)
    met = (single.join(shared, "_shingle").groupBy("_text", "_class", "_size")
           .agg(F.sort_array(F.collect_list(F.struct("_texts", "_shingle"))).alias("_met")).where(F.size("_met") >= least))
    # _after counts a shingle and those behind it, the most that two texts can share from there on.
    rare = materialize(met.select("_text", "_class", "_size", F.size("_met").alias("_all"), F.posexplode(
        F.slice("_met", F.lit(1), (F.size("_met") - least + 1).cast("int"))).alias("_at", "_one")).select(
        F.col("_one._shingle").alias("_shingle"), "_text", "_class", "_size", (F.col("_all") - F.col("_at")).alias("_after")))
    other = rare.select("_shingle", *[F.col(c).alias(f"{c}_b") for c in ("_text", "_class", "_size", "_after")])
    both = F.col("_size") + F.col("_size_b")
    enough = F.least("_after", "_after_b") >= both * SIMILARITY / (1 + SIMILARITY) - 1e-6
    pairs = (rare.join(other, "_shingle").where((F.col("_text") < F.col("_text_b")) & (F.col("_class") != F.col("_class_b")) & enough)
             .select(F.col("_text").alias("a"), F.col("_text_b").alias("b"), both.alias("_both")).distinct())
    prints = known.select("_text", "_print")
    unlike = F.aggregate(F.zip_with("_left", "_right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(prints.select(F.col("_text").alias("a"), F.col("_print").alias("_left")), "a")
            .join(prints.select(F.col("_text").alias("b"), F.col("_print").alias("_right")), "b")
            .where(unlike <= F.col("_both") * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6).select("a", "b"))


def linked_texts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(node, component) of all texts linked to another one by similar pairs within buckets.

    Two texts of exactly the least similarity share a first bucket with a probability of 0.999995.
    All pairs in a bucket are then linked or known to be too different: those of small buckets are compared,
    and those of large ones that finer buckets leave in different classes are searched by their rarest shingles.
    """
    members, labels, fine, level = _first_buckets(texts).withColumn("_class", F.col("_text")), None, None, 0
    while True:
        members = materialize(_open_buckets(members))
        links = _similar_pairs(materialize(_candidates(members)), words)
        if labels is None:
            labels = connected_components(links)
        elif not (links := materialize(links)).isEmpty():
            labels = connected_components(links.union(labels.select("node", "component")))
        named = labels.withColumnRenamed("node", "_text")
        known = F.coalesce("component", "_text").alias("_class")
        placed = members.where(F.col("_all") > SMALL_BUCKET).select("_bucket", "_text").join(named, "_text", "left").select("_bucket", "_text", known)
        unlike = placed.groupBy("_bucket").agg(F.min("_class").alias("_low"), F.max("_class").alias("_high")).where("_low <> _high")
        left = materialize(placed.join(unlike, "_bucket", "left_semi").groupBy("_text").agg(F.count("*").alias("_reach")))
        level += 1
        if left.isEmpty() or 2**level > FINE_SKETCHES:
            break
        if fine is None:
            words = materialize(_bodies(words, left))  # of few texts; the documents are not read again
            sketch = F.pandas_udf(_fine_column, "array<long>")
            fine = materialize(words.select(
                "_text", F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)).alias("_size"), sketch("_words").alias("_fine")))
        members = _finer_buckets(fine.join(left, "_text").join(named, "_text", "left").withColumn("_class", known), level)
    if fine is None:
        return labels
    pairs = _pairs_across_classes(words.join(named, "_text", "left").select("_text", known, "_words"))
    links = materialize(_similar_pairs(materialize(pairs), words))
    return labels if links.isEmpty() else connected_components(links.union(labels.select("node", "component")))


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, ``class_id`` and ``kept``.

    Documents are in one class if their texts are equal up to case and white space, or are
    linked by pairs with an ordered similarity of at least 0.8 over five-word shingles.
    class_id is the smallest doc_id of the class; kept marks its one document to keep: the
    smallest doc_id, of equal ids one text.  Repeated rows share their row's values.  Null and
    empty texts form classes of their own and are kept.  A class with null ids only has the id null.
    """
    words = documents.select("doc_id", _words(F.col("text")).alias("_words"))
    words = words.withColumn("_text", _text_key(F.col("_words"), F.col("doc_id")))
    sketch = F.pandas_udf(_sketch_column, "array<long>")
    size = F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1))
    texts = materialize(words.select("doc_id", "_text", size.alias("_size"), sketch("_words").alias("_sketches")))
    single = texts.groupBy("_text").agg(F.first("_size").alias("_size"), F.first("_sketches").alias("_sketches"))
    component = linked_texts(single, words).select(F.col("node").alias("_text"), "component")
    placed = (texts.select("doc_id", "_text").join(component, "_text", "left")
              .select("doc_id", "_text", F.coalesce("component", "_text").alias("_class")))
    first = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"), F.col("_text").alias("t"))
    heads = placed.groupBy("_class").agg(F.min(first).alias("_head"))
    return placed.join(heads, "_class").select(
        "doc_id", F.col("_head.d").alias("class_id"), (first == F.col("_head")).alias("kept"), "_text")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The kept document of every class with all its columns; of repeated rows one stays.

    Rows without words all stay.
    """
    kept = duplicate_classes(documents).where("kept").select("_text", F.col("doc_id").alias("_id")).distinct()
    keyed = documents.withColumn("_text", _text_key(_words(F.col("text")), F.col("doc_id")))
    found = keyed.join(kept, (keyed["_text"] == kept["_text"]) & keyed["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
    empty = F.size(_words(F.col("text"))) == 0
    unique = found.where(~empty).dropDuplicates(["doc_id", "_text"])
    return unique.unionByName(found.where(empty)).drop("_text")
