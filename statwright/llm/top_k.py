"""Exact search for the highest inner products with ball trees.

Vectors are dealt into shards of bounded size, and each shard becomes one row with a packed ball
tree.  Queries meet every shard, grouped by shuffle, so that no task holds more than one tree and a
bounded number of queries.  No vector of a ball can beat query x centre + |query| x radius, so balls
are visited in the order of that bound and left out once it falls below the query's k-th best score
so far.  Each query first meets one shard; the k-th score found there goes along to all the others.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 65_536  # queries that meet a tree at a time, about
LEAF_ROWS = 128
NOTHING = np.iinfo(np.int64).min


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Rows of whole numbers as floats if products stay exact, else as integers; short ones end in zeros."""
    width = max(map(len, vectors))
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out.astype(float) if width * float(np.abs(out).max(initial=0)) ** 2 < 2**52 else out


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A complete binary tree by halving along the widest coordinate; rows of a ball are contiguous."""
    levels = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
    order, bounds = np.arange(len(ids)), [np.array([0, len(ids)])]
    for _ in range(levels):
        edges = [0]
        for a, b in zip(bounds[-1][:-1], bounds[-1][1:]):
            part, middle = order[a:b], (b - a) // 2
            if len(part) > 1:
                rows = vectors[part]
                widest = int((rows.max(axis=0) - rows.min(axis=0)).argmax())
                order[a:b] = part[np.argpartition(rows[:, widest], middle)]
            edges += [a + middle, b]
        bounds.append(np.array(edges))
    vectors, centres, radii = vectors[order], [], []
    for edges in bounds:
        for a, b in zip(edges[:-1], edges[1:]):
            rows = vectors[a:b].astype(float)
            centres.append(rows.mean(axis=0) if b > a else np.zeros(vectors.shape[1]))
            radii.append(np.sqrt(((rows - centres[-1])**2).sum(axis=1)).max() if b > a else -np.inf)
    return {"ids": ids[order], "vectors": vectors, "edges": bounds[-1], "centres": np.array(centres),
            "radii": np.array(radii)}


def search_tree(tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best rows, NOTHING where there are fewer.

    least: scores below which a row is of no use to a query.  Ties go to the smaller id; a
    query's own id takes no part.
    """
    width = min(queries.shape[1], tree["vectors"].shape[1])
    queries, vectors, centres = queries[:, :width], tree["vectors"][:, :width], tree["centres"][:, :width]
    exact = float if queries.dtype == vectors.dtype == float else np.int64
    plain, length = queries.astype(float), np.sqrt((queries.astype(float)**2).sum(axis=1))

    def bound(query, node):
        top = (plain[query] * centres[node]).sum(axis=1) + length[query] * tree["radii"][node]
        return top + 1e-9 * np.abs(top) + 1e-6

    query, node, inner = np.arange(len(queries)), np.zeros(len(queries), np.int64), len(tree["radii"]) // 2
    limit = least.astype(float)
    while len(node) and node[0] < inner:
        query, node = np.repeat(query, 2), np.stack([2 * node + 1, 2 * node + 2], axis=1).ravel()
        open_ = bound(query, node) >= limit[query]
        query, node = query[open_], node[open_]
    best_ids, best = np.full((len(queries), k), NOTHING), np.full((len(queries), k), NOTHING)
    if not len(node):
        return best_ids, best
    top = bound(query, node)
    order = np.lexsort((-top, query))
    query, node, top = query[order], node[order], top[order]
    turn = np.arange(len(query)) - np.searchsorted(query, query)
    for at in range(int(turn.max()) + 1):
        now = np.flatnonzero((turn == at) & (top >= np.maximum(limit[query], best[query, -1])))
        for leaf in np.unique(node[now]):
            rows, (a, b) = query[now[node[now] == leaf]], tree["edges"][leaf - inner:leaf - inner + 2]
            scores = (queries[rows].astype(exact) @ vectors[a:b].astype(exact).T).astype(np.int64)
            scores[tree["ids"][a:b] == ids[rows, None]] = NOTHING
            better = scores.max(axis=1) >= best[rows, -1]
            rows, scores = rows[better], scores[better]
            names = np.hstack([best_ids[rows], np.broadcast_to(tree["ids"][a:b], scores.shape)])
            scores = np.hstack([best[rows], scores])
            chosen = np.lexsort((names, -np.maximum(scores, NOTHING + 1)), axis=-1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, chosen, 1), np.take_along_axis(names, chosen, 1)
    return best_ids, best


def _pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
    tree = build_tree(rows["vec_id"].to_numpy(), _matrix(list(rows["vector"])))
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best rows for each query.

    Both inputs have vec_id (long) and vector (array of whole numbers).  A query's own id is
    no answer; ties go to the smaller vec_id.  Rows with a null id or vector take no part,
    shorter vectors count as if zeros followed.  Of queries with equal ids the smallest vector
    counts; repeated rows among the vectors are answers of their own.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    vectors = vectors.select("vec_id", "vector").where(usable)
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    trees = materialize(dealt.groupBy("shard").applyInPandas(_pack_shard, "shard int, tree binary"))
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    hashed = F.xxhash64("vec_id")
    asked = asked.withColumn("own", F.pmod(hashed, F.lit(shards)).cast("int")).withColumn(
        "block", F.pmod(F.shiftright(hashed, 32), F.lit(blocks)).cast("int"))

    def search(rows: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or tree.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, least = rows["vec_id"].to_numpy(), rows["least"].to_numpy()
        names, scores = search_tree(pickle.loads(tree["tree"].iloc[0]), ids, _matrix(list(rows["vector"])), least, k)
        found = (scores != NOTHING) & (scores >= least[:, None])
        return pd.DataFrame({"query_id": np.repeat(ids, found.sum(axis=1)), "vec_id": names[found], "score": scores[found]})

    def meet(asked: DataFrame, shard) -> DataFrame:
        rows = asked.select("vec_id", "vector", "least", "block", shard.alias("shard"))
        return rows.groupBy("shard", "block").cogroup(trees.groupBy("shard", "block")).applyInPandas(
            search, "query_id long, vec_id long, score long")

    first = materialize(meet(asked.withColumn("least", F.lit(NOTHING)), F.col("own")))
    reached = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
               .where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least"))
    informed = asked.join(reached.hint("merge"), "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(NOTHING)))
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("own")))
    found = first.unionByName(meet(informed, others)) if shards > 1 else first
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
