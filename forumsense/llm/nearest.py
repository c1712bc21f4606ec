"""Nearest neighbours by inner product through a tree of k-means centres.

The tree is fitted on a bounded sample, then every vector goes to one leaf. A
query opens the tree best bin first: a priority queue holds the nodes met so
far by how close their centre is, and the best one is opened next, which puts
the leaves into an order of their own for each query. How many leaves to visit
is calibrated: the exact neighbours of some sample vectors are found by a full
scan, and the visits widen until enough of them lie in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored

# Rows the tree is fitted on; of more, those with the smallest hash of their id are taken.
FITTED_ROWS = 20_000
CALIBRATION_QUERIES = 100
RECALL = 0.97
BRANCHES = 8
LEAF_ROWS = 100
# Rows of one leaf that a task compares at once.
BLOCK_ROWS = 4096


@dataclass
class Node:
    centres: np.ndarray
    children: list[Node | int]


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = rows[nearest == c].mean(axis=0)
    return np.unique(centres, axis=0)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, up to a part that is equal for all centres."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


class KMeansTree:
    def __init__(self, rows: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS):
        self.leaves = 0
        self.root = self._grow(rows, branches, leaf_rows, np.random.default_rng(7))

    def _grow(self, rows, branches, leaf_rows, rng) -> Node | int:
        if len(rows) > leaf_rows:
            centres = _k_means(rows, branches, rng)
            if len(centres) > 1:
                nearest = _distances(rows, centres).argmin(axis=1)
                return Node(centres, [self._grow(rows[nearest == c], branches, leaf_rows, rng)
                                      for c in range(len(centres))])
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf whose centres lie nearest on each level."""
        out = np.zeros(len(rows), dtype=np.int32)
        open_nodes = [(self.root, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if isinstance(node, int):
                out[at] = node
            elif len(at):
                nearest = _distances(rows[at], node.centres).argmin(axis=1)
                open_nodes += [(c, at[nearest == i]) for i, c in enumerate(node.children)]
        return out

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the best open node leads to them.

        A node is rated by the inner product of the query with its centre.
        """
        queue: list[tuple[float, int, Node | int]] = [(0.0, 0, self.root)]
        met = 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for rating, child in zip(-(node.centres @ query), node.children):
                heapq.heappush(queue, (float(rating), met, child))
                met += 1


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` different ids that score highest, highest first, ties to the smaller id."""
    rows = k
    while True:
        if len(scores) > rows:
            limit = np.partition(scores, len(scores) - rows)[len(scores) - rows]
            at = np.flatnonzero(scores >= limit)
        else:
            at = np.arange(len(scores))
        at = at[np.lexsort((ids[at], -scores[at]))]
        once = np.sort(np.unique(ids[at], return_index=True)[1])
        if len(once) >= k or len(at) == len(scores):
            return at[once[:k]]
        rows *= 2  # repeated ids took up places


def _search(pairs: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    """The best ``k`` of the rows ``id, v`` in each batch, for all of ``queries``."""
    ids_of = np.array(list(queries), dtype=np.int64)
    asked = np.stack(list(queries.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for q, scores in zip(ids_of, asked @ rows.T):
                scores = np.where(ids == q, -np.inf, scores)
                at = _best(scores, ids, k)
                at = at[scores[at] > -np.inf]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), q)), pa.array(ids[at]), pa.array(scores[at]),
                     batch.column(2).take(pa.array(at))], ["query_id", "vec_id", "score", "leaf"])

    return pairs.mapInArrow(run, "query_id long, vec_id long, score double, leaf int")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """Merge partial results: the best ``k`` ids of each query, each id once, with their ``rank``."""
    once = F.expr("row_number() over (partition by query_id, vec_id order by score desc)")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return (found.repartition("query_id").withColumn("once", once).where("once = 1").drop("once")
            .withColumn("rank", rank.cast("int")).where(F.col("rank") <= k))


def visits_needed(tree: KMeansTree, queries: dict[int, np.ndarray], true_leaves: dict[int, list[int]],
                  recall: float) -> int:
    """The fewest leaf visits that reach ``recall`` over the exact neighbours of ``queries``."""
    at = []
    for q, leaves in true_leaves.items():
        order = {leaf: n for n, leaf in enumerate(tree.best_first(queries[q]), 1)}
        at += [order[leaf] for leaf in leaves]
    return int(np.quantile(at, recall, method="higher")) if at else tree.leaves


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """The ``k`` ids with the largest inner product for every id where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller id, with scores in double precision on the original vectors. A
    query never finds its own id. Rows that share an id count as one: an id is
    found once, by the best score among its vectors. Vectors that are null, zero or hold null or
    non-finite components take no part; all others must have equal length.
    """
    valid = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("q"))
    sample = valid.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(fitted_rows).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    rows = _matrix(sample["v"].combine_chunks())
    tree = KMeansTree(rows)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaf_of(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], ["id", "v", "q", "leaf"])

    index = stored(valid.mapInArrow(assign, "id long, v array<double>, q boolean, leaf int"), "leaves")

    asked = dict(zip(sample["id"].to_pylist()[:CALIBRATION_QUERIES], rows))
    exact: dict[int, list[int]] = {}
    for r in _nearest(_search(index.select("id", "v", "leaf"), asked, k), k).collect():
        exact.setdefault(r["query_id"], []).append(r["leaf"])
    visits = visits_needed(tree, asked, exact, recall)

    # A leaf with many rows is dealt out in blocks, and its queries go to every block.
    sizes = index.groupBy("leaf").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks_of = {r["leaf"]: r["blocks"] for r in sizes.collect()}  # at most one row per leaf
    blocks = index.select("id", "v", "leaf").join(F.broadcast(sizes), "leaf").select(
        "id", "v", "leaf", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[{"leaf": leaf, "block": b}
                       for leaf, _ in zip(tree.best_first(query), range(visits))
                       for b in range(blocks_of.get(leaf, 0))]
                      for query in _matrix(batch.column(1))]
            kind = pa.list_(pa.struct([("leaf", pa.int32()), ("block", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(places, kind)], ["query_id", "query", "at"])

    visits_of = (index.where("q").select("id", "v").mapInArrow(
        visit, "query_id long, query array<double>, at array<struct<leaf:int,block:int>>")
        .select("query_id", "query", F.inline("at")))

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, base = left["id"].to_numpy(), _matrix(left["v"].combine_chunks())
            for chunk in right.to_batches(max_chunksize=512):
                scores = _matrix(chunk["query"]) @ base.T
                for q, s in zip(chunk["query_id"].to_pylist(), scores):
                    s = np.where(ids == q, -np.inf, s)
                    at = _best(s, ids, k)
                    at = at[s[at] > -np.inf]
                    out.append((np.full(len(at), q), ids[at], s[at]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = blocks.groupBy("leaf", "block").cogroup(visits_of.groupBy("leaf", "block")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")
