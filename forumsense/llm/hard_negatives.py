"""Mine hard negatives by scanning vectors dimension by dimension.

An anchor's positives are the nearest vectors of its own label. Hard negatives
are vectors of other labels that score almost as high. Both are found by a
vertical scan: a task holds a block of vectors as columns and reads them in the
order in which the anchor's components fall in size. After every few columns the
least and the most that the rest can still add to a score are known from the
columns' extremes. Vectors that can no longer be among the best, or end inside a
window of scores, leave the candidates, so the last columns are read for few.
All scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored

# Vectors, and anchors, that a task compares at once.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 2048
COLUMNS_AT_ONCE = 8


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return np.floor(scale * flat).astype(np.int64).reshape(len(column), -1)


class ColumnBlock:
    """Vectors with ids and labels, by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(rows.T)
        self.extremes = np.stack([rows.min(axis=0), rows.max(axis=0)])

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, best: int | None = None,
             low: int | None = None, high: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(positions, scores)`` of the candidates that stay until all columns are read.

        With ``best`` those that cannot be among that many highest scores leave
        on the way, with ``low`` and ``high`` those that cannot end in between.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = self.extremes[:, order] * anchor[order]
        least, most = ends.min(axis=0).sum(), ends.max(axis=0).sum()
        at = np.flatnonzero(candidates)
        scores = np.zeros(len(at), np.int64)
        for i in range(0, len(order), COLUMNS_AT_ONCE):
            if not len(at):
                break
            read = order[i:i + COLUMNS_AT_ONCE]
            for d in read:
                scores += anchor[d] * self.columns[d][at]
            least -= ends[:, i:i + COLUMNS_AT_ONCE].min(axis=0).sum()
            most -= ends[:, i:i + COLUMNS_AT_ONCE].max(axis=0).sum()
            if best is not None:
                if len(at) <= best:
                    continue
                stay = scores + most >= np.partition(scores, len(at) - best)[len(at) - best] + least
            else:
                stay = (scores + most >= low) & (scores + least <= high)
            at, scores = at[stay], scores[stay]
        return at, scores


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _ranked(found: DataFrame, keys: str, score: str, other: str, k: int) -> DataFrame:
    """The best ``k`` rows of each group over all blocks, numbered from 1 in ``rank``."""
    return found.withColumn("rank", F.expr(
        f"row_number() over (partition by {keys} order by {score} desc, {other})").cast("int")).where(F.col("rank") <= k)


def usable(vector: Column) -> Column:
    """Not null or empty, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        from_percent: int = 80, to_percent: int = 100, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its nearest vectors of the same label.

    A component ``x`` counts as the whole number ``floor(scale * x)``, a score is
    the inner product of such vectors, and higher scores come first, ties by
    smaller id. An anchor's positives are its first ``positives`` other vectors
    of the same label. For each one the first ``negatives`` vectors of other
    labels are returned whose score is between ``from_percent`` and
    ``to_percent`` of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without an id or a label and vectors that are null, empty or hold null
    or non-finite components take no part. Rows that share an id count as one,
    the one with the least label and vector. All vectors must have equal length,
    and scores must fit 64 bits. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    once = rows.where(usable(F.col("v")) & F.col("id").isNotNull() & F.col("label").isNotNull()).groupBy("id").agg(
        F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*")
    table = stored(once, "mined-vectors")
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, parts = max(1, -(-size["rows"] // BLOCK_ROWS)), max(1, -(-size["anchors"] // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``n`` groups, once for every group of the other side."""
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def grid(anchors: DataFrame, scan, schema: str) -> DataFrame:
        # New names tell Spark this table from itself among the anchors.
        rows = table.select(*[F.col(c).alias(c) for c in ("id", "label", "v")])
        left = dealt(rows, "block", blocks, "part", parts)
        right = dealt(anchors, "part", parts, "block", blocks)
        return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(scan, schema)

    def as_table(found: list[tuple], schema: str) -> pa.Table:
        names = [c.split()[0] for c in schema.split(", ")]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def each_anchor(left: pa.Table, right: pa.Table):
        if left.num_rows and right.num_rows:
            block = ColumnBlock(left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["v"], scale))
            for i, vector in enumerate(_matrix(right["v"], scale)):
                yield block, right["id"][i].as_py(), right["label"][i].as_py(), vector, i

    same_schema = "anchor_id long, positive_id long, positive_score long"

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for block, own, label, vector, _ in each_anchor(left, right):
            at, scores = block.scan(vector, (block.labels == label) & (block.ids != own), best=positives)
            first = _first(block.ids[at], scores, positives)
            found.append((np.full(len(first), own), block.ids[at[first]], scores[first]))
        return as_table(found, same_schema)

    anchors = table.where("anchor").select("id", "label", "v")
    near = stored(_ranked(grid(anchors, same_label, same_schema), "anchor_id", "positive_score", "positive_id",
                          positives), "positives")

    pair_schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for block, own, label, vector, i in each_anchor(left, right):
            wanted = [(p["positive_id"], p["positive_score"]) for p in right["near"][i].as_py()]
            low = min(-(-from_percent * s // 100) for _, s in wanted)
            high = max(to_percent * s // 100 for _, s in wanted)
            at, scores = block.scan(vector, block.labels != label, low=low, high=high)
            for positive, s in wanted:
                fits = np.flatnonzero((from_percent * s <= 100 * scores) & (100 * scores <= to_percent * s))
                first = fits[_first(block.ids[at[fits]], scores[fits], negatives)]
                n = len(first)
                found.append((np.full(n, own), np.full(n, positive), block.ids[at[first]], np.full(n, s), scores[first]))
        return as_table(found, pair_schema)

    known = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    found = grid(anchors.join(known, "id"), other_labels, pair_schema)
    return _ranked(found, "anchor_id, positive_id", "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
