"""Hard negatives against exact scores of all pairs on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from forumsense.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string"


def _brute_force(rows, anchors):
    ids = np.array([i for i, _, _ in rows])
    labels = np.array([label for _, _, label in rows])
    whole = np.stack([np.floor(256 * np.asarray(v, np.float64)).astype(int) for _, v, _ in rows])
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            for rank, i in enumerate(fits[:5], 1):
                yield int(ids[a]), int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)  # so that blocks and groups of anchors are merged
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    vectors = (centres[rng.integers(0, 6, 600)] + 0.6 * rng.normal(size=(600, 20))).astype(np.float32)
    vectors[100:160] = vectors[100]  # a group of equal vectors
    vectors[500] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows[520] = (520, rows[520][1], 9)  # alone with its label
    odd = [(1020, None, 1), (1040, [float("nan")] * 20, 1), (1060, [None] * 20, 1), (1080, [float("inf")] * 20, 1),
           (1100, rows[3][1], None), (None, rows[3][1], 1), (1120, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd + rows[:50]], SCHEMA).repartition(3)
    is_anchor = F.col("vec_id") % 20 == 0
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, is_anchor).collect()))
    assert got == sorted(_brute_force(rows, range(0, 600, 20))) and len(got) > 300
    assert hard_negatives.mine_hard_negatives(table.limit(0), is_anchor).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_candidates_leave_before_all_columns_are_read():
    rng = np.random.default_rng(4)
    rows = rng.integers(-3, 4, size=(400, 40))
    rows[:, :5] *= 60  # a few columns decide
    block = hard_negatives.ColumnBlock(np.arange(400), np.zeros(400), rows)
    scores = rows @ rows[7]
    at, found = block.scan(rows[7], np.ones(400, bool), best=5)
    assert len(at) < 60 and (found == scores[at]).all() and set(np.argsort(-scores)[:5]) <= set(at)
    at, found = block.scan(rows[7], np.ones(400, bool), low=1000, high=9000)
    assert sorted(at) == np.flatnonzero((scores >= 1000) & (scores <= 9000)).tolist()
