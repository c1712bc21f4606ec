"""Streaming jobs over files that arrive in two rounds, with a restart in between."""

import pytest
from pyspark.sql import functions as F

from forumsense.operators import relational as R
from forumsense.schemas import COMMENTS, SUBMISSIONS


def _row(i, v, body, day=0):
    return (i, "t3_s1", "t3_s1", "u", 1541462400 + day * 86400, body, None, 1, 0, 0, None, v)


def _rounds(spark):
    first = [_row("a", 2, "newer"), _row("b", 1, "b1", 1), _row("b", 1, "b1", 1), _row("c", 5, "c5", 2)]
    # the second round brings an older version of "a" late, and a newer "b"
    second = [_row("a", 1, "older"), _row("b", 3, "[deleted]", 1), _row("d", 1, "d1", 0)]
    return (spark.createDataFrame(first, COMMENTS), spark.createDataFrame(second, COMMENTS),
            spark.createDataFrame(first + second, COMMENTS))


@pytest.fixture
def no_broadcasts(spark):
    """Every join shuffles, and small partitions stay apart."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_busy_stories_are_dealt_out_without_changing_the_rows(spark, no_broadcasts):
    comments = spark.createDataFrame(
        [(f"c{i}", "t3_hot" if i % 10 else f"t3_s{i % 30}", "p", "u", i, "b", None, 1, 0, 0, None, 1)
         for i in range(400)] + [("n", None, "p", "u", 1, "b", None, 1, 0, 0, None, 1)] * 60, COMMENTS)
    # The sites' own comment counts are wrong: the busy story reports none, a quiet one thousands.
    stories = spark.createDataFrame(
        [("hot", "Hot", 1, 1, "u", 0, "d", False), ("hot", "Hot again", 2, 1, "u", 5, "d", False),
         ("s0", "Zero", 1, 1, "u", None, "d", False), ("s10", "Ten", 1, 1, "u", 9999, "d", False)], SUBMISSIONS)
    assert [tuple(r) for r in R.busy_stories(comments, 50).collect()] == [("hot", 8)]

    def tasks(joined):
        return joined.where("submission_id = 'hot'").select(F.spark_partition_id()).distinct().count()

    dealt, plain = R.join_busy_submissions(comments, stories, per_task=50), R.join_submissions(comments, stories)
    assert sorted(dealt.collect(), key=str) == sorted(plain.collect(), key=str)
    assert dealt.count() > 2 * 360 and tasks(plain) == 1 and tasks(dealt) > 3
