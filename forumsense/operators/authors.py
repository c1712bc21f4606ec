"""Distinct authors over time from one small, mergeable summary per day.

A summary is a HyperLogLog sketch: adding an author again does not change it,
and summaries of several days or crawls merge into one for all of them. Weeks
and months are therefore counted without going back to the comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.functions.columns import epoch_to_date

# Sketches of 2**14 buckets are off by 0.8% on average; small numbers are exact.
LOG_BUCKETS = 14
GONE = "[deleted]"
PERIODS = ("day", "week", "month")


def authors_per_day(comments: DataFrame) -> DataFrame:
    """``date, authors``: a sketch of each UTC day's authors, without those that are gone."""
    known = comments.where(F.col("created_utc").isNotNull() & F.col("author").isNotNull() & (F.col("author") != GONE))
    return known.groupBy(epoch_to_date("created_utc").alias("date")).agg(
        F.hll_sketch_agg("author", F.lit(LOG_BUCKETS)).alias("authors"))


def authors_by_period(summaries: DataFrame) -> DataFrame:
    """``period, start, authors`` for every day, week (from Monday) and month in ``summaries``."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), (F.col("date") if p == "day" else F.trunc("date", p)).alias("start"))
                       for p in PERIODS])
    return summaries.select(F.inline(starts), "authors").groupBy("period", "start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))
