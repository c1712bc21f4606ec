"""Confidence intervals of the daily sentiment shares.

Comments of one story resemble each other, so stories count as independent, not
comments. A day is redrawn many times: each story appears as often as a Poisson
draw with mean 1 says, with all its comments of the day. Stories with equal
sums are drawn together, as one draw whose mean is their number, so the work
grows with the number of different sums and not with the number of stories.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.functions.columns import epoch_to_date

# With 4,000 redraws the share of redraws beyond a bound is off by 0.25 points on average.
REDRAWS = 4_000
BOUNDS = (("low", 0.025), ("high", 0.975))
SUMS = ("comments", "pos", "neg")
# A day's different sums are dealt out over this many tasks.
PARTS = 16


def _redraw(groups: Iterator[pd.DataFrame], redraws: int) -> Iterator[pd.DataFrame]:
    """``day, redraw`` and the sums of every redraw, added up over the rows of a batch."""
    for batch in groups:
        for day, rows in batch.groupby("day", dropna=False):
            totals = np.zeros((redraws, len(SUMS)), dtype=np.int64)
            for seed, stories, *sums in rows[["seed", "stories", *SUMS]].itertuples(index=False):
                times = np.random.default_rng(seed & (2**64 - 1)).poisson(stories, redraws)
                totals += times[:, None] * np.array(sums, dtype=np.int64)
            out = pd.DataFrame(totals, columns=SUMS)
            out.insert(0, "redraw", np.arange(redraws, dtype=np.int32))
            out.insert(0, "day", day if isinstance(day, str) else None)
            yield out


def daily_share_intervals(scored: DataFrame, redraws: int = REDRAWS, tz: str = "UTC") -> DataFrame:
    """The daily shares with a 95% interval each, and the comments and stories behind them.

    Draws are seeded by the day and the sums, so a rerun gives the same rows.
    Redraws without comments do not count. Comments without a time form a group
    of their own, like in the daily report.
    """
    of_story = scored.groupBy(epoch_to_date("created_utc", tz).alias("date"), "submission_id").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    alike = of_story.groupBy("date", *SUMS).agg(F.count(F.lit(1)).alias("stories"))
    seeded = alike.select(F.col("date").cast("string").alias("day"), "stories", *SUMS,
                          F.xxhash64("date", *SUMS).alias("seed")).repartition("day", F.pmod("seed", F.lit(PARTS)))
    drawn = seeded.mapInPandas(lambda groups: _redraw(groups, redraws),
                               "day string, redraw int, comments bigint, pos bigint, neg bigint")
    shares = drawn.groupBy("day", "redraw").agg(*[F.sum(c).alias(c) for c in SUMS]).where("comments > 0")
    bounds = shares.groupBy(F.col("day").cast("date").alias("_date")).agg(*[
        F.expr(f"percentile_disc({at}) within group (order by {c} / comments)").alias(f"{c}_{side}")
        for c in ("pos", "neg") for side, at in BOUNDS])
    days = alike.groupBy("date").agg(F.sum("stories").alias("stories"),
                                     *[F.sum(F.col(c) * F.col("stories")).alias(c) for c in SUMS])
    return days.join(bounds, F.col("date").eqNullSafe(F.col("_date")), "left").select(
        "date", "comments", "stories",
        (F.col("pos") / F.col("comments")).alias("Positive"), F.col("pos_low").alias("positive_low"),
        F.col("pos_high").alias("positive_high"),
        (F.col("neg") / F.col("comments")).alias("Negative"), F.col("neg_low").alias("negative_low"),
        F.col("neg_high").alias("negative_high"))
