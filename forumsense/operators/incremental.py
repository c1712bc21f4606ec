"""Incremental daily report: fold new batches into stored per-day state.

The stored state is one row per day with the flag sums and the row count,
which is all the daily shares need, so a new batch costs one aggregation of
the batch plus a merge with a table of a few hundred rows; the corpus is
never re-read. Rows that replace earlier ones are folded in as signed changes:
what the day gains less what it loses. Folding in an empty batch changes
nothing. Each fold writes a new state version and commits it (see
``CurrentTable`` for the scheme).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.functions.columns import epoch_to_date
from forumsense.sources.files import write_report
from forumsense.sources.markers import has_tag, newest_target, write_marker


TOTALS = ("pos_sum", "neg_sum", "rows")


def day_totals(scored: DataFrame, tz: str = "UTC") -> DataFrame:
    """``date, pos_sum, neg_sum, rows`` of a scored batch."""
    return scored.groupBy(epoch_to_date("created_utc", tz).alias("date")).agg(
        F.sum("pos").cast("bigint").alias("pos_sum"), F.sum("neg").cast("bigint").alias("neg_sum"),
        F.count(F.lit(1)).alias("rows"))


def total_changes(gained: DataFrame, lost: DataFrame, tz: str = "UTC") -> DataFrame:
    """``date, pos_sum, neg_sum, rows`` of the scored rows gained less those lost."""
    less = day_totals(lost, tz).select("date", *[(-F.col(c)).alias(c) for c in TOTALS])
    return day_totals(gained, tz).unionByName(less)


def rates_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select("date", (F.col("pos_sum") / F.col("rows")).alias("Positive"),
                         (F.col("neg_sum") / F.col("rows")).alias("Negative"))


class DailyState:
    def __init__(self, spark: SparkSession, folder: str, tz: str = "UTC"):
        self.spark, self.folder, self.tz = spark, folder.rstrip("/"), tz

    def _current(self) -> str | None:
        return newest_target(self.spark, f"{self.folder}/commits")

    def totals(self) -> DataFrame:
        v = self._current()
        if v is None:
            return self.spark.createDataFrame([], "date date, pos_sum bigint, neg_sum bigint, rows bigint")
        return self.spark.read.parquet(v)

    def has_tag(self, tag: str) -> bool:
        return has_tag(self.spark, f"{self.folder}/commits", tag)

    def fold_in(self, scored_batch: DataFrame, tag: str | None = None) -> bool:
        """Add a batch's per-day totals to the stored state and store the sum.

        Returns False (and changes nothing) when ``tag`` was already folded in,
        so a retried batch counts once.
        """
        return self.add(day_totals(scored_batch, self.tz), tag)

    def add(self, changes: DataFrame, tag: str | None = None) -> bool:
        """Add signed totals per day, like ``fold_in``; days left without rows go."""
        if tag is not None and self.has_tag(tag):
            return False
        merged = self.totals().unionByName(changes).groupBy("date").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in TOTALS]).where("rows != 0")
        version = f"{self.folder}/versions/{uuid.uuid4().hex}"
        merged.coalesce(1).write.mode("errorifexists").parquet(version)
        write_marker(self.spark, f"{self.folder}/commits", version,
                     tag or uuid.uuid4().hex)
        return True

    def report(self) -> DataFrame:
        """The refreshed daily report: ``date, Positive, Negative``."""
        return rates_from_totals(self.totals())

    def rewrite_report(self) -> str:
        """Write the refreshed daily report as a new one-file CSV; returns its folder."""
        folder = f"{self.folder}/reports/{uuid.uuid4().hex}"
        write_report(self.report(), folder, ["date"])
        return folder
