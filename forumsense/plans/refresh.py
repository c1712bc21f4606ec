"""Take in later crawls: current comments, their scores and the daily report stay up to date.

A crawl costs as much as its own comments. Their stored versions are looked up
by id, only what is new or newer is cleaned and scored, and the report changes
by the difference: every changed comment adds its new flags to its day and takes
its old ones away. The old flags are stored beside the new ones, in the same
write, so a run that stopped in between finds the difference again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.operators.incremental import DailyState, total_changes
from forumsense.operators.relational import latest_versions
from forumsense.plans.scoring import joined_for_scoring, score_joined
from forumsense.plans.training import TrainedModels
from forumsense.sources.current_table import CurrentTable
from forumsense.sources.files import write_parquet

FLAGS = ("created_utc", "pos", "neg")
# Increments after which a table is stored as one complete copy again.
MOST_INCREMENTS = 8


def _newer_than_stored(newest: DataFrame, scores: CurrentTable) -> DataFrame:
    """Rows that are new or newer than their stored version, with that version's flags as ``old_...``."""
    if scores.increments() == (None, []):
        return newest.select("*", *[F.lit(None).cast("bigint" if c == "created_utc" else "int").alias(f"old_{c}")
                                    for c in FLAGS])
    known = scores.rows_of(newest.select("id")).select(
        F.col("id").alias("_id"), F.col("retrieved_on").alias("_seen"), F.lit(True).alias("_known"),
        *[F.col(c).alias(f"old_{c}") for c in FLAGS])
    newer = F.col("retrieved_on").isNotNull() & (
        F.col("_seen").isNull() | (F.col("retrieved_on") > F.col("_seen")))
    return newest.join(known, F.col("id").eqNullSafe(F.col("_id")), "left").where(
        F.col("_known").isNull() | newer).drop("_id", "_seen", "_known")


def _fold_in_changes(spark: SparkSession, scores: CurrentTable, days: DailyState) -> None:
    """Bring the daily totals up to date with every stored increment of the scores."""
    _, increments = scores.increments()
    for path in increments:
        if not days.has_tag(path):
            changed = spark.read.parquet(path)
            lost = changed.select(*[F.col(f"old_{c}").alias(c) for c in FLAGS])
            days.add(total_changes(changed.where("pos is not null"), lost.where("pos is not null")), path)


def take_in_crawl(spark: SparkSession, batch: DataFrame, submissions: DataFrame,
                  models: TrainedModels, folder: str) -> DataFrame:
    """Update the tables below ``folder`` with a crawl; returns the new daily report.

    The report has ``date, comments, Positive, Negative``. Only comments that
    are new or newer than the stored version are cleaned and scored. A comment
    whose new version is not to be scored (sarcasm, a quote, no story) keeps a
    row without flags, and its old version leaves the report. Taking in a crawl
    again changes nothing, so a run that stopped can be repeated. Crawls are
    taken in one after another, not side by side.
    """
    comments, scores = CurrentTable(spark, f"{folder}/comments"), CurrentTable(spark, f"{folder}/scores")
    days = DailyState(spark, f"{folder}/days")
    _fold_in_changes(spark, scores, days)  # left over from a run that stopped
    comments.upsert(batch)
    attempt = f"{folder}/changed/{uuid.uuid4().hex}"
    write_parquet(_newer_than_stored(latest_versions(batch), scores), attempt)
    changed = spark.read.parquet(attempt)

    flags = score_joined(joined_for_scoring(changed, submissions), models).select("comment_id", "pos", "neg")
    scores.upsert(changed.select("id", "retrieved_on", "created_utc", *[f"old_{c}" for c in FLAGS]).join(
        flags, F.col("id").eqNullSafe(F.col("comment_id")), "left").drop("comment_id"))
    _fold_in_changes(spark, scores, days)
    for table in (comments, scores):
        if len(table.increments()[1]) >= MOST_INCREMENTS:
            table.compact()

    report = f"{folder}/reports/{uuid.uuid4().hex}"
    write_parquet(days.totals().select(
        "date", F.col("rows").alias("comments"), (F.col("pos_sum") / F.col("rows")).alias("Positive"),
        (F.col("neg_sum") / F.col("rows")).alias("Negative")), report)
    return spark.read.parquet(report)
