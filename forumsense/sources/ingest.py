"""Ingest checks: read inputs with declared schemas and quarantine bad rows.

Each check returns the accepted rows and writes the rejected ones, with a
reason, to a quarantine table, so nothing is silently lost: accepted plus
quarantined rows always equal the input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.schemas import COMMENTS, HAND_LABELS, REGIONS, SUBMISSIONS, US_REGIONS
from forumsense.sources.files import literal_table, read_table

# Comment columns that the sentiment jobs cannot do without, in checking order.
REQUIRED_COMMENT_COLUMNS = ("id", "link_id", "created_utc", "body")
# Label codes: positive, negative, neither.
LABEL_CODES = ("1", "-1", "0")


def read_comments(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, COMMENTS, fmt)


def read_submissions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, SUBMISSIONS, fmt)


def read_hand_labels(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Hand labels bound by column name, all strings, untrimmed."""
    df = read_table(spark, path, None, fmt)
    return df.select([F.col(f"`{f.name}`").cast("string").alias(f.name)
                      for f in HAND_LABELS.fields])


def read_regions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, REGIONS, fmt)


def default_regions(spark: SparkSession) -> DataFrame:
    """The built-in region list (50 states and DC) as a one-column ``value`` table."""
    return literal_table(spark, [(r,) for r in US_REGIONS], REGIONS)


def comment_problem(cols=REQUIRED_COMMENT_COLUMNS):
    """The reason a comment row is unusable: the first NULL required column."""
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        reason = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(reason)
    return reason


def check_comments(comments: DataFrame, quarantine_path: str) -> DataFrame:
    """Usable comments; the others go to ``quarantine_path`` with a ``reason``.

    Values are not otherwise judged, and repeats and re-crawls are kept.
    """
    flagged = comments.withColumn("reason", comment_problem())
    flagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    return flagged.where(F.col("reason").isNull()).drop("reason")


def check_submissions(submissions: DataFrame, quarantine_path: str) -> DataFrame:
    """Stories whose id is a unique key; NULL and repeated ids are quarantined.

    Every row of a repeated id is rejected, since none of them can be trusted
    as the story. Repeats are found with one count per id (map-side
    pre-aggregated) joined back; NULL ids are set aside before that, so they
    never pile up in one task.
    """
    null_ids = submissions.where(F.col("id").isNull()).withColumn("reason", F.lit("null id"))
    keyed = submissions.where(F.col("id").isNotNull())
    repeated = (keyed.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("id", F.lit("repeated id").alias("reason")))
    flagged = keyed.join(repeated, "id", "left").select(*submissions.columns, "reason")
    bad = null_ids.select(*submissions.columns, "reason").unionByName(
        flagged.where(F.col("reason").isNotNull()))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return flagged.where(F.col("reason").isNull()).select(*submissions.columns)


def check_hand_labels(labels: DataFrame, quarantine_path: str) -> DataFrame:
    """All label rows with ``valid``; rows with an unknown code are also quarantined.

    Invalid rows stay in the output, because training treats them as neither
    positive nor negative.
    """
    flagged = labels.withColumn(
        "valid", F.coalesce(F.col("labeldjt").isin(*LABEL_CODES), F.lit(False)))
    flagged.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_path)
    return flagged
