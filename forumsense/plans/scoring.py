"""Score comments with the stored classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumsense.operators.corpus import add_ngrams
from forumsense.operators.corpus import spread as spread_rows
from forumsense.operators.known_terms import score_texts
from forumsense.operators.model import add_flags, score_rows
from forumsense.operators.relational import (drop_sarcasm_and_quotes, join_submissions,
                                             sample_by_key)
from forumsense.plans.training import TrainedModels
from forumsense.sources.stages import fingerprint, load_or_compute

SCORED_COLUMNS = ["comment_id", "link_id", "created_utc", "body", "author_flair_text",
                  "comment_score", "submission_id", "title", "submission_score", "ngrams",
                  "pos", "neg"]


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before heavy text work when they sit in few partitions.

    A large input split into many files already has enough partitions and
    is left alone; a table stored as a handful of row groups would otherwise
    be cleaned by a handful of tasks. Call it on a scan with filters and
    projections only: the partition count of such a plan is known without
    running anything.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return spread_rows(df, want)
    return df


def joined_for_scoring(comments: DataFrame, submissions: DataFrame,
                       fraction: float | None = None, spread: bool = True,
                       join: Callable[[DataFrame, DataFrame], DataFrame] = join_submissions) -> DataFrame:
    """Comments joined to their stories, sarcasm and quotes dropped, optionally sampled.

    The sample (a hash of the comment id) and the body filter are plain
    filters on the comment side, so they run at the scan, before the join.
    The filtered comments are spread over the cluster there, if the scan is
    narrow, so the heavy text work after the join uses every core; without text
    work to follow, turn ``spread`` off. ``join`` may be another way to the same rows.
    """
    c = comments if fraction is None else sample_by_key(comments, "id", fraction)
    kept = drop_sarcasm_and_quotes(c)
    return join(spread_if_narrow(kept) if spread else kept, submissions)


def score_joined(joined: DataFrame, models: TrainedModels) -> DataFrame:
    """Both class-1 probabilities and both flags for joined comments."""
    return add_flags(score_texts(joined, models.vocabulary, models.positive, models.negative))


def score_comment_sample(spark: SparkSession, comments: DataFrame, submissions: DataFrame,
                         models: TrainedModels, store_dir: str, fraction: float = 0.02,
                         source_key: str = "") -> tuple[DataFrame, bool]:
    """The stored scored sample (``SCORED_COLUMNS``), computed once and reused on rerun."""
    fp = fingerprint(source=source_key, fraction=fraction, models=models.folder)

    def build() -> DataFrame:
        sample = add_ngrams(joined_for_scoring(comments, submissions, fraction))  # stored with its terms
        return score_rows(sample, models.vocabulary, models.positive, models.negative).select(*SCORED_COLUMNS)

    return load_or_compute(spark, store_dir, build, fp)
