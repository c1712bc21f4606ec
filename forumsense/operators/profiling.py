"""Data-quality profiles of the inputs: labels, flairs and orphaned comments.

They answer what the exact-match rules of the sentiment job silently lose:
dirty label codes, disagreeing annotators, label ids that miss their comment,
comments whose story is absent, flairs that are no exact region name, and
readable bodies that a later crawl blanked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.functions.columns import strip_id_prefix
from forumsense.operators.sizing import broadcast_if_small


def label_distribution(labels: DataFrame) -> DataFrame:
    """``label_value, rows, distinct_ids`` per raw label value (NULL is one group)."""
    return labels.groupBy(F.col("labeldjt").alias("label_value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("Input_id").alias("distinct_ids"))


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Ids labelled with two or more different non-NULL values.

    ``label_values`` is sorted by code point; ``rows`` counts every label row
    of the id, NULL labels included. ``collect_set`` is de-duplicated map-side,
    so even an id with very many label rows carries only its few distinct
    values through the shuffle.
    """
    grouped = labels.groupBy("Input_id").agg(
        F.sort_array(F.collect_set("labeldjt")).alias("label_values"),
        F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.size("label_values") >= 2)


def label_join_coverage(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """How many label rows reach a comment: classes 'matched', 'near' and 'missing'.

    'near' means the id matches only after trimming and lower-casing it.
    Only the candidate ids (exact and normalised label ids) are looked up in
    the comments, with a semi-join, so the comment table is never grouped.
    """
    lab = labels.select("Input_id", F.lower(F.trim("Input_id")).alias("_norm"))
    candidates = (lab.select(F.col("Input_id").alias("cand"))
                  .union(lab.select(F.col("_norm").alias("cand")))
                  .where(F.col("cand").isNotNull()).distinct())
    ids = comments.select(F.col("id").alias("cand"))
    found = ids.join(candidates, "cand", "left_semi").distinct()
    exact = found.select(F.col("cand").alias("Input_id"), F.lit(True).alias("_exact"))
    near = found.select(F.col("cand").alias("_norm"), F.lit(True).alias("_near"))
    classed = (lab.join(exact, "Input_id", "left").join(near, "_norm", "left")
               .withColumn("class", F.when(F.col("_exact"), F.lit("matched"))
                                     .when(F.col("_near"), F.lit("near"))
                                     .otherwise(F.lit("missing"))))
    return classed.groupBy("class").agg(F.count(F.lit(1)).alias("label_rows"),
                                        F.countDistinct("Input_id").alias("distinct_ids"))


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments whose story is unreachable, per raw ``link_id`` (NULL is one group)."""
    stories = submissions.select(F.col("id").alias("_sid"))
    c = comments.select("id", "link_id", strip_id_prefix("link_id").alias("_story"))
    orphans = c.join(stories, c["_story"] == stories["_sid"], "left_anti")
    return orphans.groupBy("link_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.countDistinct("id").alias("comment_ids"))


def flair_values_outside_regions(comments: DataFrame, regions: DataFrame) -> DataFrame:
    """Flair values equal to no region name: ``flair, rows, trimmed_case_match``.

    ``trimmed_case_match`` tells whether the value would match once trimmed
    and compared case-insensitively, i.e. what the exact rule loses.
    """
    names = broadcast_if_small(regions.select(F.col("value").alias("_region")).distinct())
    outside = comments.select(F.col("author_flair_text").alias("flair")) \
        .join(names, F.col("flair") == names["_region"], "left_anti")
    counted = outside.groupBy("flair").agg(F.count(F.lit(1)).alias("rows"))
    folded = broadcast_if_small(regions.select(F.lower(F.trim("value")).alias("_folded")).distinct())
    flagged = counted.join(folded, F.lower(F.trim("flair")) == folded["_folded"], "left")
    return flagged.select("flair", "rows", F.col("_folded").isNotNull().alias("trimmed_case_match"))


# Bodies that mean the text is gone.
GONE_BODIES = ("[deleted]", "[removed]")


def stale_recrawl_bodies(comments: DataFrame) -> DataFrame:
    """Per story, comments whose latest crawl lost a body an earlier crawl still had.

    ``story_id, comments, rows``: comment ids whose newest version's body is
    ``[deleted]`` or ``[removed]`` while some older version has real text,
    and how many crawled rows those ids have. One aggregation per id (the
    newest version as the max of a struct, plus a flag for any readable
    version), then a count per story.
    """
    readable = F.col("body").isNotNull() & ~F.col("body").isin(*GONE_BODIES)
    per_id = comments.groupBy("id").agg(
        F.max(F.struct("retrieved_on", "body", "link_id")).alias("_latest"),
        F.max(readable.cast("int")).alias("_had_text"),
        F.count(F.lit(1)).alias("_rows"))
    lost = per_id.where(F.col("_latest.body").isin(*GONE_BODIES) & (F.col("_had_text") == 1))
    return lost.groupBy(strip_id_prefix(F.col("_latest.link_id")).alias("story_id")).agg(
        F.count(F.lit(1)).alias("comments"), F.sum("_rows").alias("rows"))
