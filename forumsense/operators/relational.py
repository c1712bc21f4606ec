"""Joins, filters, repeatable samples and version handling over comment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.functions.columns import SAMPLE_SALT, label_indicator, strip_id_prefix, unit_hash
from forumsense.operators.sizing import broadcast_if_small, fits_broadcast

# Polarity names, the label code that marks each, in output order.
POLARITIES = (("positive", "1"), ("negative", "-1"))
JOINED_COLUMNS = ["comment_id", "link_id", "created_utc", "body", "author_flair_text",
                  "comment_score", "submission_id", "title", "submission_score"]
# Comments of one story that a single task of a stream should hold.
COMMENTS_PER_TASK = 100_000


def join_labels(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Comments with their hand labels: ``id, body, labeldjt``.

    Inner equi-join on ``id = Input_id`` compared exactly. Every matching pair
    is a row: two crawled versions and two label rows give four rows.
    """
    c = comments.select("id", "body")
    lab = labels.select("Input_id", "labeldjt")
    return c.join(lab, c["id"] == lab["Input_id"], "inner").select("id", "body", "labeldjt")


def labelled_rows(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """The training corpus: ``join_labels`` without rows whose body is NULL."""
    return join_labels(comments.where(F.col("body").isNotNull()), labels)


def project_comments(comments: DataFrame) -> DataFrame:
    """Comment fields renamed so they never clash with story fields."""
    return comments.select(
        F.col("id").alias("comment_id"),
        strip_id_prefix("link_id").alias("link_id"),
        "created_utc", "body", "author_flair_text",
        F.col("score").alias("comment_score"))


def project_submissions(submissions: DataFrame) -> DataFrame:
    return submissions.select(F.col("id").alias("submission_id"), "title",
                              F.col("score").alias("submission_score"))


def join_submissions(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with its story's title and score.

    The story id is the comment's ``link_id`` without its 3-character prefix;
    NULL or too-short link ids and stories that are absent drop out. Spark
    picks the join strategy from measured sizes; a story holding a large
    share of all comments is split across tasks by adaptive skew handling.
    """
    c = project_comments(comments)
    s = project_submissions(submissions)
    return c.join(s, c["link_id"] == s["submission_id"], "inner").select(*JOINED_COLUMNS)


def busy_stories(comments: DataFrame, per_task: int = COMMENTS_PER_TASK) -> DataFrame:
    """``story, parts`` of the stories with more than ``per_task`` rows in ``comments``.

    There are fewer of them than rows of ``comments`` divided by ``per_task``.
    """
    return comments.groupBy(strip_id_prefix("link_id").alias("story")).agg(
        F.ceil(F.count(F.lit(1)) / per_task).cast("int").alias("parts")).where("story is not null and parts > 1")


def join_busy_submissions(comments: DataFrame, submissions: DataFrame,
                          per_task: int = COMMENTS_PER_TASK) -> DataFrame:
    """``join_submissions`` with the comments of busy stories dealt out over several tasks.

    For batches of a stream, where Spark does not split a skewed key by itself.
    Busy stories are found by counting ``comments``, which is read twice, so
    persist it if that is dear. A busy story is repeated once per part, and each
    of its comments looks in one part.
    """
    busy = F.broadcast(busy_stories(comments, per_task))
    parts = F.coalesce("parts", F.lit(1))
    c = (project_comments(comments).join(busy, F.col("link_id") == F.col("story"), "left")
         .select("*", F.pmod(F.xxhash64("comment_id", "created_utc", "body"), parts).cast("int").alias("_part"))
         .drop("story", "parts"))
    s = (project_submissions(submissions).join(busy, F.col("submission_id") == F.col("story"), "left")
         .select("submission_id", "title", "submission_score",
                 F.explode(F.sequence(F.lit(0), parts - 1)).alias("_story_part")))
    return c.join(s, (F.col("link_id") == F.col("submission_id")) & (F.col("_part") == F.col("_story_part"))
                  ).select(*JOINED_COLUMNS)


def drop_sarcasm_and_quotes(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Drop bodies containing ``/s`` anywhere or starting with ``&gt;`` (and NULL).

    Case-sensitive and untrimmed, so ``/S`` and a leading ``>`` stay, while
    ``r/science`` goes.
    """
    body = F.col(text_col)
    return df.where(body.isNotNull() & ~body.contains("/s") & ~body.startswith("&gt;"))


def restrict_to_regions(df: DataFrame, regions: DataFrame, key: str = "author_flair_text",
                        out: str = "state") -> DataFrame:
    """Keep rows whose ``key`` equals a region name exactly, renamed to ``out``.

    The region list is a small table (51 names), so after a size check it is
    broadcast and the filter runs map-side: free-text flairs are never
    shuffled. A region table beyond the broadcast limit is joined normally.
    """
    names = broadcast_if_small(regions.select(F.col("value").alias("_region")).distinct())
    kept = df.join(names, df[key] == names["_region"], "left_semi")
    return kept.withColumnRenamed(key, out)


def filter_flagged(scored: DataFrame, flag: str) -> DataFrame:
    """Rows whose 0/1 flag column (``pos`` or ``neg``) is 1."""
    return scored.where(F.col(flag) == F.lit(1))


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL in any of ``cols``."""
    return df.na.drop(subset=cols)


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.02,
                  salt: str = SAMPLE_SALT) -> DataFrame:
    """A repeatable Bernoulli sample of keys: keep rows with ``h(key) < fraction``.

    A plain filter, so it is pushed below joins; all rows of one key are kept
    or dropped together, and a smaller fraction's sample is contained in a
    larger one's.
    """
    return df.where(unit_hash(key, salt) < F.lit(float(fraction)))


def polarity_labels(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add ``positive`` (label exactly '1') and ``negative`` (exactly '-1') as 0/1."""
    return (labels.withColumn("positive", label_indicator(label_col, "1"))
                  .withColumn("negative", label_indicator(label_col, "-1")))


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample for tables without a key to hash.

    Repeatable for the same input partitioning only; prefer ``sample_by_key``
    whenever rows have an id.
    """
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def split_rows(df: DataFrame, weights=(0.5, 0.5), seed: int = 42) -> list[DataFrame]:
    """A seeded random split for tables without a key to hash (``randomSplit``)."""
    return df.randomSplit(list(weights), seed=seed)


def per_polarity(rows: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """One row per input row and polarity, with its 0/1 ``label``.

    A lateral explode of the two (polarity, code) pairs, so both polarities
    come from one scan of the input.
    """
    pairs = F.array(*[F.struct(F.lit(p).alias("polarity"), F.lit(code).alias("code"))
                      for p, code in POLARITIES])
    exploded = rows.withColumn("_p", F.explode(pairs))
    label = F.coalesce((F.col(label_col) == F.col("_p.code")).cast("int"), F.lit(0))
    return (exploded.withColumn("polarity", F.col("_p.polarity"))
                    .withColumn("label", label)
                    .drop("_p"))


def split_labelled_rows(rows: DataFrame, train_fraction: float = 0.5) -> DataFrame:
    """Per polarity, mark each labelled row 'train' or 'test' in column ``half``.

    The draw hashes ``'split-' + polarity + ':' + id``, so the two classifiers
    get independent splits and every repeat of an id shares its half.
    """
    salt = F.concat(F.lit("split-"), F.col("polarity"), F.lit(":"))
    h = unit_hash("id", salt)
    return per_polarity(rows).withColumn(
        "half", F.when(h < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test")))


def latest_versions(comments: DataFrame, key: str = "id",
                    version: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A single aggregation keeps the max of a struct led by the version, so it
    shuffles once by key with map-side pre-aggregation (duplicates and older
    versions collapse before the shuffle). Rows equal in key and version are
    identical, so the winner is unique.
    """
    cols = [c for c in comments.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in cols]))
    out = comments.groupBy(key).agg(best.alias("_best"))
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in [version] + cols]) \
              .select(*comments.columns)


def merge_versions(current: DataFrame, increment: DataFrame, key: str = "id",
                   version: str = "retrieved_on") -> DataFrame:
    """Upsert ``increment`` into ``current`` (one row per key) by key.

    A row replaces the stored one only when its version is greater; new keys
    are inserted and nothing is deleted. Merging the same increment again
    gives the same table.

    Only keys present in the increment can change. When their ids fit the
    broadcast limit, rows of untouched keys pass through a map-side anti-join
    and only the touched keys' stored rows and the increment are aggregated,
    so the stored table is never shuffled. A larger increment is merged with
    one aggregation of the union, which shuffles the stored table once.
    """
    inc = increment.select(*current.columns)
    keys = inc.select(key).distinct()
    if not fits_broadcast(keys):
        return latest_versions(current.unionByName(inc), key, version)
    keys = F.broadcast(keys)
    untouched = current.join(keys, key, "left_anti")
    touched = current.join(keys, key, "left_semi")
    return untouched.unionByName(latest_versions(touched.unionByName(inc), key, version))

