"""Which authors the discussion answers most, where influential authors' answers weigh more.

An author hands 85% of their influence on to those they answer, in proportion
to the number of answers; the rest, and all influence of authors who answer
nobody, goes to everyone alike. Influence adds up to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.operators.authors import GONE
from forumsense.session import fresh_dir
from forumsense.sources.files import write_parquet

HANDED_ON = 0.85
# Steps that run as one job before their values are stored and compared.
STEPS_PER_ROUND = 6
# Largest change of a value within a round, as a share of it, at which the values count as settled.
SETTLED = 1e-10


def answers_between(comments: DataFrame) -> DataFrame:
    """``author, answered, answers``: how often each author answered another.

    ``comments`` holds one row per comment. Answers are counted per comment and
    author before the join, so a comment with very many answers is joined once
    per author.
    """
    known = comments.where(F.col("author").isNotNull() & (F.col("author") != GONE))
    given = known.where(F.col("parent_id").startswith("t1_")).groupBy(
        F.substring("parent_id", 4, 1 << 30).alias("id"), "author").agg(F.count(F.lit(1)).alias("n"))
    written = known.select("id", F.col("author").alias("answered"))
    return given.join(written, "id").where("author <> answered").groupBy("author", "answered").agg(
        F.sum("n").alias("answers"))


def _step(links: DataFrame, values: DataFrame | None) -> DataFrame:
    """The next ``author, value`` of all answered authors; whoever is not in ``values`` has 1."""
    if values is None:
        handed, value = links, F.lit(1.0)
    else:
        handed, value = links.join(values.select("author", "value"), "author", "left"), F.coalesce("value", F.lit(1.0))
    return handed.groupBy(F.col("answered").alias("author")).agg(
        (1 + HANDED_ON * F.sum(F.col("share") * value)).alias("value"))


def _leap(values: DataFrame) -> DataFrame:
    """Values as they would end up if all further changes shrank by what is handed on.

    That is how they shrink among authors who only answer each other, which is
    where plain steps take longest. Every second round starts from such values.
    """
    shrinks = HANDED_ON ** STEPS_PER_ROUND
    return values.select("author", (F.col("value") + (F.col("value") - F.col("before")) * shrinks / (1 - shrinks)).alias("value"))


def author_influence(comments: DataFrame, settled: float = SETTLED) -> DataFrame:
    """``author, answers, influence`` of every author, from one row per comment.

    ``answers`` counts the answers received from others. Authors start with the
    value 1, and each step adds to it what others hand on. Dividing by the sum
    at the end spreads the influence of authors who answer nobody over all.
    Only authors who are answered are carried from step to step, by number, since
    every step moves them and names take more room.
    """
    spark = comments.sparkSession
    folder = fresh_dir(spark, "author-influence")
    write_parquet(answers_between(comments), f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    write_parquet(comments.where(F.col("author").isNotNull() & (F.col("author") != GONE)).select("author").distinct()
                  .withColumn("number", F.monotonically_increasing_id()), f"{folder}/authors")
    authors = spark.read.parquet(f"{folder}/authors")
    given = answers.groupBy("author").agg(F.sum("answers").alias("given"))
    shares = answers.join(given, "author").join(authors, "author").select(
        F.col("number").alias("_from"), F.col("answered").alias("author"), (F.col("answers") / F.col("given")).alias("share"))
    # Kept where each author's answers lie together, so that steps only move values.
    links = shares.join(authors, "author").select(
        F.col("_from").alias("author"), F.col("number").alias("answered"), "share").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "author").persist()
    values, rounds, change = None, 0, None
    while change is None or change > settled:
        start = now = _leap(values) if rounds and rounds % 2 == 0 else values
        for _ in range(STEPS_PER_ROUND):
            now = _step(links, now)
        rounds += 1
        before = (now.withColumn("before", F.lit(1.0)) if start is None
                  else now.join(start.select("author", F.col("value").alias("before")), "author"))
        write_parquet(before, f"{folder}/{rounds}")
        values = spark.read.parquet(f"{folder}/{rounds}")
        change = values.agg(F.max(F.abs(F.col("value") / F.col("before") - 1))).first()[0] or 0.0
    links.unpersist()
    received = answers.groupBy(F.col("answered").alias("author")).agg(F.sum("answers").alias("answers"))
    rated = authors.join(received, "author", "left").join(
        values.select(F.col("author").alias("number"), "value"), "number", "left").select(
        "author", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"), F.coalesce("value", F.lit(1.0)).alias("value"))
    total = rated.agg(F.sum("value")).first()[0]
    return rated.select("author", "answers", (F.col("value") / F.lit(total)).alias("influence"))
