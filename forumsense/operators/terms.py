"""Terms that stand out: in the comments of one state, or on one day.

A comment counts once per term. Counts are made before anything is compared, so
a state or a day with very many comments weighs no more than its vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumsense.operators.corpus import add_ngrams

WITHDRAWN = ("[deleted]", "[removed]")
# Comments' worth of the overall share that every state starts with.
PRIOR = 100
DAYS_BEFORE = 7


def comment_terms(comments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``terms`` of comments whose text is there: different terms, without the empty one."""
    readable = comments.where(F.col("body").isNotNull() & ~F.col("body").isin(*WITHDRAWN))
    return add_ngrams(readable.select(*keys, "body")).select(
        *keys, F.array_remove(F.array_distinct("ngrams"), "").alias("terms"))


def _count(terms: DataFrame, key: str) -> DataFrame:
    """``key, term, y``: how many comments of each key have a term.

    An outer explode, because Spark would check the arrays of a plain one in a
    filter before it, and so make all terms twice.
    """
    return terms.select(key, F.explode_outer("terms").alias("term")).where("term is not null").groupBy(
        key, "term").agg(F.count(F.lit(1)).alias("y"))


def _first(ranked: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``key``; every task keeps only its own first rows before they meet."""
    return ranked.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(
        F.col("_rank") <= k).drop("_rank")


def telling_terms(terms: DataFrame, key: str = "state", k: int = 20, prior: float = PRIOR) -> DataFrame:
    """Per ``key``, the ``k`` terms that set its comments apart from all others.

    Terms are ranked by the difference of their log-odds inside and outside,
    in standard deviations. Both sides start from the overall share of a term,
    worth ``prior`` comments, which holds back rare terms. ``terms`` is as from
    ``comment_terms``. Terms that every comment has are left out.
    """
    sizes = terms.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n").alias("all"))  # one row
    counts = _count(terms, key)
    overall = counts.groupBy("term").agg(F.sum("y").alias("with_term"))
    rows = counts.join(overall, "term").join(F.broadcast(sizes.join(F.broadcast(total))), key).where(
        F.col("with_term") < F.col("all"))
    q = F.col("with_term") / F.col("all")
    inside, outside = F.col("y"), F.col("with_term") - F.col("y")
    a, b = inside + prior * q, F.col("n") - inside + prior * (1 - q)
    c, d = outside + prior * q, F.col("all") - F.col("n") - outside + prior * (1 - q)
    odds = F.ln(a / b) - F.ln(c / d)
    rated = rows.select(key, "term", inside.alias("comments"), outside.alias("other_comments"), odds.alias("log_odds"),
                        (odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("weight"))
    return _first(rated, key, [F.desc("weight"), "term"], k)


def trending_terms(terms: DataFrame, k: int = 20, days: int = DAYS_BEFORE) -> DataFrame:
    """Per ``date``, the ``k`` terms whose share of comments rose most over the ``days`` before.

    Returns ``date, term, share, earlier_share, rise``, ties by term. Dates
    without comments in the days before are left out.
    """
    number = F.unix_date("date")
    before = Window.orderBy(number).rangeBetween(-days, -1)  # over one row per day
    sizes = terms.groupBy("date").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "earlier_n", F.sum("n").over(before)).where("earlier_n > 0")
    of_term = Window.partitionBy("term").orderBy(number).rangeBetween(-days, -1)
    share, earlier = F.col("y") / F.col("n"), F.coalesce("earlier_y", F.lit(0)) / F.col("earlier_n")
    rated = _count(terms, "date").withColumn("earlier_y", F.sum("y").over(of_term)).join(sizes, "date").select(
        "date", "term", share.alias("share"), earlier.alias("earlier_share"), (share - earlier).alias("rise"))
    return _first(rated, "date", [F.desc("rise"), "term"], k)
