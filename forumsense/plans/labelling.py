"""Hand labels over time: what to label next, and models that new labels may replace.

A store folder holds the labelled comments in batches, one folder per set of
models, and per polarity a record of the models in use. New models only come
into use where they do better on held-out comments.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumsense.operators import model as M
from forumsense.operators.relational import POLARITIES, labelled_rows, split_labelled_rows
from forumsense.operators.terms import WITHDRAWN
from forumsense.plans import scoring
from forumsense.plans.training import TrainedModels
from forumsense.sources.batch_table import BatchTable
from forumsense.sources.files import write_parquet
from forumsense.sources.markers import newest_target, write_marker

TO_LABEL = 500
COMPARED = "polarity string, model string, train_rows bigint, test_rows bigint, auc double, in_use boolean"


def comments_to_label(current: DataFrame, submissions: DataFrame, labels: DataFrame, models: TrainedModels,
                      k: int = TO_LABEL) -> DataFrame:
    """Per polarity, the ``k`` comments whose probability is closest to the flag threshold.

    Labelled, empty and withdrawn comments are left out. Of equal texts only
    the comment with the least id is listed, and only that one is scored.
    ``current`` holds one row per comment.
    """
    readable = scoring.joined_for_scoring(current.where(~F.col("body").isin("", *WITHDRAWN)), submissions, spread=False)
    unlabelled = readable.join(labels.select(F.col("Input_id").alias("comment_id")), "comment_id", "left_anti")
    texts = unlabelled.groupBy("body").agg(F.min(F.struct("comment_id", "title")).alias("first")).select("first.*", "body")
    sides = F.array(*[F.struct(F.lit(polarity).alias("polarity"), F.col(p).alias("probability"),
                               F.abs(F.col(p) - M.THRESHOLDS[polarity]).alias("distance"))
                      for (polarity, _), p in zip(POLARITIES, ("p_pos", "p_neg"))])
    rated = scoring.score_joined(texts, models).select("comment_id", "title", "body", F.inline_outer(sides))
    closest = Window.partitionBy("polarity").orderBy("distance", "comment_id")
    return rated.withColumn("position", F.row_number().over(closest)).where(F.col("position") <= k).select(
        "polarity", "position", "comment_id", "title", "body", "probability")


def _fit_into(spark: SparkSession, terms: DataFrame, folder: str) -> None:
    """Store a vocabulary, a classifier per polarity that has rows to learn from, and their numbers."""
    counts = {}
    if not terms.isEmpty():
        vocabulary = M.fit_vocabulary(terms)
        vocabulary.save(f"{folder}/vocabulary")
        train = M.training_rows(terms, vocabulary).where("half = 'train'").persist()
        counts = {r["polarity"]: r["count"] for r in train.groupBy("polarity").count().collect()}
        for polarity in counts:
            M.fit_classifier(train.where(F.col("polarity") == polarity)).save(f"{folder}/{polarity}")
        train.unpersist()
    rows = [(polarity, counts.get(polarity, 0)) for polarity, _ in POLARITIES]
    write_parquet(spark.createDataFrame(rows, "polarity string, train_rows bigint").coalesce(1), f"{folder}/train_rows")


def _train_rows(spark: SparkSession, folder: str | None, polarity: str) -> int:
    if folder is None:
        return 0
    return spark.read.parquet(f"{folder}/train_rows").where(F.col("polarity") == polarity).first()["train_rows"]


def _probability(df: DataFrame, folder: str, polarity: str, out: str) -> DataFrame:
    vector = M.vectorize(df, CountVectorizerModel.load(f"{folder}/vocabulary"), "_terms")
    return M.probability(vector, LogisticRegressionModel.load(f"{folder}/{polarity}"), out, "_terms").drop("_terms")


def models_in_use(spark: SparkSession, store: str) -> dict[str, str | None]:
    """Per polarity, the folder of the models in use; None before the first labels."""
    return {polarity: newest_target(spark, f"{store}/in_use/{polarity}") for polarity, _ in POLARITIES}


def probabilities(df: DataFrame, store: str) -> DataFrame:
    """Add ``p_positive`` and ``p_negative`` by the models in use to rows with ``ngrams``; NULL without a model."""
    spark = df.sparkSession
    for polarity, folder in models_in_use(spark, store).items():
        usable = _train_rows(spark, folder, polarity) > 0
        df = (_probability(df, folder, polarity, f"p_{polarity}") if usable
              else df.withColumn(f"p_{polarity}", F.lit(None).cast("double")))
    return df


def take_in_labels(spark: SparkSession, comments: DataFrame, labels: DataFrame, store: str, tag: str) -> DataFrame:
    """Add a batch of hand labels, train on all labels so far, and keep the better models in use.

    Returns per polarity a row for the models in use so far ('current') and one
    for the new ones ('candidate'), both judged on the held-out rows of all
    labels: ``polarity, model, train_rows, test_rows, auc, in_use``. Equal
    quality keeps the current models; the first batch has none to compare with.
    A batch sent again under its ``tag`` is not added twice. Texts are cleaned
    once, when their labels arrive, so labels must come after their comments.
    """
    labelled = BatchTable(spark, f"{store}/labelled")
    labelled.append(M.labelled_terms(labelled_rows(comments, labels)).select("id", "labeldjt", "ngrams"), tag)
    terms = labelled.read()
    current = models_in_use(spark, store)
    candidate = f"{store}/models/{uuid.uuid4().hex}"
    _fit_into(spark, terms, candidate)
    test = split_labelled_rows(terms).where("half = 'test'").persist()
    out = []
    for polarity, _ in POLARITIES:
        held_out = test.where(F.col("polarity") == polarity)
        n = held_out.count()
        found = []
        for name, folder in (("current", current[polarity]), ("candidate", candidate)):
            rows = _train_rows(spark, folder, polarity)
            auc = M.area_under_roc(_probability(held_out, folder, polarity, "p"), "p") if rows and n else None
            found.append((polarity, name, rows, n, auc))
        old, new = (-1.0 if f[4] is None else f[4] for f in found)
        better = current[polarity] is None or new > old
        if better:
            write_marker(spark, f"{store}/in_use/{polarity}", candidate, tag)
        out += [(*found[0], not better), (*found[1], better)]
    test.unpersist()
    return spark.createDataFrame(out, COMPARED)
