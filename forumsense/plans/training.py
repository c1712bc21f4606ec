"""Train, store and reload the vocabulary and the two sentiment classifiers.

One training run writes, into its own attempt folder of a resumable stage:

* ``labelled``  -- labelled comments with their terms (lineage cut here),
* ``vocabulary`` -- the fitted ``CountVectorizerModel``,
* ``training``  -- both polarities' training tables (``label, features`` with
  their half and fold), partitioned by polarity,
* ``models/positive``, ``models/negative`` -- the refitted classifiers,
* ``held_out/positive``, ``held_out/negative`` -- the test halves with the
  probabilities that the classifiers gave before they were stored,
* ``folds`` and ``summary`` -- cross-validation results.

A rerun with the same inputs and parameters reloads everything instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.operators import model as M
from forumsense.operators.corpus import add_ngrams
from forumsense.operators.relational import (POLARITIES, join_submissions, labelled_rows,
                                             split_labelled_rows)
from forumsense.session import fresh_dir
from forumsense.sources.files import write_parquet
from forumsense.sources.stages import fingerprint, load_or_run

FOLD_SCHEMA = "polarity string, reg_param double, fold int, fold_rows bigint, auc double"
SUMMARY_SCHEMA = ("polarity string, labelled_rows bigint, label_ones bigint, "
                  "vocabulary_size bigint, reg_param double, cv_auc double")


@dataclass
class TrainedModels:
    folder: str
    vocabulary: CountVectorizerModel
    positive: LogisticRegressionModel
    negative: LogisticRegressionModel
    reused: bool

    def classifier(self, polarity: str) -> LogisticRegressionModel:
        return self.positive if polarity == "positive" else self.negative

    def training(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/training")

    def labelled(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/labelled")

    def held_out(self, spark: SparkSession, polarity: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/held_out/{polarity}")

    def folds(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/folds")

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/summary")


def load_models(folder: str, reused: bool = True) -> TrainedModels:
    """Reload a finished training run (for example in a later session)."""
    return TrainedModels(folder,
                         CountVectorizerModel.load(f"{folder}/vocabulary"),
                         LogisticRegressionModel.load(f"{folder}/models/positive"),
                         LogisticRegressionModel.load(f"{folder}/models/negative"),
                         reused)


def _train_into(spark: SparkSession, folder: str, comments: DataFrame, labels: DataFrame,
                reg_params, folds: int, max_iter: int, vocab_size: int, min_df: float) -> None:
    labelled = labelled_rows(comments, labels)
    write_parquet(M.labelled_terms(labelled).select(
        F.monotonically_increasing_id().alias("row_id"), "id", "labeldjt", "ngrams"), f"{folder}/labelled")
    terms = spark.read.parquet(f"{folder}/labelled")

    vocabulary = M.fit_vocabulary(terms, size=vocab_size, min_df=min_df)
    vocabulary.save(f"{folder}/vocabulary")

    (M.training_rows(terms, vocabulary, folds)
         .write.mode("errorifexists").partitionBy("polarity").parquet(f"{folder}/training"))
    training = spark.read.parquet(f"{folder}/training")

    counts = {r["polarity"]: r for r in training.groupBy("polarity").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).collect()}
    def train_one(polarity: str):
        train = M.gather_few(
            training.where((F.col("polarity") == polarity) & (F.col("half") == "train"))).cache()
        results = M.cross_validate(train, polarity, reg_params, folds, max_iter)
        chosen = M.choose_reg_param(results, reg_params)
        fitted = M.fit_classifier(train, chosen, max_iter)
        fitted.save(f"{folder}/models/{polarity}")
        train.unpersist()
        test = training.where((F.col("polarity") == polarity) & (F.col("half") == "test"))
        write_parquet(M.probability(test, fitted, "p").select("id", "label", "features", "p"),
                      f"{folder}/held_out/{polarity}")
        return results, chosen

    # The two classifiers are independent, so they are trained side by side.
    with ThreadPoolExecutor(max_workers=len(POLARITIES)) as pool:
        done = {p: pool.submit(train_one, p) for p, _code in POLARITIES}
    fold_rows, summary = [], []
    for polarity, _code in POLARITIES:
        results, chosen = done[polarity].result()
        fold_rows += [(x.polarity, x.reg_param, x.fold, x.fold_rows, x.auc) for x in results]
        c = counts.get(polarity)
        summary.append((polarity, int(c["n"]) if c else 0, int(c["ones"] or 0) if c else 0,
                        len(vocabulary.vocabulary), float(chosen), M.mean_auc(results, chosen)))
    spark.createDataFrame(fold_rows, FOLD_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").parquet(f"{folder}/folds")
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").parquet(f"{folder}/summary")


def train_sentiment_models(spark: SparkSession, comments: DataFrame, labels: DataFrame,
                           store_dir: str, source_key: str = "", reg_params=(M.REG_PARAM,),
                           folds: int = M.FOLDS, max_iter: int = M.MAX_ITER,
                           vocab_size: int = M.VOCABULARY_SIZE,
                           min_df: float = 1.0) -> TrainedModels:
    """Train (or reuse) the vocabulary and both classifiers stored under ``store_dir``.

    ``source_key`` identifies the inputs; together with the parameters it
    decides whether a stored run can be reused.
    """
    fp = fingerprint(source=source_key, reg_params=list(reg_params), folds=folds,
                     max_iter=max_iter, vocab_size=vocab_size, min_df=min_df)
    folder, reused = load_or_run(
        spark, store_dir,
        lambda f: _train_into(spark, f, comments, labels, reg_params, folds, max_iter,
                              vocab_size, min_df),
        fp)
    return load_models(folder, reused)


def compare_score_features(spark: SparkSession, comments: DataFrame, submissions: DataFrame,
                           labels: DataFrame, vocabulary: CountVectorizerModel) -> DataFrame:
    """Whether a score helps the classifiers: ``polarity, features, train_rows, test_rows, auc, gain``.

    All feature sets learn from and are judged on the same labelled comments,
    those with a story and a score. Scores are log-scaled; a NULL story score
    counts as 0.
    """
    usable = join_submissions(comments.where("body is not null and score is not null"), submissions)
    labelled = usable.join(labels, F.col("comment_id") == F.col("Input_id")).select(
        F.col("comment_id").alias("id"), "body", "labeldjt",
        *[(F.signum(s) * F.log1p(F.abs(s))).alias(name) for name in ("submission_score", "comment_score")
          for s in [F.coalesce(name, F.lit(0)).cast("double")]])
    folder = fresh_dir(spark, "score-features")
    write_parquet(split_labelled_rows(M.vectorize(add_ngrams(labelled), vocabulary, "terms")).select(
        "polarity", "label", "half", "terms", "submission_score", "comment_score"), folder)
    rows = spark.read.parquet(folder)
    out = []
    for polarity, _code in POLARITIES:
        plain = None
        for extra in ([], ["submission_score"], ["comment_score"]):
            ready = M.gather_few(VectorAssembler(inputCols=["terms", *extra], outputCol="features").transform(
                rows.where(F.col("polarity") == polarity)).select("label", "half", "features")).cache()
            train, test = ready.where("half = 'train'"), ready.where("half = 'test'")
            n = train.count()
            auc = M.area_under_roc(M.probability(test, M.fit_classifier(train), "p"), "p") if n else None
            plain = plain if extra else auc
            out.append((polarity, "+".join(["terms", *extra]), n, test.count(), auc,
                        None if auc is None or plain is None else auc - plain))
            ready.unpersist()
    return spark.createDataFrame(out, "polarity string, features string, train_rows bigint, "
                                      "test_rows bigint, auc double, gain double")
