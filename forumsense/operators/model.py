"""Term vocabulary, term-presence vectors and the two sentiment classifiers.

The vocabulary is learnt once from all labelled comments, before any split,
with MLlib's ``CountVectorizer`` (binary presence, at most 262,144 terms
ranked by total occurrences). Each polarity then gets a binary logistic
regression on the training half of its own split, chosen by 5-fold
cross-validated ROC AUC. Folds and halves are repeatable hashes of the
comment id, so every repeat of an id lands in the same fold and half.

Scoring vectorises each row once and applies both classifiers in sequence
with distinct output columns; a flag is 1 when the class-1 probability is
strictly above the polarity's threshold. That needs rows with their terms;
``forumsense.operators.known_terms`` gives texts the same scores faster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumsense.functions.columns import (FOLD_SALT, NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD,
                                          class_one_probability, exceeds, unit_hash)
from forumsense.operators.corpus import add_ngrams
from forumsense.operators.known_terms import known_terms
from forumsense.operators.relational import POLARITIES, per_polarity, split_labelled_rows
from forumsense.session import fresh_dir
from forumsense.sources.files import write_parquet

VOCABULARY_SIZE = 262144
FOLDS = 5
REG_PARAM = 1.0
MAX_ITER = 10
GRID = (0.01, 0.1, 1.0)
# Rows that one partition holds while a classifier is fitted.
ONE_PARTITION_ROWS = 150_000
THRESHOLDS = {"positive": POSITIVE_THRESHOLD, "negative": NEGATIVE_THRESHOLD}


# ---------------------------------------------------------------- vocabulary

def term_statistics(rows: DataFrame, terms_col: str = "ngrams") -> DataFrame:
    """``term, occurrences, documents`` over all rows (repeats within a row count).

    Two partial-then-final counts keyed by term; both come out hash
    partitioned by term, so their join adds no further shuffle.
    """
    occ = (rows.select(F.explode(terms_col).alias("term"))
           .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences")))
    docs = (rows.select(F.explode(F.array_distinct(terms_col)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("documents")))
    return occ.join(docs, "term")


def fit_vocabulary(rows: DataFrame, terms_col: str = "ngrams", size: int = VOCABULARY_SIZE,
                   min_df: float = 1.0) -> CountVectorizerModel:
    """Learn the binary term-presence vocabulary from ``rows``: the ``size`` terms that occur most.

    ``min_df`` is the least number of rows with a term, or if below 1 their
    share. ``CountVectorizer.fit`` sends the driver up to ``size`` terms from
    every partition, so it only gets to see the terms that are kept, one a row.
    """
    if min_df == 1:  # every term has a row
        counts = rows.select(F.explode(terms_col).alias("term")).groupBy("term").agg(
            F.count(F.lit(1)).alias("occurrences"))
    else:
        least = min_df if min_df > 1 else min_df * rows.count()
        counts = term_statistics(rows, terms_col).where(F.col("documents") >= least)
    folder = fresh_dir(rows.sparkSession, "vocabulary")
    write_parquet(counts.orderBy(F.desc("occurrences"), "term").limit(size).select("term"), folder)
    kept = rows.sparkSession.read.parquet(folder)
    cv = CountVectorizer(inputCol=terms_col, outputCol="features", binary=True, vocabSize=size)
    if min_df == 1 and kept.count() < size:  # all terms are kept
        return cv.fit(rows.select(terms_col))
    seen = rows.select(F.explode(terms_col).alias("term")).join(kept, "term", "left_semi")
    return cv.fit(seen.select(F.array("term").alias(terms_col)))


def vocabulary_table(spark, model: CountVectorizerModel) -> DataFrame:
    """The vocabulary as a table ``term, term_index``.

    Its size is bounded by the vocabulary cap, which is also what MLlib keeps
    on the driver for the model itself.
    """
    terms = model.vocabulary
    return spark.createDataFrame(list(zip(terms, range(len(terms)))),
                                 "term string, term_index int")


def vocabulary_statistics(rows: DataFrame, model: CountVectorizerModel,
                          terms_col: str = "ngrams") -> DataFrame:
    """``term, occurrences, documents`` for the terms the vocabulary kept."""
    vocab = F.broadcast(vocabulary_table(rows.sparkSession, model).select("term"))
    return term_statistics(rows, terms_col).join(vocab, "term", "left_semi")


def vectorize(df: DataFrame, model: CountVectorizerModel, out: str = "features") -> DataFrame:
    """Add a sparse 0/1 presence vector; terms outside the vocabulary are ignored."""
    return model.copy().setOutputCol(out).transform(df)


def present_terms(rows: DataFrame, model: CountVectorizerModel, key: list[str],
                  text_col: str = "body") -> DataFrame:
    """``key..., term``: each distinct vocabulary term present in a row's text.

    An outer explode, because Spark would check the arrays of a plain one in a
    filter before it, and so look all terms up twice.
    """
    known = known_terms(rows.select(*key, text_col), model, text_col)
    return known.select(*key, F.explode_outer("terms").alias("term")).where("term is not null")


# ------------------------------------------------------------- training data

def labelled_terms(labelled: DataFrame) -> DataFrame:
    """Labelled rows (``id, body, labeldjt``) with their ``ngrams``."""
    return add_ngrams(labelled)


def training_rows(terms: DataFrame, model: CountVectorizerModel, folds: int = FOLDS) -> DataFrame:
    """``id, polarity, label, half, fold, features``: both polarities' training data.

    ``terms`` holds ``id, labeldjt, ngrams``. ``half`` is the per-polarity
    train/test split; ``fold`` is the cross-validation fold of the id.
    """
    vectors = vectorize(terms, model).select("id", "labeldjt", "features")
    fold = F.floor(unit_hash("id", FOLD_SALT) * F.lit(folds)).cast("int")
    return split_labelled_rows(vectors).withColumn("fold", fold).select(
        "id", "polarity", "label", "half", "fold", "features")


def training_terms(terms: DataFrame, model: CountVectorizerModel) -> DataFrame:
    """``id, polarity, label, terms``: sorted distinct vocabulary terms per labelled row.

    ``terms`` holds ``row_id, id, labeldjt, ngrams``, one ``row_id`` per row.
    Terms are looked up in the vocabulary, which its cap keeps small enough to
    broadcast, and gathered back by that key.
    """
    vocabulary = F.broadcast(vocabulary_table(terms.sparkSession, model)
                             .select("term", F.lit(True).alias("_known")))
    key = ["row_id", "id", "labeldjt"]
    exploded = terms.select(*key, F.explode_outer(F.array_distinct("ngrams")).alias("term"))
    gathered = exploded.join(vocabulary, "term", "left").groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(F.col("_known"), F.col("term")))).alias("terms"))
    return per_polarity(gathered).select("id", "polarity", "label", "terms")


# -------------------------------------------------------------- classifiers

def gather_few(rows: DataFrame) -> DataFrame:
    """The same rows in as few partitions as they fill.

    A fit runs a job per step, in which every partition makes a sum for each
    term of the vocabulary. On few rows, making these sums and sending them on
    takes longer than the step.
    """
    return rows.coalesce(max(1, -(-rows.count() // ONE_PARTITION_ROWS)))


def fit_classifier(train: DataFrame, reg_param: float = REG_PARAM,
                   max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Binary logistic regression with intercept, L2 penalty and standardised features."""
    lr = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=max_iter,
                            regParam=reg_param)
    return lr.fit(train.withColumn("_label", F.col("label").cast("double")))


def probability(df: DataFrame, model: LogisticRegressionModel, out: str,
                features: str = "features") -> DataFrame:
    """Add the class-1 probability of ``model`` as column ``out``."""
    tag = f"_{out}"
    m = model.copy()
    m.setFeaturesCol(features)
    m.setProbabilityCol(f"{tag}_probability")
    m.setRawPredictionCol(f"{tag}_raw")
    m.setPredictionCol(f"{tag}_prediction")
    scored = m.transform(df)
    return (scored.withColumn(out, class_one_probability(f"{tag}_probability"))
                  .drop(f"{tag}_probability", f"{tag}_raw", f"{tag}_prediction"))


def area_under_roc(df: DataFrame, score: str, label: str = "label") -> float | None:
    """ROC AUC: the chance a label-1 row scores above a label-0 row, ties one half.

    Exact (no down-sampling of the curve). MLlib sorts the distinct scores
    across the cluster and accumulates per-partition counts, so no group of
    rows is ever gathered in one task. NULL when either class is empty.
    """
    counts = df.agg(F.sum(F.col(label).cast("long")).alias("ones"),
                    F.count(F.lit(1)).alias("n")).first()
    ones, n = counts["ones"] or 0, counts["n"]
    if ones == 0 or ones == n:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score),
                                       F.col(label).cast("double").alias("_label"))))


def roc_curve(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """What would be flagged at every threshold: 0 and each distinct ``score``.

    ``threshold, true_positives, false_positives, true_positive_rate,
    false_positive_rate``: rows of label 1 and 0 that score strictly above it,
    and their shares of all such rows (NULL if there are none). Scores lie from
    0 to 1 and are summed up by thousandths first, so no task sorts them all.
    """
    counts = (df.select(F.col(score).alias("threshold"), F.col(label).cast("long").alias("_ones"),
                        F.lit(1).cast("long").alias("_n"))
              .unionByName(df.sparkSession.range(1).selectExpr("0D threshold", "0L _ones", "0L _n"))
              .groupBy("threshold").agg(F.sum("_ones").alias("_ones"), F.sum("_n").alias("_n"))
              .withColumn("_band", F.floor(F.col("threshold") * 1000)))
    higher = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = counts.groupBy("_band").agg(F.sum("_ones").alias("_o"), F.sum("_n").alias("_m")).select(
        "_band", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name) for c, w, name in (
            ("_o", higher, "_ones_over"), ("_m", higher, "_over"),
            ("_o", everything, "_all_ones"), ("_m", everything, "_all"))])
    inside = Window.partitionBy("_band").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    hits = F.col("_ones_over") + F.coalesce(F.sum("_ones").over(inside), F.lit(0))
    flagged = F.col("_over") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    return counts.join(F.broadcast(bands), "_band").select(
        "threshold", hits.alias("true_positives"), (flagged - hits).alias("false_positives"),
        "_all_ones", "_all").select(
        "threshold", "true_positives", "false_positives",
        F.try_divide("true_positives", "_all_ones").alias("true_positive_rate"),
        F.try_divide("false_positives", F.col("_all") - F.col("_all_ones")).alias("false_positive_rate"))


@dataclass
class FoldResult:
    polarity: str
    reg_param: float
    fold: int
    fold_rows: int
    auc: float | None


def _fold_result(train: DataFrame, polarity: str, r: float, k: int, max_iter: int) -> FoldResult:
    fit_part = train.where(F.col("fold") != k)
    held = train.where(F.col("fold") == k)
    model = fit_classifier(fit_part, r, max_iter)
    scored = probability(held, model, "p")
    return FoldResult(polarity, float(r), k, held.count(), area_under_roc(scored, "p"))


def cross_validate(train: DataFrame, polarity: str, reg_params=(REG_PARAM,),
                   folds: int = FOLDS, max_iter: int = MAX_ITER,
                   parallelism: int = 4) -> list[FoldResult]:
    """Per regularisation value and fold: fit on the other folds, AUC on this one.

    Like MLlib's ``CrossValidator(parallelism=...)``, up to ``parallelism`` fits
    are submitted at once from driver threads; each fit is itself a
    distributed job, so small fits no longer leave the cluster idle.
    """
    tasks = [(r, k) for r in reg_params for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        futures = [pool.submit(_fold_result, train, polarity, r, k, max_iter) for r, k in tasks]
        return [f.result() for f in futures]


def mean_auc(results: list[FoldResult], reg_param: float) -> float | None:
    vals = [x.auc for x in results if x.reg_param == reg_param and x.auc is not None]
    return sum(vals) / len(vals) if vals else None


def choose_reg_param(results: list[FoldResult], reg_params) -> float:
    """The value with the highest mean fold AUC; ties go to the larger value."""
    scored = [(mean_auc(results, r) if mean_auc(results, r) is not None else float("-inf"), r)
              for r in reg_params]
    return max(scored, key=lambda t: (t[0], t[1]))[1]


# ------------------------------------------------------------------ scoring

def score_rows(df: DataFrame, vocabulary: CountVectorizerModel,
               positive: LogisticRegressionModel, negative: LogisticRegressionModel,
               terms_col: str = "ngrams", thresholds=THRESHOLDS) -> DataFrame:
    """Add ``p_pos, p_neg, pos, neg``: both classifiers over one term-presence vector."""
    vec = vectorize(df, vocabulary.copy().setInputCol(terms_col), out="_features")
    vec = probability(vec, positive, "p_pos", features="_features")
    vec = probability(vec, negative, "p_neg", features="_features")
    return add_flags(vec.drop("_features"), thresholds)


def add_flags(df: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Add ``pos`` and ``neg``: whether ``p_pos`` and ``p_neg`` are above their thresholds."""
    return (df.withColumn("pos", exceeds("p_pos", thresholds["positive"]))
              .withColumn("neg", exceeds("p_neg", thresholds["negative"])))


__all__ = [
    "POLARITIES", "VOCABULARY_SIZE", "term_statistics", "fit_vocabulary", "vocabulary_table",
    "vocabulary_statistics", "vectorize", "present_terms", "training_rows", "training_terms",
    "fit_classifier", "probability", "area_under_roc", "cross_validate", "choose_reg_param",
    "mean_auc", "score_rows", "add_flags",
]
