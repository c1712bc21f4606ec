"""Jobs over a folder of input tables, one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``comments``, ``submissions``, ``hand_labels`` and
``state_names`` as Parquet. Jobs that store tables, models or quarantined
rows write below the session's work root (``spark.checkpoint.dir``); jobs
meant to resume use a folder derived from ``data_dir`` so a rerun finds
its finished stages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.functions import columns as C
from forumsense.operators import corpus, model as M, profiling, relational as R
from forumsense.operators.reports import REPORT_NAMES, sentiment_rates
from forumsense.operators.threads import reply_depths
from forumsense.plans import pipeline, scoring, training
from forumsense.plans.inputs import InputFolder
from forumsense.session import fresh_dir, stable_dir
from forumsense.sources import ingest
from forumsense.sources.files import read_report
from forumsense.sources.stages import fingerprint, load_or_compute


def _inputs(data_dir: str) -> InputFolder:
    return InputFolder(data_dir)


def _key(data_dir: str) -> str:
    return hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


# ------------------------------------------------------------------ ingest

def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable comments (id, link_id, created_utc and body present); the rest quarantined."""
    out = fresh_dir(spark, "ingest_comments")
    return ingest.check_comments(_inputs(data_dir).comments(spark), f"{out}/quarantine")


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories with a unique, non-NULL id; the rest quarantined with a reason."""
    out = fresh_dir(spark, "ingest_submissions")
    return ingest.check_submissions(_inputs(data_dir).submissions(spark), f"{out}/quarantine")


def ingest_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand labels by column name with a ``valid`` flag; unknown codes quarantined."""
    out = fresh_dir(spark, "ingest_hand_labels")
    return ingest.check_hand_labels(_inputs(data_dir).hand_labels(spark), f"{out}/quarantine")


def stage_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three raw inputs (reused on rerun): ``table_name, rows, columns``."""
    staged, _ = pipeline.stage_raw_inputs(spark, _inputs(data_dir),
                                          stable_dir(spark, "staged", _key(data_dir)))
    return pipeline.staged_summary(spark, staged)


# -------------------------------------------------------- versions and text

def latest_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per comment id: the latest crawl wins."""
    return R.latest_versions(_inputs(data_dir).comments(spark))


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, parsed_text`` for every comment row."""
    c = scoring.spread_if_narrow(_inputs(data_dir).comments(spark).select("id", "body"))
    return corpus.clean_comments(c).select("id", "parsed_text")


def _ngram_columns(spark: SparkSession, data_dir: str, ascii: bool = False) -> DataFrame:
    c = scoring.spread_if_narrow(_inputs(data_dir).comments(spark).select("id", "body"))
    return corpus.add_ngram_columns(c, ascii=ascii)


def clean_json_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed text and the three n-gram strings after dropping non-ASCII characters."""
    return _ngram_columns(spark, data_dir, ascii=True).select(
        "id", "parsed_text", "unigrams", "bigrams", "trigrams")


def comment_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ngram_columns(spark, data_dir).select("id", "unigrams")


def comment_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ngram_columns(spark, data_dir).select("id", "bigrams")


def comment_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ngram_columns(spark, data_dir).select("id", "trigrams")


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ngram_columns(spark, data_dir).select("id", "ngrams")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return R.labelled_rows(i.comments(spark), i.hand_labels(spark))


def labelled_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus: ``id, labeldjt, ngrams`` per labelled row."""
    return M.labelled_terms(_labelled(spark, data_dir)).select("id", "labeldjt", "ngrams")


# ------------------------------------------------------- relational steps

def polarity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.polarity_labels(_inputs(data_dir).hand_labels(spark))


def drop_sarcasm_and_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.drop_sarcasm_and_quotes(_inputs(data_dir).comments(spark))


def sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 2% sample of comment ids, all rows of a sampled id kept."""
    return R.sample_by_key(_inputs(data_dir).comments(spark), "id", 0.02)


def split_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.split_labelled_rows(_labelled(spark, data_dir)).select("id", "polarity", "label", "half")


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return R.join_labels(i.comments(spark), i.hand_labels(spark))


def join_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return R.join_submissions(i.comments(spark), i.submissions(spark))


def restrict_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    c = i.comments(spark).select("id", "retrieved_on", "author_flair_text")
    return R.restrict_to_regions(c, i.regions(spark))


def strip_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(data_dir).comments(spark).select(
        "id", "link_id", C.strip_id_prefix("link_id").alias("story_id"))


def comment_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return _inputs(data_dir).comments(spark).select(
        "id", "created_utc", C.epoch_to_date("created_utc", tz).alias("day"))


# --------------------------------------------------------------- profiles

def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_distribution(_inputs(data_dir).hand_labels(spark))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_labels(_inputs(data_dir).hand_labels(spark))


def label_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return profiling.label_join_coverage(i.comments(spark), i.hand_labels(spark))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return profiling.orphan_comments(i.comments(spark), i.submissions(spark))


def flair_values_outside_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(data_dir)
    return profiling.flair_values_outside_regions(i.comments(spark), i.regions(spark))


# ----------------------------------------------------------------- models

def trained_models(spark: SparkSession, data_dir: str,
                   reg_params=(M.REG_PARAM,)) -> training.TrainedModels:
    """The stored vocabulary and classifiers trained from ``data_dir`` (trained once)."""
    i = _inputs(data_dir)
    name = "models" if tuple(reg_params) == (M.REG_PARAM,) else "models-grid"
    return training.train_sentiment_models(
        spark, i.comments(spark), i.hand_labels(spark),
        stable_dir(spark, name, _key(data_dir)), i.key(spark), reg_params)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, occurrences, documents`` for each vocabulary term."""
    models = trained_models(spark, data_dir)
    return M.vocabulary_statistics(models.labelled(spark), models.vocabulary)


def vectorize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, retrieved_on, term``: binary presence of vocabulary terms per comment version."""
    models = trained_models(spark, data_dir)
    # Rows equal in id and crawl time are copies, so each version is cleaned once;
    # the de-duplication shuffles narrow rows, not exploded terms.
    versions = (_inputs(data_dir).comments(spark).where(F.col("body").isNotNull())
                .select("id", "retrieved_on", "body").distinct())
    return M.present_terms(versions, models.vocabulary, ["id", "retrieved_on"])


def training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, polarity, label, terms`` per labelled row and polarity (tables stored)."""
    models = trained_models(spark, data_dir)
    return M.training_terms(models.labelled(spark), models.vocabulary)


def train_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store both classifiers; one summary row per polarity."""
    models = trained_models(spark, data_dir)
    return models.summary(spark).select("polarity", "labelled_rows", "label_ones",
                                        "vocabulary_size", "cv_auc")


def fit_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted class-1 probability of each training row, per polarity."""
    models = trained_models(spark, data_dir)
    t = models.training(spark).where(F.col("half") == "train")
    parts = []
    for polarity, _ in R.POLARITIES:
        rows = t.where(F.col("polarity") == polarity)
        parts.append(M.probability(rows, models.classifier(polarity), "probability")
                     .select("id", "polarity", "label", "probability"))
    return parts[0].unionByName(parts[1])


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``polarity, fold, fold_rows, auc`` of 5-fold cross-validation (refit stored)."""
    models = trained_models(spark, data_dir)
    return models.folds(spark).select("polarity", "fold", "fold_rows", "auc")


def regparam_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC per polarity and L2 strength; the chosen value's refit is stored."""
    models = trained_models(spark, data_dir, M.GRID)
    folds = models.folds(spark)
    means = folds.groupBy("polarity", "reg_param").agg(F.avg("auc").alias("mean_auc"))
    chosen = models.summary(spark).select("polarity", F.col("reg_param").alias("_chosen"))
    return means.join(chosen, "polarity").select(
        "polarity", "reg_param", "mean_auc", (F.col("reg_param") == F.col("_chosen")).alias("chosen"))


def held_out_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier's ROC AUC on the test half its split set aside."""
    models = trained_models(spark, data_dir)
    t = models.training(spark).where(F.col("half") == "test")
    rows = []
    for polarity, _ in R.POLARITIES:
        part = M.probability(t.where(F.col("polarity") == polarity),
                             models.classifier(polarity), "p").cache()
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).first()
        rows.append((polarity, int(stats["n"]), int(stats["ones"] or 0), M.area_under_roc(part, "p")))
        part.unpersist()
    return spark.createDataFrame(rows, "polarity string, test_rows bigint, positives bigint, auc double")


def held_out_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier's hits and false alarms on the held-out rows at every possible threshold."""
    models = trained_models(spark, data_dir)
    curves = [M.roc_curve(models.held_out(spark, polarity), "p").select(F.lit(polarity).alias("polarity"), "*")
              for polarity, _ in R.POLARITIES]
    return curves[0].unionByName(curves[1])


def compare_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of both classifiers with and without story score and comment score."""
    i = _inputs(data_dir)
    return training.compare_score_features(
        spark, i.comments(spark), i.submissions(spark), i.hand_labels(spark),
        trained_models(spark, data_dir).vocabulary)


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored classifiers with the probabilities they gave when just fitted.

    Returns ``polarity, rows, max_abs_diff`` over the test half (0 when
    storing and loading changes nothing).
    """
    models = trained_models(spark, data_dir)
    parts = []
    for polarity, _ in R.POLARITIES:
        again = M.probability(models.held_out(spark, polarity), models.classifier(polarity), "p_again")
        parts.append(again.agg(F.lit(polarity).alias("polarity"), F.count(F.lit(1)).alias("rows"),
                               F.max(F.abs(F.col("p") - F.col("p_again"))).alias("max_abs_diff")))
    return parts[0].unionByName(parts[1])


def scored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined, filtered comment with its probabilities, flags and report keys.

    Texts are cleaned and scored once; the jobs below only read this table, and
    all but one leave its ``body`` column unread.
    """
    i = _inputs(data_dir)
    models = trained_models(spark, data_dir)
    fp = fingerprint(source=i.key(spark), models=models.folder)
    scored, _ = load_or_compute(
        spark, stable_dir(spark, "scored-all", _key(data_dir)),
        lambda: scoring.score_joined(
            scoring.joined_for_scoring(i.comments(spark), i.submissions(spark)), models)
        .select("comment_id", "body", "created_utc", "author_flair_text", "title", "comment_score",
                "submission_score", "p_pos", "p_neg", "pos", "neg"),
        fp)
    return scored


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined, filtered comment scored by both classifiers (stored table)."""
    return scored_corpus(spark, data_dir).select("comment_id", "p_pos", "p_neg", "pos", "neg")


def score_comment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2% scored sample the reports are built from (stored, reused on rerun)."""
    i = _inputs(data_dir)
    models = trained_models(spark, data_dir)
    scored, _ = scoring.score_comment_sample(
        spark, i.comments(spark), i.submissions(spark), models,
        stable_dir(spark, "scored-sample", _key(data_dir)), 0.02, i.key(spark))
    return scored


# ------------------------------------------------------------- whole runs

def sentiment_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from raw inputs to the seven reports (resumable)."""
    return pipeline.sentiment_report_run(spark, _inputs(data_dir),
                                         stable_dir(spark, "runs", _key(data_dir)))


def resume_sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after training, resume it, and compare with an uninterrupted run.

    Returns ``report, rows, same``: for each report, its row count in the
    resumed run and whether its rows equal the uninterrupted run's.
    """
    inputs = _inputs(data_dir)
    resumed_dir = fresh_dir(spark, "resume")
    whole_dir = fresh_dir(spark, "resume-uninterrupted")
    pipeline.sentiment_report_run(spark, inputs, resumed_dir, stop_after="train")
    pipeline.sentiment_report_run(spark, inputs, resumed_dir)
    pipeline.sentiment_report_run(spark, inputs, whole_dir)
    rows = []
    for name in REPORT_NAMES:
        a = read_report(spark, pipeline.report_folder(spark, f"{resumed_dir}/reports", name),
                        pipeline.REPORT_SCHEMAS[name])
        b = read_report(spark, pipeline.report_folder(spark, f"{whole_dir}/reports", name),
                        pipeline.REPORT_SCHEMAS[name])
        n = a.count()
        same = n == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((name, n, same))
    return spark.createDataFrame(rows, "report string, rows bigint, same boolean")


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares per day over every joined comment, by the trained models."""
    return sentiment_rates(scored_corpus(spark, data_dir), [C.epoch_to_date("created_utc").alias("date")])


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every comment, stored once for the jobs that need it."""
    i = _inputs(data_dir)
    current, _ = load_or_compute(spark, stable_dir(spark, "current-comments", _key(data_dir)),
                                 lambda: R.latest_versions(i.comments(spark)), fingerprint(source=i.key(spark)))
    return current


def sentiment_by_reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current comments lie at each depth of a discussion, and their sentiment."""
    i = _inputs(data_dir)
    current = current_comments(spark, data_dir)
    scored = scoring.score_joined(scoring.joined_for_scoring(current, i.submissions(spark)),
                                  trained_models(spark, data_dir)).select("comment_id", "pos", "neg")
    return scored.join(reply_depths(current), F.col("comment_id").eqNullSafe(F.col("id")), "left").groupBy(
        "depth").agg(F.count(F.lit(1)).alias("comments"), F.avg("pos").alias("Positive"),
                     F.avg("neg").alias("Negative"))


def stale_recrawl_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story, comments whose latest crawl blanked a body that an earlier crawl had."""
    return profiling.stale_recrawl_bodies(_inputs(data_dir).comments(spark))


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the mean class-1 probability of both classifiers and the flag shares.

    Shows whether the fixed thresholds suit each day's wording: a day whose
    mean probability sits near a threshold flips many comments on small shifts.
    """
    return scored_corpus(spark, data_dir).groupBy(C.epoch_to_date("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p_pos").alias("mean_p_pos"), F.avg("p_neg").alias("mean_p_neg"),
        F.avg("pos").alias("Positive"), F.avg("neg").alias("Negative"))


def sentiment_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares per US state and day, by the trained classifiers.

    Shows whether a heavy news day moves states differently. The flair is
    matched exactly against the region list first, so free-text flairs never
    reach the shuffle; the (state, day) groups are pre-aggregated map-side.
    """
    regions = _inputs(data_dir).regions(spark)
    scored = R.restrict_to_regions(scored_corpus(spark, data_dir), regions)
    return scored.groupBy("state", C.epoch_to_date("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pos").alias("Positive"),
        F.avg("neg").alias("Negative"))


def flair_state_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored comments per exact state flair and day: the sample size behind the daily shares."""
    i = _inputs(data_dir)
    joined = scoring.joined_for_scoring(i.comments(spark), i.submissions(spark), spread=False)
    return R.restrict_to_regions(joined, i.regions(spark)).groupBy(
        "state", C.epoch_to_date("created_utc").alias("date")).agg(F.count(F.lit(1)).alias("comments"))


def negative_comments_with_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments flagged negative whose author has a flair, to read what lies behind the shares."""
    with_flair = R.drop_null_keys(scored_corpus(spark, data_dir), ["author_flair_text"])
    return R.filter_flagged(with_flair, "neg").select("comment_id", "author_flair_text", "title", "body", "p_neg")


def classifier_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each term pushes a comment towards a polarity; the intercept has no term."""
    models = trained_models(spark, data_dir)
    terms = [*models.vocabulary.vocabulary, None]
    rows = []
    for polarity, _ in R.POLARITIES:
        model = models.classifier(polarity)
        weights = [*model.coefficients.toArray().tolist(), float(model.intercept)]
        rows += [(polarity, t, w) for t, w in zip(terms, weights)]
    return spark.createDataFrame(rows, "polarity string, term string, weight double")
