"""Vocabulary, vectors, ROC AUC, classifiers and scoring on small built data."""

import math
import random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from forumsense.operators import model as M
from forumsense.operators.corpus import add_ngrams


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark):
    rnd = random.Random(4)
    scores = [rnd.choice([0.1, 0.2, 0.2, 0.3, 0.5, 0.9]) for _ in range(300)]
    labels = [int(rnd.random() < 0.2 + 0.5 * s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, label int").repartition(5)
    assert math.isclose(M.area_under_roc(df, "s"), _brute_auc(scores, labels), abs_tol=1e-12)
    one_class = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, label int")
    assert M.area_under_roc(one_class, "s") is None


def test_term_statistics_and_presence(spark):
    rows = spark.createDataFrame([(["a", "a", "a", "b", ""],), (["a", "c"],), (["a", "b", ""],)],
                                 "ngrams array<string>")
    stats = {r["term"]: (r["occurrences"], r["documents"]) for r in M.term_statistics(rows).collect()}
    assert stats == {"a": (5, 3), "b": (2, 2), "": (2, 2), "c": (1, 1)}
    model = M.fit_vocabulary(rows, size=3)
    assert set(model.vocabulary) == {"a", "b", ""} and model.vocabulary[0] == "a"
    probe = spark.createDataFrame([(["a", "a", "a", "zzz"],)], "ngrams array<string>")
    v = M.vectorize(probe, model).select(vector_to_array("features").alias("v")).first()["v"]
    assert sorted(v) == [0.0, 0.0, 1.0]


def test_vocabulary_fit_sees_only_the_terms_it_keeps(spark, monkeypatch):
    seen = []

    class Watched(M.CountVectorizer):
        def fit(self, rows):
            seen.append({t for r in rows.collect() for t in r["ngrams"]})
            return super().fit(rows)

    monkeypatch.setattr(M, "CountVectorizer", Watched)
    rows = spark.createDataFrame([(["a", "a", "b", f"once{i}"],) for i in range(40)], "ngrams array<string>")
    assert M.fit_vocabulary(rows.repartition(8), size=2).vocabulary == ["a", "b"]
    assert sorted(M.fit_vocabulary(rows, size=9, min_df=0.5).vocabulary) == ["a", "b"]
    assert seen == [{"a", "b"}, {"a", "b"}]


def test_few_rows_are_fitted_in_one_partition(spark, monkeypatch):
    rows = spark.range(0, 30, 1, 6)
    assert M.gather_few(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "ONE_PARTITION_ROWS", 29)
    assert M.gather_few(rows).rdd.getNumPartitions() == 2
    monkeypatch.setattr(M, "ONE_PARTITION_ROWS", 5)
    assert M.gather_few(rows).rdd.getNumPartitions() == 6


def _toy_corpus(spark, n=240, seed=7):
    # Made-up labelled comments for the test: positive words lean '1', negative ones '-1'.
    rnd = random.Random(seed)
    good, bad, filler = ["great", "love", "win"], ["awful", "hate", "lose"], ["the", "a", "vote", "we"]
    rows = []
    for i in range(n):
        label = rnd.choice(["1", "-1", "0"])
        words = [rnd.choice(filler) for _ in range(4)]
        if label == "1":
            words.append(rnd.choice(good))
        elif label == "-1":
            words.append(rnd.choice(bad))
        rows.append((f"id{i}", " ".join(words), label))
    return spark.createDataFrame(rows, "id string, body string, labeldjt string")


def test_training_rows_fit_and_scoring(spark):
    labelled = _toy_corpus(spark)
    terms = add_ngrams(labelled)
    vocab = M.fit_vocabulary(terms)
    rows = M.training_rows(terms, vocab).cache()
    assert rows.count() == 2 * labelled.count()
    assert rows.select("fold").distinct().count() == 5
    for polarity in ("positive", "negative"):
        train = rows.where((F.col("polarity") == polarity) & (F.col("half") == "train"))
        results = M.cross_validate(train, polarity)
        assert len(results) == 5
        assert sum(r.fold_rows for r in results) == train.count()
        model = M.fit_classifier(train)
        test = rows.where((F.col("polarity") == polarity) & (F.col("half") == "test"))
        auc = M.area_under_roc(M.probability(test, model, "p"), "p")
        assert auc > 0.8, (polarity, auc)
    pos = M.fit_classifier(rows.where("polarity = 'positive' and half = 'train'"))
    neg = M.fit_classifier(rows.where("polarity = 'negative' and half = 'train'"))
    probe = add_ngrams(spark.createDataFrame([("q1", "we love it"), ("q2", "we love it"),
                                              ("q3", "we love it qqq unknownword")],
                                             "id string, body string"))
    scored = {r["id"]: r for r in M.score_rows(probe, vocab, pos, neg).collect()}
    assert scored["q1"]["p_pos"] == scored["q2"]["p_pos"]
    assert set(scored["q1"].asDict()) >= {"p_pos", "p_neg", "pos", "neg"}
    for r in scored.values():
        assert r["pos"] == int(r["p_pos"] > 0.2) and r["neg"] == int(r["p_neg"] > 0.25)
    rows.unpersist()


def test_choose_reg_param_prefers_larger_on_ties():
    rs = [M.FoldResult("positive", r, k, 10, auc) for r, auc in ((0.1, 0.7), (1.0, 0.7), (0.01, 0.6))
          for k in range(5)]
    assert M.choose_reg_param(rs, (0.01, 0.1, 1.0)) == 1.0


def test_training_terms_come_from_stored_terms(spark):
    labelled = _toy_corpus(spark, n=60, seed=3)
    labelled = labelled.unionByName(labelled.limit(5))
    stored = add_ngrams(labelled).select(
        F.monotonically_increasing_id().alias("row_id"), "id", "labeldjt", "ngrams").cache()
    bags = {r["id"]: r["ngrams"] for r in stored.collect()}
    for size in (1000, 6):  # a vocabulary of all terms, and one that its cap cut off
        model = M.fit_vocabulary(stored, size=size)
        assert (len(model.vocabulary) == size) == (size == 6)
        rows = M.training_terms(stored, model).collect()
        assert len(rows) == 2 * labelled.count()
        for r in rows:
            assert r["terms"] == sorted(set(bags[r["id"]]) & set(model.vocabulary))
    stored.unpersist()
