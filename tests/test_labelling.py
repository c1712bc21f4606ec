"""What to label next, and models that new labels may replace, on made-up comments."""

import random

import pytest

from forumsense.functions.columns import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from forumsense.operators.corpus import add_ngrams
from forumsense.plans import labelling, scoring, training
from forumsense.schemas import COMMENTS, HAND_LABELS, SUBMISSIONS
from forumsense.session import fresh_dir

TONES = {"1": ["great", "love", "win"], "-1": ["awful", "hate", "lose"], "0": ["the", "we"]}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up comments whose friendly words go with label 1 and hostile ones with -1."""
    rnd = random.Random(9)
    comments, labels = [], []
    for i in range(500):
        label = rnd.choice(list(TONES))
        body = " ".join([*rnd.choices(["a", "vote", "we", "now"], k=3), rnd.choice(TONES[label])])
        comments.append((f"c{i:03}", "t3_s", "t3_s", "u", 1541462400, body, None, i, 0, 0, None, 1))
        labels.append((f"c{i:03}", label))
    for i, body in enumerate(["", "[deleted]", "[removed]", None, "love /s", "we vote", "we vote"]):
        comments.append((f"odd{i}", "t3_s", "t3_s", "u", 1541462400, body, None, 1, 0, 0, None, 1))
    return (spark.createDataFrame(comments, COMMENTS), spark.createDataFrame(labels, HAND_LABELS),
            spark.createDataFrame([("s", "T", 3, 1, "p", 2, "d", False)], SUBMISSIONS))


def test_comments_to_label_are_the_closest_to_the_thresholds(spark, tables):
    comments, labels, stories = tables
    some = labels.where("Input_id < 'c300'")
    models = training.train_sentiment_models(spark, comments, some, fresh_dir(spark, "test-to-label"))
    scored = scoring.score_joined(scoring.joined_for_scoring(comments, stories), models).collect()
    known, first = {r["Input_id"] for r in some.collect()}, {}
    for r in sorted(scored, key=lambda r: r["comment_id"]):
        if r["comment_id"] not in known and r["body"] not in ("", "[deleted]", "[removed]"):
            first.setdefault(r["body"], r)
    assert first["we vote"]["comment_id"] == "odd5"
    got = labelling.comments_to_label(comments, stories, some, models, k=20).collect()
    for polarity, p, threshold in (("positive", "p_pos", POSITIVE_THRESHOLD), ("negative", "p_neg", NEGATIVE_THRESHOLD)):
        want = sorted((abs(r[p] - threshold), r["comment_id"], r["body"], r[p]) for r in first.values())[:20]
        mine = sorted((r for r in got if r["polarity"] == polarity), key=lambda r: r["position"])
        assert [(r["position"], r["comment_id"], r["title"], r["body"], r["probability"]) for r in mine] == [
            (k, i, "T", body, value) for k, (_, i, body, value) in enumerate(want, 1)]
    assert labelling.comments_to_label(comments, stories, labels, models).count() == 2  # only "we vote", once per polarity


def test_only_better_models_come_into_use(spark, tables):
    comments, labels, _ = tables
    store = fresh_dir(spark, "test-retraining")
    small, rest = labels.where("Input_id < 'c020'"), labels.where("Input_id >= 'c020'")

    def take_in(batch, tag):
        rows = labelling.take_in_labels(spark, comments, batch, store, tag).collect()
        return {(r["polarity"], r["model"]): r for r in rows}

    none = take_in(labels.limit(0), "nothing")
    assert all((r["train_rows"], r["test_rows"], r["auc"]) == (0, 0, None) for r in none.values())
    first = take_in(small, "small")
    before = labelling.models_in_use(spark, store)
    second = take_in(rest, "rest")
    now = labelling.models_in_use(spark, store)
    for polarity in ("positive", "negative"):
        current, candidate = second[polarity, "current"], second[polarity, "candidate"]
        assert current["in_use"] != candidate["in_use"]
        assert candidate["in_use"] == (candidate["auc"] > (current["auc"] or -1)) == (now[polarity] != before[polarity])
        assert candidate["auc"] > 0.8 and candidate["train_rows"] + candidate["test_rows"] == 500
        if first[polarity, "candidate"]["in_use"]:
            assert current["train_rows"] == first[polarity, "candidate"]["train_rows"]
    again = take_in(rest, "rest")  # the same batch once more changes nothing
    assert all(again[p, "current"]["in_use"] and again[p, "current"]["auc"] == second[p, "candidate"]["auc"]
               for p in ("positive", "negative") if second[p, "candidate"]["in_use"])
    assert again["positive", "candidate"]["train_rows"] == second["positive", "candidate"]["train_rows"]
    # Made-up texts: the models in use tell friendly from hostile words.
    texts = add_ngrams(spark.createDataFrame([("love", "we love"), ("hate", "we hate")], "id string, body string"))
    p = {r["id"]: r for r in labelling.probabilities(texts, store).collect()}
    assert p["love"]["p_positive"] > p["hate"]["p_positive"] and p["love"]["p_negative"] < p["hate"]["p_negative"]
