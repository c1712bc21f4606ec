"""The model jobs over one small made-up crawl, checked against plain Python."""

import datetime
import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from forumsense.operators import relational as R
from forumsense.operators.incremental import DailyState, day_totals, rates_from_totals
from forumsense.plans import jobs, refresh
from forumsense.schemas import COMMENTS, HAND_LABELS, REGIONS, SUBMISSIONS
from forumsense.session import fresh_dir
from forumsense.sources.current_table import CurrentTable


def _unit(salt, key):
    return int(hashlib.md5((salt + key).encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.fixture(scope="module")
def crawl(spark):
    """Made-up comments: friendly words go with label 1, hostile ones with -1."""
    rnd = random.Random(5)
    comments, labels = [], []
    for i in range(400):
        label = rnd.choice(["1", "-1", "0"])
        tone = {"1": ["great", "love", "win"], "-1": ["awful", "hate", "lose"], "0": ["the", "we"]}[label]
        body = " ".join([*rnd.choices(["a", "the", "vote", "we"], k=4), rnd.choice(tone)])
        parent = "t3_s" if i < 20 else f"t1_c{i // 3}"
        flair = rnd.choice(["Ohio", "Texas", "ohio", None])
        comments.append((f"c{i}", "t3_s" if i % 7 else "t3_gone", parent, "u", 1541462400 + i % 3 * 86400,
                         body, flair, i, 0, 0, None, 1))
        labels.append((f"c{i}", label))
    comments += [("c1", "t3_s", "t3_s", "u", 1541462400, "we lose /s", None, 1, 0, 0, None, 2),
                 ("c2", "t3_s", "t3_s", "u", 1541462400, "we love it", None, 1, 0, 0, None, 3)]
    folder = fresh_dir(spark, "test-crawl")
    for name, rows, schema in (("comments", comments, COMMENTS), ("hand_labels", labels, HAND_LABELS),
                               ("submissions", [("s", "T", 3, 1, "p", 2, "d", False)], SUBMISSIONS),
                               ("state_names", [("Ohio",), ("Texas",)], REGIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, comments, dict(labels)


def _auc(rows):
    ones, zeros = ([p for p, y in rows if y == k] for k in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_training_summary_and_folds(spark, crawl):
    folder, comments, labels = crawl
    summary = {r["polarity"]: r for r in jobs.train_sentiment_models(spark, folder).collect()}
    folds = jobs.cross_validate_classifier(spark, folder).collect()
    fitted = jobs.fit_logistic_classifier(spark, folder).collect()
    for polarity, code in R.POLARITIES:
        want = [labels[c[0]] == code for c in comments]
        assert (summary[polarity]["labelled_rows"], summary[polarity]["label_ones"]) == (len(want), sum(want))
        train = sorted(c[0] for c in comments if _unit(f"split-{polarity}:", c[0]) < 0.5)
        mine = [f for f in folds if f["polarity"] == polarity]
        assert sorted(f["fold"] for f in mine) == [0, 1, 2, 3, 4]
        assert sum(f["fold_rows"] for f in mine) == len(train)
        assert abs(sum(f["auc"] for f in mine) / 5 - summary[polarity]["cv_auc"]) < 1e-9
        assert summary[polarity]["cv_auc"] > 0.8
        rows = [r for r in fitted if r["polarity"] == polarity]
        assert sorted(r["id"] for r in rows) == train
        assert all(r["label"] == (labels[r["id"]] == code) for r in rows)
        assert _auc([(r["probability"], r["label"]) for r in rows]) > 0.85


def test_held_out_auc_and_curve_agree(spark, crawl):
    folder = crawl[0]
    models = jobs.trained_models(spark, folder)
    curves = jobs.held_out_roc_curves(spark, folder).collect()
    for r in jobs.held_out_auc(spark, folder).collect():
        rows = [(x["p"], x["label"]) for x in models.held_out(spark, r["polarity"]).collect()]
        assert r["test_rows"] == len(rows) and r["positives"] == sum(y for _, y in rows)
        assert abs(r["auc"] - _auc(rows)) < 1e-9
        got = {c["threshold"]: tuple(c)[2:] for c in curves if c["polarity"] == r["polarity"]}
        ones = r["positives"]
        want = {}
        for t in {0.0} | {p for p, _ in rows}:
            tp, fp = (sum(p > t and y == k for p, y in rows) for k in (1, 0))
            want[t] = (tp, fp, tp / ones, fp / (len(rows) - ones))
        assert got == want


def test_grid_search_marks_the_best(spark, crawl):
    rows = jobs.regparam_grid_search(spark, crawl[0]).collect()
    for polarity, _ in R.POLARITIES:
        mine = [r for r in rows if r["polarity"] == polarity]
        best = max(r["mean_auc"] for r in mine)
        assert [r["mean_auc"] for r in mine if r["chosen"]] == [pytest.approx(best)]


def test_reports_from_stored_scores(spark, crawl):
    folder, comments, _ = crawl
    kept = [c for c in comments if c[1] == "t3_s" and "/s" not in c[5]]
    scored = jobs.scored_corpus(spark, folder).collect()
    assert sorted(r["comment_id"] for r in scored) == sorted(c[0] for c in kept)
    sample = {r["comment_id"] for r in jobs.score_comment_sample(spark, folder).collect()}
    assert sample == {c[0] for c in kept if _unit("sample:", c[0]) < 0.02}
    days, states = defaultdict(list), defaultdict(list)
    for r in scored:
        day = datetime.date(2018, 11, 6) + datetime.timedelta(days=(r["created_utc"] - 1541462400) // 86400)
        days[day].append(r)
        if r["author_flair_text"] in ("Ohio", "Texas"):
            states[r["author_flair_text"], day].append(r)

    def mean(rows, c):
        return pytest.approx(sum(r[c] for r in rows) / len(rows))

    drift = {r["date"]: tuple(r)[1:] for r in jobs.score_drift_by_day(spark, folder).collect()}
    assert drift == {d: (len(x), *[mean(x, c) for c in ("p_pos", "p_neg", "pos", "neg")]) for d, x in days.items()}
    by_state = {(r["state"], r["date"]): tuple(r)[2:] for r in jobs.sentiment_by_state_day(spark, folder).collect()}
    assert by_state == {k: (len(x), mean(x, "pos"), mean(x, "neg")) for k, x in states.items()}


def test_refresh_equals_a_report_made_anew(spark, crawl):
    folder = crawl[0]
    comments, stories = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("comments", "submissions"))
    models = jobs.trained_models(spark, folder)
    out = fresh_dir(spark, "test-refresh")
    refresh.take_in_crawl(spark, comments.where("retrieved_on = 1"), stories, models, out)
    later = comments.where("retrieved_on > 1")
    once = sorted(refresh.take_in_crawl(spark, later, stories, models, out).collect())
    assert once == sorted(refresh.take_in_crawl(spark, later, stories, models, out).collect())
    anew = refresh.take_in_crawl(spark, comments, stories, models, fresh_dir(spark, "test-anew"))
    assert once == sorted(anew.collect())
    depths = jobs.sentiment_by_reply_depth(spark, folder).collect()
    assert sum(r["comments"] for r in depths) == sum(r["comments"] for r in once)
    assert {r["depth"] for r in depths} >= {1, 2, 3}


def test_comparing_score_features(spark, crawl):
    rows = {(r["polarity"], r["features"]): r for r in jobs.compare_score_features(spark, crawl[0]).collect()}
    assert len(rows) == 6
    for polarity, _ in R.POLARITIES:
        plain = rows[polarity, "terms"]
        assert plain["gain"] == 0 and plain["auc"] > 0.8
        for name in ("terms+submission_score", "terms+comment_score"):
            r = rows[polarity, name]
            assert (r["train_rows"], r["test_rows"]) == (plain["train_rows"], plain["test_rows"])
            assert r["gain"] == pytest.approx(r["auc"] - plain["auc"])


def test_refresh_goes_on_after_a_stop(spark, crawl, monkeypatch):
    folder = crawl[0]
    comments, stories = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("comments", "submissions"))
    models = jobs.trained_models(spark, folder)
    out = fresh_dir(spark, "test-stopped-refresh")
    refresh.take_in_crawl(spark, comments.where("retrieved_on = 1"), stories, models, out)
    later = comments.where("retrieved_on > 1")
    add = DailyState.add

    def stop(*_):
        raise RuntimeError("stopped after the scores were stored")

    monkeypatch.setattr(DailyState, "add", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.take_in_crawl(spark, later, stories, models, out)
    monkeypatch.setattr(DailyState, "add", add)
    monkeypatch.setattr(refresh, "MOST_INCREMENTS", 2)  # so that the tables are compacted on the way
    for _ in range(2):
        got = sorted(refresh.take_in_crawl(spark, later, stories, models, out).collect())
        anew = rates_from_totals(day_totals(CurrentTable(spark, f"{out}/scores").read().where("pos is not null")))
        assert [(r["date"], r["Positive"], r["Negative"]) for r in got] == sorted(map(tuple, anew.collect()))
    complete, later = CurrentTable(spark, f"{out}/scores").increments()
    assert complete is not None and len(later) <= 1


def test_an_altered_model_shows_after_reloading(spark, crawl):
    folder = fresh_dir(spark, "test-altered")
    for table in ("comments", "hand_labels"):
        spark.read.parquet(f"{crawl[0]}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    same = {r["polarity"]: r for r in jobs.save_and_reload_models(spark, folder).collect()}
    models = jobs.trained_models(spark, folder)
    for polarity, _ in R.POLARITIES:
        assert same[polarity]["rows"] == models.held_out(spark, polarity).count() > 100
        assert same[polarity]["max_abs_diff"] == 0
    models.negative.write().overwrite().save(f"{models.folder}/models/positive")
    altered = {r["polarity"]: r["max_abs_diff"] for r in jobs.save_and_reload_models(spark, folder).collect()}
    assert altered["positive"] > 0.01 and altered["negative"] == 0


def test_counts_texts_and_weights_behind_the_reports(spark, crawl):
    folder, comments, _ = crawl
    kept = {c[0]: c for c in comments if c[1] == "t3_s" and "/s" not in c[5] and c[11] == 1}
    days = [datetime.date(2018, 11, 6 + k) for k in range(3)]
    counts = {(r["state"], r["date"]): r["comments"] for r in jobs.flair_state_day_counts(spark, folder).collect()}
    assert counts == Counter((c[6], days[(c[4] - 1541462400) // 86400]) for c in kept.values() if c[6] in ("Ohio", "Texas"))

    scored = {(r["comment_id"], r["body"]): r for r in jobs.scored_corpus(spark, folder).collect()}
    listed = {(r["comment_id"], r["body"]): tuple(r) for r in jobs.negative_comments_with_flair(spark, folder).collect()}
    assert listed == {k: (k[0], r["author_flair_text"], "T", k[1], r["p_neg"]) for k, r in scored.items()
                      if r["neg"] == 1 and r["author_flair_text"] is not None}
    assert 0 < len(listed) < len(scored)

    weights = {p: {} for p, _ in R.POLARITIES}
    for r in jobs.classifier_term_weights(spark, folder).collect():
        weights[r["polarity"]][r["term"]] = r["weight"]
    assert weights["positive"]["love"] > 0 > weights["positive"]["hate"]
    assert weights["negative"]["hate"] > 0 > weights["negative"]["love"]
    # A probability is the sigmoid of the intercept and the weights of the terms that are there.
    terms = {r["id"]: set(r["ngrams"]) for r in jobs.ngram_terms(spark, folder).collect() if r["id"] in ("c8", "c9")}
    for i, found in terms.items():
        odds = sum(w for t, w in weights["positive"].items() if t is None or t in found)
        assert scored[i, kept[i][5]]["p_pos"] == pytest.approx(1 / (1 + math.exp(-odds)))
