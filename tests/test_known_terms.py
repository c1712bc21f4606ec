"""Texts looked up word by word get the terms and scores of rows with all their terms."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from forumsense.operators import model as M
from forumsense.operators.corpus import add_ngrams
from forumsense.plans import scoring

# Made up for the test: every cleaning rule, also at the end of a text.
TEXTS = [
    "We love it", "we  love\u00a0it! We love\x1cit, we do", "no", "", " \t\n", "?!", "Hi. There", "a_b c a b_c a b c",
    "and/or x and/or", "see http://x.org/a, now", "xhttp://y www.z.org- end", "-don't 'tis tis ol ol' can't- Don't o'clock'",
    "caf\u00e9 na\u00efve x na\u00efve", "rock'n'roll it's' 'it's", "\U0001f600 a\U0001f600b c \U0001f600", "- ' -- '' a- -b", "a'b'c d-e- f",
    "it ... was;so:good", "x" * 100 + " y " + "x" * 100 + " y", "ol", "tis http", "we love it we love it",
]


@pytest.fixture(scope="module")
def models(spark):
    rows = add_ngrams(spark.createDataFrame([(str(i), t, i % 2) for i, t in enumerate(TEXTS)], "id string, body string, label int"))
    vocabulary = M.fit_vocabulary(rows.where("id % 3 > 0"))
    train = M.vectorize(rows, vocabulary)
    return SimpleNamespace(vocabulary=vocabulary, positive=M.fit_classifier(train), negative=M.fit_classifier(train, 0.1))


def test_present_terms_need_only_the_text(spark, models):
    df = spark.createDataFrame([("a", "we love it, we love it"), ("b", "unheardof"), ("c", None)], "id string, body string")
    found = sorted(tuple(r) for r in M.present_terms(df, models.vocabulary, ["id"]).where("term in ('we', 'love', 'unheardof', '')").collect())
    assert found == [("a", "love"), ("a", "we"), ("b", "")]


def test_scores_equal_those_of_rows_with_terms(spark, models):
    df = spark.createDataFrame([(t,) for t in TEXTS], "body string").coalesce(1)
    scored = scoring.score_joined(df, models)
    assert scored.columns == ["body", "p_pos", "p_neg", "pos", "neg"]  # terms are not made into a column
    want = {r["body"]: r for r in M.score_rows(add_ngrams(df), models.vocabulary, models.positive, models.negative).collect()}
    for r in scored.collect():
        w = want[r["body"]]
        assert (r["p_pos"], r["p_neg"]) == pytest.approx((w["p_pos"], w["p_neg"]), abs=1e-12)
        assert (r["pos"], r["neg"]) == (w["pos"], w["neg"])
