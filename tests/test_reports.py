"""Reports over a small scored table, checked against brute-force Python."""

import math
import random
from collections import defaultdict

from forumsense.operators import reports as RP

SCHEMA = ("comment_id string, link_id string, created_utc bigint, body string, "
          "author_flair_text string, comment_score bigint, submission_id string, title string, "
          "submission_score bigint, pos int, neg int")
FLAIRS = ["Texas", "Ohio", "texas", None, "District of Columbia", "Puerto Rico", "Ohio "]
TITLES = ["A", "B", "B", None, "C", " c"]


def _rows(seed=1, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((f"c{i}", "s", rnd.choice([1541462400 + rnd.randint(0, 5) * 86400, None]), "x",
                     rnd.choice(FLAIRS), rnd.choice([-2, 0, 1, None]), "s", rnd.choice(TITLES),
                     rnd.choice([5, 6]), rnd.randint(0, 1), rnd.randint(0, 1)))
    return rows


def _mean_by(rows, key):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        a = acc[key(r)]
        a[0] += r[9]
        a[1] += r[10]
        a[2] += 1
    return {k: (p / n, q / n) for k, (p, q, n) in acc.items()}


def _rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b):
    return all(math.isclose(x, y, abs_tol=1e-12) for x, y in zip(a, b))


def test_keyed_reports_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    regions = spark.createDataFrame([("Texas",), ("Ohio",), ("District of Columbia",)], "value string")
    by_title = {r["title"]: (r["Positive"], r["Negative"]) for r in RP.rates_by_title(df).collect()}
    want = _mean_by(rows, lambda r: r[7])
    assert by_title.keys() == want.keys() and all(_close(by_title[k], want[k]) for k in want)
    by_state = {r["state"]: (r["Positive"], r["Negative"]) for r in RP.rates_by_state(df, regions).collect()}
    want = {k: v for k, v in _mean_by(rows, lambda r: r[4]).items()
            if k in ("Texas", "Ohio", "District of Columbia")}
    assert by_state.keys() == want.keys() and all(_close(by_state[k], want[k]) for k in want)
    by_score = {r["comment_score"]: (r["Positive"], r["Negative"])
                for r in RP.rates_by_comment_score(df).collect()}
    assert None in by_score


def test_single_pass_rates_equal_separate_reports(spark):
    df = spark.createDataFrame(_rows(2), SCHEMA)
    regions = spark.createDataFrame([("Texas",), ("Ohio",), ("District of Columbia",)], "value string")
    reports = RP.reports_from_rates(RP.all_rates(df, regions))
    pairs = [("day", RP.rates_by_day(df)), ("state", RP.rates_by_state(df, regions)),
             ("submission_score", RP.rates_by_submission_score(df)),
             ("comment_score", RP.rates_by_comment_score(df)),
             ("top_positive", RP.top_positive_titles(df)), ("top_negative", RP.top_negative_titles(df)),
             ("overall", RP.overall_rates(df))]
    for name, separate in pairs:
        assert _rowset(reports[name]) == _rowset(separate), name


def test_overall_of_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    regions = spark.createDataFrame([("Texas",)], "value string")
    row = RP.reports_from_rates(RP.all_rates(df, regions))["overall"].collect()
    assert len(row) == 1 and row[0][0] == 0 and row[0][1] is None


def test_top_titles_tie_break_and_no_minimum(spark):
    rows = [("t", 1, 0)] + [("u", 1 if i < 99 else 0, 0) for i in range(100)] + \
           [("a", 1, 0), (None, 1, 0), ("b", 0, 0)]
    df = spark.createDataFrame([(f"c{i}", "s", 0, "x", None, 0, "s", t, 0, p, q)
                                for i, (t, p, q) in enumerate(rows)], SCHEMA)
    top = [(r["title"], r["Percentage"]) for r in RP.top_positive_titles(df, 3).collect()]
    assert top == [("a", 1.0), ("t", 1.0), (None, 1.0)]


def test_exclude_dates_gap_and_intensity(spark):
    daily = spark.createDataFrame([("2018-12-31", 0.1, 0.2), ("2018-12-30", 0.1, 0.2), (None, 0.3, 0.4)],
                                  "date string, Positive double, Negative double") \
        .selectExpr("cast(date as date) date", "Positive", "Negative")
    kept = RP.exclude_dates(daily).collect()
    assert sorted(str(r["date"]) for r in kept) == ["2018-12-30", "None"]
    states = spark.createDataFrame([("Ohio", 0.025, 0.95), ("District of Columbia", 0.0, 1.0),
                                    ("Texas", 0.4, 0.5)], "state string, Positive double, Negative double")
    gaps = RP.sentiment_gap_by_state(states)
    assert {r["state"] for r in gaps.collect()} == {"Ohio", "Texas"}
    got = {r["state"]: r for r in RP.intensity_by_state(gaps).collect()}
    assert math.isclose(got["Ohio"]["pos_intensity"], 0.5)
    assert math.isclose(got["Texas"]["pos_intensity"], -1.0)
    assert got["Texas"]["neg_intensity"] is None


def test_score_series_has_both_axes(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    out = {(r["axis"], r["score"]): (r["Positive"], r["Negative"]) for r in RP.score_series(df).collect()}
    sub = _mean_by(rows, lambda r: r[8])
    com = _mean_by(rows, lambda r: r[5])
    assert {k for a, k in out if a == "submission"} == set(sub)
    assert {k for a, k in out if a == "comment"} == set(com)
    assert all(_close(out[("comment", k)], v) for k, v in com.items())
