"""Bursts, earlier comments, turns, authors and terms against plain Python on made-up comments."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from forumsense.operators import authors, terms

DAY = 86_400
SCORED = "comment_id string, submission_id string, created_utc bigint, pos int, neg int"


@pytest.fixture(scope="module")
def scored():
    rnd = random.Random(2)
    rows = []
    for i in range(1500):
        t = 1541462400 + rnd.choice([0, 1, 2, 3, 5]) * DAY + rnd.choice([0, 1799, 1800, 1801, 3600, 40000, 86399]) + rnd.randint(0, 40) * 900
        story = rnd.choice(["hot"] * 5 + ["a", "b", "c"])
        late = t > 1541462400 + 2 * DAY
        rows.append((f"c{i:04}", story, t if rnd.random() > 0.02 else None, int(rnd.random() < (0.6 if late else 0.2)), i % 2))
    return rows + [("alone", "single", 5, 1, 0), ("undated", "single", None, 1, 1)]


def test_authors_of_periods_from_daily_summaries(spark):
    rnd = random.Random(3)
    rows = [(f"user{rnd.randint(0, 3000)}", 1541376000 + rnd.randint(0, 40) * DAY) for _ in range(20000)]
    rows += [("[deleted]", 1541376000), (None, 1541376000), ("user1", None), ("User1", 5 * DAY), ("user1", 5 * DAY)]
    exact = defaultdict(set)
    for author, t in rows:
        if author not in (None, "[deleted]") and t is not None:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=t // DAY)
            for start in (("day", day), ("week", day - datetime.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                exact[start].add(author)
    df = spark.createDataFrame(rows, "author string, created_utc bigint")
    halves = authors.authors_per_day(df.limit(12000)).union(authors.authors_per_day(df))  # many rows twice
    got = {(r["period"], r["start"]): r["authors"] for r in authors.authors_by_period(halves).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())


def _term_rows(spark):
    rnd = random.Random(4)
    start = datetime.date(2018, 11, 1)
    rows = []
    for i in range(900):
        state, day = rnd.choice(["Ohio", "Ohio", "Texas", "Iowa"]), rnd.choice([0, 1, 2, 3, 12, 13, 30])
        found = {"always"} | {f"w{rnd.randint(0, 60)}" for _ in range(5)}
        found |= {state.lower()} if rnd.random() < 0.3 else set()
        rows.append((state, start + datetime.timedelta(days=day), sorted(found | ({"news"} if day in (3, 13) else set()))))
    return rows, spark.createDataFrame(rows, "state string, date date, terms array<string>")


def test_telling_terms_equal_the_formula(spark):
    rows, df = _term_rows(spark)
    size, count = Counter(s for s, _, _ in rows), Counter((s, t) for s, _, ts in rows for t in ts)
    got = defaultdict(list)
    for r in terms.telling_terms(df).collect():
        got[r["state"]].append((-r["weight"], r["term"], r["comments"], r["other_comments"], r["log_odds"]))
    assert set(got) == set(size)
    for state, n in size.items():
        m, want = len(rows) - n, []
        for (s, term), y in count.items():
            z = sum(c for (o, t), c in count.items() if t == term and o != state)
            q = (y + z) / (n + m)
            if s == state and q < 1:
                a, b, c, d = y + 100 * q, n - y + 100 * (1 - q), z + 100 * q, m - z + 100 * (1 - q)
                odds = math.log(a / b) - math.log(c / d)
                want.append((-odds / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d), term, y, z, odds))
        want = sorted(want)[:20]
        assert [x[1:4] for x in sorted(got[state])] == [x[1:4] for x in want]
        assert [x[0] for x in sorted(got[state])] == pytest.approx([x[0] for x in want])
        assert want[0][1] == state.lower()


def test_trending_terms_equal_the_formula(spark):
    rows, df = _term_rows(spark)
    got = defaultdict(dict)
    for r in terms.trending_terms(df).collect():
        got[r["date"]][r["term"]] = (r["share"], r["earlier_share"], r["rise"])
    days = {d for _, d, _ in rows}
    want = {}
    for day in days:
        now = [ts for _, d, ts in rows if d == day]
        before = [ts for _, d, ts in rows if 1 <= (day - d).days <= 7]
        if before:
            shares = {t: (sum(t in ts for ts in now) / len(now), sum(t in ts for ts in before) / len(before))
                      for t in {t for ts in now for t in ts}}
            first = sorted(shares, key=lambda t: (shares[t][1] - shares[t][0], t))[:20]
            want[day] = {t: pytest.approx((*shares[t], shares[t][0] - shares[t][1])) for t in first}
    assert dict(got) == want and 0 < len(want) < len(days)


def test_terms_of_readable_comments(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([("a", "vote vote now"), ("b", None), ("c", "[deleted]"), ("d", "[removed]"), ("e", "")],
                               "id string, body string")
    got = {r["id"]: set(r["terms"]) for r in terms.comment_terms(df, ["id"]).collect()}
    assert got == {"a": {"vote", "now", "vote_vote", "vote_now", "vote_vote_now"}, "e": set()}
