"""Influence of authors and intervals of daily shares against plain Python on made-up comments."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumsense.operators import influence
from forumsense.operators.influence import author_influence
from forumsense.operators.intervals import daily_share_intervals

COMMENTS = "id string, parent_id string, author string"
SCORED = "submission_id string, created_utc bigint, pos int, neg int"


def _influence(rows):
    """The stated balance, solved as a system of linear equations."""
    by_id = {i: a for i, _, a in rows if a not in (None, "[deleted]")}
    names = sorted(set(by_id.values()))
    place = {a: k for k, a in enumerate(names)}
    answers = Counter((by_id[i], by_id[p[3:]]) for i, p, _ in rows
                      if i in by_id and p.startswith("t1_") and p[3:] in by_id and by_id[i] != by_id[p[3:]])
    given = Counter()
    for (a, _), n in answers.items():
        given[a] += n
    moves = np.full((len(names), len(names)), 1 / len(names))  # column: from, row: to
    for a in given:
        moves[:, place[a]] = 0
    for (a, b), n in answers.items():
        moves[place[b], place[a]] = n / given[a]
    r = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    received = Counter()
    for (_, b), n in answers.items():
        received[b] += n
    return {a: (received[a], pytest.approx(r[k], rel=1e-8)) for a, k in place.items()}


def test_influence_solves_its_balance(spark):
    rnd = random.Random(6)
    rows = [(f"c{i}", rnd.choice(["t3_s", f"t1_c{rnd.randint(0, 299)}", "t1_c1"]),
             rnd.choice(["busy", "[deleted]", None, "Busy", *[f"u{k}" for k in range(60)]])) for i in range(300)]
    rows += [("x1", "t1_x2", "left"), ("x2", "t1_x1", "right"), ("x3", "t1_gone", "alone")]  # two who only answer each other
    got = author_influence(spark.createDataFrame(rows, COMMENTS).repartition(3)).collect()
    assert {r["author"]: (r["answers"], r["influence"]) for r in got} == _influence(rows)
    assert sum(r["influence"] for r in got) == pytest.approx(1)


def test_influence_steps_move_numbers_instead_of_names(spark, monkeypatch):
    moved, step = set(), influence._step
    monkeypatch.setattr(influence, "_step", lambda links, values: moved.update(links.dtypes) or step(links, values))
    rows = [("a", "t3_s", "ann"), ("b", "t1_a", "bob"), ("c", "t1_b", "ann")]
    author_influence(spark.createDataFrame(rows, COMMENTS))
    assert moved == {("author", "bigint"), ("answered", "bigint"), ("share", "double")}


def test_influence_without_answers(spark):
    got = author_influence(spark.createDataFrame([("a", "t3_s", "x"), ("b", "t1_b", "y")], COMMENTS)).collect()
    assert {tuple(r) for r in got} == {("x", 0, 0.5), ("y", 0, 0.5)}
    assert author_influence(spark.createDataFrame([], COMMENTS)).count() == 0


def test_intervals_hold_the_stated_share_of_redraws(spark):
    rnd = random.Random(7)
    rows = [("only", 5, int(i % 3 == 0), 0) for i in range(10)] + [("s1", None, 1, 0), ("s2", None, 0, 1)]
    for story in range(40):
        mood = rnd.random()
        rows += [(f"s{story}", (1 + story % 2) * 86400 + i, int(rnd.random() < mood), int(rnd.random() < 0.3))
                 for i in range(rnd.choice([1, 1, 2, 30]))]
    df = spark.createDataFrame(rows, SCORED)
    got = {r["date"]: r for r in daily_share_intervals(df.repartition(3)).collect()}
    assert got == {r["date"]: r for r in daily_share_intervals(df.repartition(5)).collect()}
    days = defaultdict(lambda: defaultdict(lambda: np.zeros(3)))
    for story, t, pos, neg in rows:
        days[None if t is None else datetime.date(1970, 1, 1 + t // 86400)][story] += (1, pos, neg)
    assert set(got) == set(days)
    draws = np.random.default_rng(8)
    for day, stories in days.items():
        sums, r = np.array(list(stories.values())), got[day]
        assert (r["comments"], r["stories"]) == (sums[:, 0].sum(), len(stories))
        drawn = draws.poisson(1, (40000, len(stories))) @ sums
        drawn = drawn[drawn[:, 0] > 0]
        for k, name in ((1, "Positive"), (2, "Negative")):
            assert r[name] == sums[:, k].sum() / sums[:, 0].sum()
            low, high, shares = r[f"{name.lower()}_low"], r[f"{name.lower()}_high"], drawn[:, k] / drawn[:, 0]
            assert (shares < low).mean() <= 0.05 and (shares <= low).mean() >= 0.01
            assert (shares > high).mean() <= 0.05 and (shares >= high).mean() >= 0.01
    one = got[datetime.date(1970, 1, 1)]
    assert one["positive_low"] == one["positive_high"] == one["Positive"] == 0.4
    assert daily_share_intervals(df.limit(0)).count() == 0
