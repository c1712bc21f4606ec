"""URL verdicts and nearest neighbours on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from forumsense.llm import nearest, url_reputation


def test_url_parts_and_rules(spark):
    cases = {  # url: (host, path, rule)
        "http://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/"),
        "https://a.example.org/en/12#x": ("a.example.org", "/en/12", "example.org/en/1"),
        "x://org": ("org", "", None), "http://org/": ("org", "/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://b.com/fr/a://c": ("b.com", "/fr/a://c", "com/fr/"), "http://b.com?/de/": ("b.com", "", None),
        "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    rows = url_reputation.with_url_parts(pages).withColumn("r", url_reputation.matching_rule()["name"]).collect()
    assert {r["url"]: (r["host"], r["path"], r["r"]) for r in rows} == cases


def test_few_outcomes_are_shrunk_and_bad_hosts_blocked(spark):
    outcomes = ([("bad.x.net", 1)] * 60 + [("new.x.net", 1)] + [("good.y.net", 0)] * 300
                + [("other.y.net", 0)] * 80 + [("quiet.y.net", None)] * 3)
    table = spark.createDataFrame(outcomes, "host string, bad int")
    by_host = {r["host"]: r for r in url_reputation.host_reputation(table).collect()}
    assert by_host["bad.x.net"]["bound"] > 0.5 > by_host["good.y.net"]["mean"]
    assert by_host["good.y.net"]["mean"] < by_host["new.x.net"]["mean"] < 1
    assert by_host["quiet.y.net"]["n"] == 0
    pages = spark.createDataFrame([(1, "http://bad.x.net/a"), (2, "http://good.y.net/a"), (3, None),
                                   (4, "http://unseen.org/x")], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_reputation.judge_pages(pages, table).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "allow"}
    assert url_reputation.judge_pages(pages, table.limit(0)).count() == 4


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    outcomes = [("a.bad.co.uk", 1)] * 50 + [("b.good.co.uk", 0)] * 50 + [("x.bad.co.uk", None), ("y.good.co.uk", None)]
    table = spark.createDataFrame(outcomes, "host string, bad int")
    known = {r["host"]: r["mean"] for r in url_reputation.host_reputation(table).collect()}
    assert known["x.bad.co.uk"] > 0.7 and known["y.good.co.uk"] < 0.3
    by_last_label = {r["host"]: r["mean"] for r in url_reputation.host_reputation(table, suffixes=()).collect()}
    assert by_last_label["x.bad.co.uk"] == by_last_label["y.good.co.uk"]
    levels = url_reputation._levels(spark.createDataFrame(
        [("a.b.co.uk",), ("co.uk",), ("uk",), ("",), ("a.b.com",)], "host string"), url_reputation.SUFFIXES).collect()
    assert [tuple(r) for r in levels] == [("a.b.co.uk", "co.uk", "b.co.uk"), ("co.uk", "co.uk", "co.uk"), ("uk", "uk", "uk"),
                                          ("", "", ""), ("a.b.com", "com", "b.com")]


def test_columns_named_like_those_added_are_replaced(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "h", 0.5, "r")] * 2,
                                  "page_id long, url string, host string, bad_rate double, kept string")
    judged = url_reputation.judge_pages(pages, spark.createDataFrame([("a.org", 0)], "host string, bad int")).collect()
    assert [(r["page_id"], r["host"], r["kept"], r["rule"], r["verdict"]) for r in judged] == [
        (1, "a.org", "r", "org/", "allow")] * 2


def test_nearest_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 8)).astype(np.float32)
    x[1000:1300] = x[1000]  # a large group of equal vectors
    odd = [(9001, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [None] * 8), (9080, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd,
                                  "vec_id long, embedding array<float>")
    rows = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    found, hits = {}, 0
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20)) and all(len(f) == 10 for f in found.values())
    d = x.astype(np.float64)
    for q, near in found.items():
        scores = d @ d[q]
        assert all(abs(scores[i] - s) < 1e-9 and i != q for i, s in near)
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        scores[q] = -np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(len(d)), -scores))[:10]))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(90, 8))
    # Every id twice, some five times more, and some with a second, different vector.
    rows = [(i, v) for i, v in enumerate(x)] * 2 + [(i, x[i]) for i in range(30)] * 5
    rows += [(i, v) for i, v in enumerate(rng.normal(size=(40, 8)))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table.repartition(4), F.col("vec_id") % 20 == 0, k=10, recall=1.0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == [0, 20, 40, 60, 80]
    hits = 0
    for q, near in found.items():
        best = {}
        for a in (v for i, v in rows if i == q):
            for i, b in rows:
                if i != q:
                    best[i] = max(best.get(i, -np.inf), float(a @ b))
        expected = sorted(best, key=lambda i: (-best[i], i))[:10]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 11)) and len({i for _, i, _ in near}) == 10
        assert all(abs(best[i] - s) < 1e-9 for _, i, s in near if i in expected)
        hits += len({i for _, i, _ in near} & set(expected))
    assert hits >= 48
