"""Joins, filters, samples, splits and version handling on small built tables."""

import hashlib

from pyspark.sql import functions as F

from forumsense.functions import columns as C
from forumsense.operators import relational as R
from forumsense.schemas import COMMENTS

REGIONS = ["Texas", "District of Columbia", "Ohio"]


def _comments(spark, rows):
    full = []
    for r in rows:
        d = dict(id=None, link_id=None, parent_id="t3_x", author="a", created_utc=0, body="b",
                 author_flair_text=None, score=1, controversiality=0, gilded=0, edited=None,
                 retrieved_on=1)
        d.update(r)
        full.append(tuple(d[f.name] for f in COMMENTS.fields))
    return spark.createDataFrame(full, COMMENTS)


def test_join_labels_multiplies_repeats(spark):
    c = _comments(spark, [dict(id="a", retrieved_on=1), dict(id="a", retrieved_on=2),
                          dict(id="b"), dict(id="c ")])
    lab = spark.createDataFrame([("a", "1"), ("a", "-1"), ("A", "1"), ("c", "0")],
                                "Input_id string, labeldjt string")
    out = R.join_labels(c, lab)
    assert out.columns == ["id", "body", "labeldjt"]
    assert out.count() == 4
    assert out.where("id = 'a'").count() == 4


def test_drop_sarcasm_and_quotes(spark):
    bodies = ["sure /s", "see r/science", "&gt; quote", None, "sure /S", "> quote", "a &gt; b", " &gt;x"]
    c = _comments(spark, [dict(id=str(i), body=b) for i, b in enumerate(bodies)])
    kept = sorted(r["body"] for r in R.drop_sarcasm_and_quotes(c).collect())
    assert kept == sorted(["sure /S", "> quote", "a &gt; b", " &gt;x"])


def test_strip_prefix_and_join_submissions(spark):
    c = _comments(spark, [dict(id="1", link_id="t3_abc"), dict(id="2", link_id="t1_abc"),
                          dict(id="3", link_id="t3"), dict(id="4", link_id=None),
                          dict(id="5", link_id="t3_zzz")])
    got = dict(c.select("id", C.strip_id_prefix("link_id").alias("s")).collect())
    assert got == {"1": "abc", "2": "abc", "3": "", "4": None, "5": "zzz"}
    subs = spark.createDataFrame([("abc", "T", 7)], "id string, title string, score bigint")
    j = R.join_submissions(c, subs)
    assert sorted(r["comment_id"] for r in j.collect()) == ["1", "2"]
    assert j.columns == ["comment_id", "link_id", "created_utc", "body", "author_flair_text",
                         "comment_score", "submission_id", "title", "submission_score"]


def test_restrict_to_regions_is_exact(spark):
    flairs = ["Texas", "District of Columbia", "texas", "Puerto Rico", None, "Texas ", "TEXAS", "DC"]
    c = _comments(spark, [dict(id=str(i), author_flair_text=f) for i, f in enumerate(flairs)])
    regions = spark.createDataFrame([(r,) for r in REGIONS], "value string")
    out = R.restrict_to_regions(c, regions)
    assert sorted(r["state"] for r in out.collect()) == ["District of Columbia", "Texas"]


def test_epoch_to_date_time_zones(spark):
    df = spark.createDataFrame([(1500000000,), (None,), (-1,)], "t bigint")
    r = df.select(C.epoch_to_date("t").alias("u"),
                  C.epoch_to_date("t", "America/Los_Angeles").alias("la")).collect()
    assert str(r[0]["u"]) == "2017-07-14" and str(r[0]["la"]) == "2017-07-13"
    assert r[1]["u"] is None and r[1]["la"] is None
    assert str(r[2]["u"]) == "1969-12-31"


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.2, 0.25), (0.21, 0.26), (None, None)], "p double, q double")
    got = [(r[0], r[1]) for r in df.select(C.exceeds("p", 0.2), C.exceeds("q", 0.25)).collect()]
    assert got == [(0, 0), (1, 1), (0, 0)]


def test_polarity_labels_no_trimming(spark):
    codes = ["1", "-1", "0", " 1", "1.0", "NA", "", None]
    lab = spark.createDataFrame([(str(i), c) for i, c in enumerate(codes)],
                                "Input_id string, labeldjt string")
    got = [(r["positive"], r["negative"]) for r in R.polarity_labels(lab).orderBy(
        F.col("Input_id").cast("int")).collect()]
    assert got == [(1, 0), (0, 1)] + [(0, 0)] * 6


def _h(salt, key):
    return int(hashlib.md5((salt + key).encode()).hexdigest()[:8], 16) / 2 ** 32


def test_sample_matches_hash_and_nests(spark):
    ids = [f"id{i}" for i in range(400)]
    c = _comments(spark, [dict(id=i, retrieved_on=v) for i in ids for v in (1, 2)])
    small = {r["id"] for r in R.sample_by_key(c, "id", 0.1).collect()}
    big = {r["id"] for r in R.sample_by_key(c.repartition(7), "id", 0.3).collect()}
    assert small == {i for i in ids if _h("sample:", i) < 0.1}
    assert small <= big
    # every version of a sampled id is kept
    assert R.sample_by_key(c, "id", 0.1).count() == 2 * len(small)


def test_split_is_per_polarity_and_shared_by_repeats(spark):
    rows = spark.createDataFrame([(f"k{i % 50}", "b", "1" if i % 3 else "-1") for i in range(150)],
                                 "id string, body string, labeldjt string")
    out = R.split_labelled_rows(rows).collect()
    assert len(out) == 300
    for r in out:
        want = "train" if _h(f"split-{r['polarity']}:", r["id"]) < 0.5 else "test"
        assert r["half"] == want
    halves = {}
    for r in out:
        halves.setdefault((r["id"], r["polarity"]), set()).add(r["half"])
    assert all(len(v) == 1 for v in halves.values())


def test_latest_versions_and_idempotent_merge(spark):
    c = _comments(spark, [
        dict(id="a", retrieved_on=1, body="old", score=1),
        dict(id="a", retrieved_on=3, body="[deleted]", score=None),
        dict(id="a", retrieved_on=2, body="mid"),
        dict(id="b", retrieved_on=5, body="x"), dict(id="b", retrieved_on=5, body="x"),
    ])
    latest = {r["id"]: r for r in R.latest_versions(c).collect()}
    assert latest["a"]["body"] == "[deleted]" and latest["a"]["score"] is None
    assert latest["b"]["retrieved_on"] == 5 and len(latest) == 2
    base = c.where("retrieved_on < 3")
    inc = c.where("retrieved_on >= 3")
    once = R.merge_versions(R.latest_versions(base), inc)
    twice = R.merge_versions(once, inc)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(R.latest_versions(c).collect())
    # an older row arriving later never replaces a newer one
    stale = R.merge_versions(R.latest_versions(c), c.where("retrieved_on = 1"))
    assert {r["id"]: r["body"] for r in stale.collect()}["a"] == "[deleted]"


def test_filter_flagged_and_drop_null_keys(spark):
    df = spark.createDataFrame([(1, 0, "a"), (0, 1, None), (1, 1, "b"), (None, 0, "c")],
                               "pos int, neg int, k string")
    assert R.filter_flagged(df, "pos").count() == 2
    assert R.filter_flagged(df, "neg").count() == 2
    assert sorted(r["k"] for r in R.drop_null_keys(df, ["k"]).collect()) == ["a", "b", "c"]


def test_builtin_regions_feed_the_state_filter(spark):
    from forumsense.sources.ingest import default_regions
    regions = default_regions(spark)
    assert regions.count() == 51 and regions.columns == ["value"]
    c = _comments(spark, [dict(id="1", author_flair_text="Wyoming"),
                          dict(id="2", author_flair_text="Puerto Rico")])
    assert [r["state"] for r in R.restrict_to_regions(c, regions).collect()] == ["Wyoming"]


def test_broadcast_only_below_the_size_limit(spark):
    from forumsense.operators.sizing import broadcast_if_small
    big = spark.range(100000).selectExpr("cast(id as string) k")
    lookup = spark.range(5).selectExpr("cast(id as string) k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(lookup, limit=10), "k", "left_semi")
        plain = big.join(broadcast_if_small(lookup, limit=2), "k", "left_semi")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_takes_both_paths_alike(spark, monkeypatch):
    from forumsense.operators import sizing
    c = _comments(spark, [dict(id=f"k{i % 30}", retrieved_on=i, body=f"v{i}") for i in range(90)])
    base, inc = R.latest_versions(c.where("retrieved_on < 50")), c.where("retrieved_on >= 40")
    broadcast_path = sorted(R.merge_versions(base, inc).collect())
    monkeypatch.setattr(R, "fits_broadcast", lambda df, limit=sizing.BROADCAST_ROW_LIMIT: False)
    shuffle_path = sorted(R.merge_versions(base, inc).collect())
    assert broadcast_path == shuffle_path == sorted(R.latest_versions(c).collect())


def test_split_and_sample_unchanged_by_partitioning(spark):
    import random
    rnd = random.Random(9)
    rows = [(f"id{rnd.randint(0, 300)}", "b", rnd.choice(["1", "-1", "0", None])) for _ in range(600)]
    df = spark.createDataFrame(rows, "id string, body string, labeldjt string")
    a = sorted(R.split_labelled_rows(df.coalesce(1)).collect(), key=str)
    b = sorted(R.split_labelled_rows(df.repartition(13, "labeldjt")).collect(), key=str)
    assert a == b
    # each (row, polarity) is in exactly one half, and both halves together are all rows
    assert len(a) == 2 * len(rows)
    for polarity in ("positive", "negative"):
        halves = [r["half"] for r in a if r["polarity"] == polarity]
        assert set(halves) <= {"train", "test"} and len(halves) == len(rows)


def test_keyless_sample_and_split(spark):
    df = spark.range(2000).coalesce(2)
    sample = R.sample_rows(df, 0.1, seed=3)
    assert 100 < sample.count() < 300
    assert sorted(sample.collect()) == sorted(R.sample_rows(df, 0.1, seed=3).collect())
    a, b = R.split_rows(df, (0.5, 0.5), seed=3)
    ids_a, ids_b = {r[0] for r in a.collect()}, {r[0] for r in b.collect()}
    assert not ids_a & ids_b and len(ids_a | ids_b) == 2000
