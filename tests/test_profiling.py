"""The input profiles on small tables whose results were worked out by hand."""

from forumsense.operators import profiling as P

LABELS = "Input_id string, labeldjt string"


def _by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_label_distribution_groups_raw_codes(spark):
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("b", "1"), ("c", None), (None, None), ("d", " 1")], LABELS)
    assert _by_key(P.label_distribution(labels)) == {"1": (3, 2), None: (2, 1), " 1": (1, 1)}


def test_conflicting_labels_need_two_known_codes(spark):
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "-1"), ("a", None), ("b", "1"), ("b", "1"), ("c", None), ("c", "0")], LABELS)
    assert _by_key(P.conflicting_labels(labels)) == {"a": (["-1", "1"], 3)}


def test_label_join_coverage_classes(spark):
    comments = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    labels = spark.createDataFrame(
        [("a", "1"), ("a", "0"), (" A ", "1"), ("B", "1"), ("zz", "1"), (None, "1")], LABELS)
    assert _by_key(P.label_join_coverage(comments, labels)) == {
        "matched": (2, 1), "near": (2, 2), "missing": (2, 1)}


def test_orphan_comments_by_raw_link(spark):
    comments = spark.createDataFrame(
        [("1", "t3_s"), ("2", "t3_x"), ("2", "t3_x"), ("3", None), ("4", "t3"), ("5", "t1_s")],
        "id string, link_id string")
    stories = spark.createDataFrame([("s",), (None,)], "id string")
    assert _by_key(P.orphan_comments(comments, stories)) == {"t3_x": (2, 1), None: (1, 1), "t3": (1, 1)}


def test_flairs_that_only_nearly_name_a_region(spark):
    comments = spark.createDataFrame([(f,) for f in ("Ohio", "ohio ", "ohio ", None, "Mars")],
                                     "author_flair_text string")
    regions = spark.createDataFrame([("Ohio",), ("Texas",)], "value string")
    assert _by_key(P.flair_values_outside_regions(comments, regions)) == {
        "ohio ": (2, True), None: (1, False), "Mars": (1, False)}


def test_bodies_blanked_by_a_later_crawl(spark):
    versions = [("a", "t3_s", 1, "text"), ("a", "t3_s", 2, "[deleted]"),
                ("b", "t3_s", 1, "[removed]"), ("b", "t3_s", 2, "[deleted]"),
                ("c", "t3_s", 1, "[deleted]"), ("c", "t3_s", 2, "text"),
                ("d", "t3_s", 3, "[removed]"), ("d", "t3_s", 1, "text"), ("d", "t3_s", 2, "more"),
                ("e", "t3_u", 1, None), ("e", "t3_u", 2, "[deleted]")]
    comments = spark.createDataFrame(versions, "id string, link_id string, retrieved_on long, body string")
    assert _by_key(P.stale_recrawl_bodies(comments)) == {"s": (2, 5)}
