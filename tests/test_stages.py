"""Resumable stages, ingest quarantine, upserts and incremental daily state."""

import uuid

from pyspark.sql import functions as F

from forumsense.operators.incremental import DailyState, day_totals, rates_from_totals, total_changes
from forumsense.session import fresh_dir
from forumsense.sources import current_table, ingest
from forumsense.sources.current_table import CurrentTable
from forumsense.sources.files import read_report, write_report
from forumsense.sources.stages import committed_attempt, load_or_compute, new_attempt
from forumsense.schemas import COMMENTS, DAILY_REPORT


def test_stage_reused_and_unfinished_attempt_rebuilt(spark):
    stage = fresh_dir(spark, "test-stage")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    df, reused = load_or_compute(spark, stage, build, "fp1")
    assert not reused and df.count() == 5
    df2, reused2 = load_or_compute(spark, stage, build, "fp1")
    assert reused2 and len(calls) == 1 and sorted(df2.collect()) == sorted(df.collect())
    # other parameters never reuse the stored table
    _, reused3 = load_or_compute(spark, stage, build, "fp2")
    assert not reused3 and len(calls) == 2
    # an attempt written without its commit marker is ignored and rebuilt
    stopped = fresh_dir(spark, "test-stage-stopped")
    spark.range(3).write.parquet(new_attempt(stopped))
    assert committed_attempt(spark, stopped, "fp") is None
    df4, reused4 = load_or_compute(spark, stopped, build, "fp")
    assert not reused4 and df4.count() == 5


def test_report_round_trip_keeps_types_and_text(spark):
    df = spark.createDataFrame([("2018-11-06", 0.25, 0.5), ("2018-11-07", 1.0 / 3, 0.0)],
                               "d string, Positive double, Negative double") \
        .selectExpr("cast(d as date) date", "Positive", "Negative")
    out = fresh_dir(spark, "test-report")
    write_report(df, out, ["date"])
    assert len([f for f in spark.read.text(out).inputFiles() if f.endswith(".csv")]) == 1
    back = read_report(spark, out, DAILY_REPORT)
    assert back.schema == DAILY_REPORT
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_labels_bound_by_header_name(spark):
    folder = fresh_dir(spark, "test-labels")
    # Made-up label rows for the test, with dirty codes and swapped column order.
    rows = [("1", "a"), (" 1", "b "), ("", "c"), (None, "d"), ("NA", "e")]
    df = spark.createDataFrame(rows, "labeldjt string, Input_id string")
    (df.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").csv(folder))
    got = ingest.read_hand_labels(spark, folder, "csv")
    assert got.columns == ["Input_id", "labeldjt"]
    checked = ingest.check_hand_labels(got, fresh_dir(spark, "test-q"))
    by_id = {r["Input_id"]: (r["labeldjt"], r["valid"]) for r in checked.collect()}
    assert by_id["a"] == ("1", True) and by_id["b "] == (" 1", False)
    assert by_id["d"] == (None, False)


def test_ingest_quarantine_counts(spark):
    rows = [("a", "t3_x", 1, "b"), (None, "t3_x", 1, "b"), ("c", None, 1, "b"),
            ("d", "t3_x", None, "b"), ("e", "t3_x", 1, None), (None, None, None, None)]
    full = [(i, l, "p", "u", t, b, None, 1, 0, 0, None, 1) for i, l, t, b in rows]
    c = spark.createDataFrame(full, COMMENTS)
    q = fresh_dir(spark, "test-quarantine")
    good = ingest.check_comments(c, q)
    bad = spark.read.parquet(q)
    assert good.count() == 1 and good.count() + bad.count() == len(rows)
    assert sorted(r["reason"] for r in bad.collect()) == sorted(
        ["null id", "null link_id", "null created_utc", "null body", "null id"])
    subs = spark.createDataFrame([("s1", "t"), ("s1", "t2"), ("s2", None), (None, "x")],
                                 "id string, title string")
    qs = fresh_dir(spark, "test-quarantine-subs")
    accepted = ingest.check_submissions(subs, qs)
    assert [r["id"] for r in accepted.collect()] == ["s2"]
    assert sorted(r["reason"] for r in spark.read.parquet(qs).collect()) == \
        ["null id", "repeated id", "repeated id"]


def test_current_table_upsert_skips_replayed_tag(spark):
    def c(i, v, body):
        return (i, "t3_x", "p", "u", 1, body, None, 1, 0, 0, None, v)
    base = spark.createDataFrame([c("a", 1, "one"), c("b", 1, "x")], COMMENTS)
    inc = spark.createDataFrame([c("a", 2, "two"), c("b", 0, "older"), c("n", 3, "new")], COMMENTS)
    table = CurrentTable(spark, fresh_dir(spark, "test-current"))
    table.create(base)
    assert table.upsert(inc, tag="batch-1")
    assert not table.upsert(inc, tag="batch-1")
    got = {r["id"]: r["body"] for r in table.read().collect()}
    assert got == {"a": "two", "b": "x", "n": "new"}


def test_daily_state_folds_equal_full_recompute(spark):
    rows = [(1541462400 + (i % 4) * 86400, i % 2, (i // 2) % 2, i) for i in range(40)] + [(None, 1, 1, 99)]
    df = spark.createDataFrame(rows, "created_utc bigint, pos int, neg int, retrieved_on bigint")
    state = DailyState(spark, fresh_dir(spark, "test-daily"))
    state.fold_in(df.where("retrieved_on < 20"))
    state.fold_in(df.where("retrieved_on >= 20"))
    state.fold_in(df.limit(0))
    full = rates_from_totals(day_totals(df))
    def rowset(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert rowset(state.report()) == rowset(full)


def test_fresh_dirs_are_unique(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert uuid.UUID(fresh_dir(spark, "x").rsplit("/", 1)[1])


def test_bzip2_json_lines_round_trip(spark):
    from forumsense.sources.files import read_json
    rows = [("a", "t3_x", "p", None, 1541462400, "café \U0001F600 /s", "Ohio", -3, 0, 1, None, 5),
            ("b", None, "t1_a", "u", None, None, None, None, 1, 0, 9, 6)]
    df = spark.createDataFrame(rows, COMMENTS)
    folder = fresh_dir(spark, "test-json")
    df.write.option("compression", "bzip2").json(folder)
    assert all(f.endswith(".bz2") for f in spark.read.text(folder).inputFiles())
    back = read_json(spark, folder, COMMENTS)
    assert back.schema == COMMENTS
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_daily_series_parses_dates_in_order(spark):
    from forumsense.operators.reports import daily_series
    report = spark.createDataFrame([("2018-11-07", 0.5, 0.1), ("2018-11-06", 0.2, 0.3)],
                                   "date string, Positive double, Negative double")
    out = daily_series(report).collect()
    assert [str(r["date"]) for r in out] == ["2018-11-06", "2018-11-07"]


def test_stage_raw_files_of_mixed_formats(spark):
    from forumsense.plans.inputs import InputFolder
    from forumsense.plans.pipeline import stage_raw_inputs, staged_summary
    from forumsense.schemas import SUBMISSIONS
    root = fresh_dir(spark, "test-raw")
    comments = spark.createDataFrame([("a", "t3_s", "t3_s", "u", 1, "hi", None, 1, 0, 0, None, 1),
                                      ("b", None, "t1_a", None, None, None, "Ohio", None, 1, 0, 2, 3)],
                                     COMMENTS)
    comments.write.option("compression", "bzip2").json(f"{root}/comments.json.bz2")
    spark.createDataFrame([("s", "T", 3, 1, "p", 2, "self.forum", False)], SUBMISSIONS) \
        .write.option("compression", "bzip2").json(f"{root}/submissions.json.bz2")
    # Made-up label rows for the test, with a padded code.
    (spark.createDataFrame([("a", " 1"), ("b", "-1")], "Input_id string, labeldjt string")
        .coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
        .csv(f"{root}/labels.csv"))
    inputs = InputFolder(root, files=(("comments", "comments.json.bz2"),
                                      ("submissions", "submissions.json.bz2"),
                                      ("hand_labels", "labels.csv")))
    staged, reused = stage_raw_inputs(spark, inputs, fresh_dir(spark, "test-raw-staged"))
    assert not any(reused.values())
    counts = {r["table_name"]: (r["rows"], r["columns"]) for r in staged_summary(spark, staged).collect()}
    assert counts == {"comments": (2, 12), "submissions": (1, 8), "hand_labels": (2, 2)}
    assert sorted(staged["comments"].collect(), key=str) == sorted(comments.collect(), key=str)
    assert {r["labeldjt"] for r in staged["hand_labels"].collect()} == {" 1", "-1"}


def test_markers_find_newest_and_tags(spark):
    from forumsense.sources.markers import has_tag, newest_target, write_marker
    folder = fresh_dir(spark, "test-markers")
    assert newest_target(spark, folder) is None and not has_tag(spark, folder, "a")
    for i, tag in enumerate(["a", "b", "a", "c"]):
        write_marker(spark, folder, f"target-{i}", tag)
    assert newest_target(spark, folder) == "target-3"
    assert newest_target(spark, folder, "a") == "target-2"
    assert has_tag(spark, folder, "b") and not has_tag(spark, folder, "zzz")


def _comment(i, v, body):
    return (i, "t3_x", "p", "u", 1, body, None, 1, 0, 0, None, v)


def test_upsert_writes_only_the_increment(spark):
    table = CurrentTable(spark, fresh_dir(spark, "test-increments"))
    table.create(spark.createDataFrame([_comment(f"k{i}", 1, "x") for i in range(50)], COMMENTS))
    table.upsert(spark.createDataFrame([_comment("k1", 2, "y"), _comment("k1", 1, "x"),
                                        _comment("new", 1, "z")], COMMENTS))
    _, increments = table.increments()
    assert len(increments) == 1 and spark.read.parquet(*increments).count() == 2
    before = sorted(table.read().collect())
    assert len(before) == 51
    table.compact()
    assert table.increments()[1] == [] and sorted(table.read().collect()) == before


def test_upserts_during_compaction_are_kept(spark, monkeypatch):
    table = CurrentTable(spark, fresh_dir(spark, "test-compaction"))
    table.create(spark.createDataFrame([_comment("a", 1, "a1"), _comment("b", 1, "b1")], COMMENTS))
    table.upsert(spark.createDataFrame([_comment("a", 2, "a2")], COMMENTS))
    write, late = current_table.write_parquet, [_comment("c", 1, "c1"), _comment("b", 5, "b5")]

    def write_while_others_upsert(df, path):
        if "/complete/" in path and late:
            row = late.pop()
            CurrentTable(spark, table.folder).upsert(spark.createDataFrame([row], COMMENTS))
        write(df, path)

    monkeypatch.setattr(current_table, "write_parquet", write_while_others_upsert)
    want = {"a": "a2", "b": "b5"}
    for _ in range(2):
        table.compact()
        assert {r["id"]: r["body"] for r in table.read().collect()} == want
        assert len(table.increments()[1]) == 1
        want["c"] = "c1"
    table.compact()
    assert table.increments()[1] == [] and {r["id"]: r["body"] for r in table.read().collect()} == want
    wanted = spark.createDataFrame([("b",), ("zzz",)], "id string")
    assert [r["body"] for r in table.rows_of(wanted).collect()] == ["b5"]


def test_signed_changes_per_day(spark):
    schema = "created_utc bigint, pos int, neg int"
    old = spark.createDataFrame([(1541462400, 1, 0), (1541548800, 0, 1), (None, 1, 1)], schema)
    new = spark.createDataFrame([(1541548800, 1, 1), (None, 0, 0)], schema)
    state = DailyState(spark, fresh_dir(spark, "test-signed"))
    state.fold_in(old)
    state.add(total_changes(new, old.where("pos = 1")))  # the first day loses its only row
    assert {str(r["date"]): tuple(r)[1:] for r in state.totals().collect()} == {"2018-11-07": (1, 2, 2), "None": (0, 0, 1)}


def test_a_retried_fold_counts_once(spark):
    day = spark.createDataFrame([(1541462400, 1, 0)], "created_utc bigint, pos int, neg int")
    state = DailyState(spark, fresh_dir(spark, "test-daily-retry"))
    assert state.fold_in(day, tag="monday")
    assert not state.fold_in(day, tag="monday")
    assert state.fold_in(day, tag="tuesday")
    assert [r["rows"] for r in state.totals().collect()] == [2]


def test_report_titles_with_line_breaks_and_quotes(spark):
    from forumsense.schemas import TITLE_REPORT
    # Made-up titles for the test.
    titles = ["two\nlines", 'a "quoted" word, and more', "ends in a backslash\\", '"', "plain"]
    df = spark.createDataFrame([(t, 0.5) for t in titles], "title string, Percentage double")
    out = fresh_dir(spark, "test-titles")
    write_report(df, out, ["title"])
    assert sorted(r["title"] for r in read_report(spark, out, TITLE_REPORT).collect()) == sorted(titles)


def test_one_work_folder_per_session(spark):
    from forumsense.session import work_root
    assert work_root(spark) == work_root(spark)
