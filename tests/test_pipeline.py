"""The whole run on small built tables: stop, resume, and compare with an uninterrupted run."""

import random

from forumsense.operators.reports import REPORT_NAMES
from forumsense.plans import pipeline
from forumsense.plans.inputs import InputFolder
from forumsense.schemas import COMMENTS, HAND_LABELS, REGIONS, SUBMISSIONS
from forumsense.session import fresh_dir
from forumsense.sources.files import read_report
from forumsense.sources.stages import new_attempt

STATES = ["Texas", "Ohio", "Alaska", "District of Columbia"]


def _write_inputs(spark, folder, n=400, seed=11):
    # Made-up forum data for the test: comments lean positive or negative by their words.
    rnd = random.Random(seed)
    good, bad, filler = ["great", "love", "win"], ["awful", "hate", "lose"], ["the", "vote", "we", "a"]
    stories = [(f"s{i}", rnd.choice(["Big news", "Debate", None, "Debate"]), rnd.randint(-5, 50),
                1541462400, "poster", 10, "self.forum", False) for i in range(12)]
    comments, labels = [], []
    for i in range(n):
        label = rnd.choice(["1", "-1", "0", " 1", None])
        words = [rnd.choice(filler) for _ in range(5)]
        if label == "1":
            words.append(rnd.choice(good))
        elif label == "-1":
            words.append(rnd.choice(bad))
        body = " ".join(words) + rnd.choice(["", "!", " /s", ", ok."])
        cid = f"c{i:04d}"
        link = rnd.choice([f"t3_s{rnd.randint(0, 13)}", None, "t3"])
        comments.append((cid, link, link, "u", 1541462400 + rnd.randint(0, 6) * 86400, body,
                         rnd.choice(STATES + ["texas", None]), rnd.randint(-3, 9), 0, 0, None, 1))
        if i % 2 == 0:
            labels.append((cid, label))
    spark.createDataFrame(comments, COMMENTS).write.parquet(f"{folder}/comments.parquet")
    spark.createDataFrame(stories, SUBMISSIONS).write.parquet(f"{folder}/submissions.parquet")
    spark.createDataFrame(labels, HAND_LABELS).write.parquet(f"{folder}/hand_labels.parquet")
    spark.createDataFrame([(s,) for s in STATES], REGIONS).write.parquet(f"{folder}/state_names.parquet")


def _reports(spark, out_dir):
    out = {}
    for name in REPORT_NAMES:
        folder = pipeline.report_folder(spark, f"{out_dir}/reports", name)
        df = read_report(spark, folder, pipeline.REPORT_SCHEMAS[name])
        out[name] = sorted((tuple(r) for r in df.collect()), key=str)
    return out


def test_stopped_run_resumes_to_the_same_reports(spark):
    data = fresh_dir(spark, "test-pipeline-data")
    _write_inputs(spark, data)
    inputs = InputFolder(data)
    resumed, whole = fresh_dir(spark, "test-run-resumed"), fresh_dir(spark, "test-run-whole")

    first = pipeline.sentiment_report_run(spark, inputs, resumed, fraction=0.5, stop_after="score")
    assert {r["stage"] for r in first.collect()} == {
        "stage:comments", "stage:submissions", "stage:hand_labels", "train", "score"}
    # a report whose write stopped midway: files without a commit marker
    spark.range(3).write.parquet(new_attempt(f"{resumed}/reports/day"))

    log = {r["stage"]: r for r in pipeline.sentiment_report_run(
        spark, inputs, resumed, fraction=0.5).collect()}
    assert all(log[s]["reused"] for s in ("stage:comments", "train", "score"))
    assert log["report:day"]["reused"] is False

    pipeline.sentiment_report_run(spark, inputs, whole, fraction=0.5)
    assert _reports(spark, resumed) == _reports(spark, whole)
    assert log["report:overall"]["rows"] == 1


def _reused(log):
    return {r["stage"]: r["reused"] for r in log.collect()}


def test_reuse_follows_settings_and_files(spark):
    data, out = fresh_dir(spark, "test-reuse-data"), fresh_dir(spark, "test-reuse-run")
    _write_inputs(spark, data)
    inputs = InputFolder(data)

    def overall():
        folder = pipeline.report_folder(spark, f"{out}/reports", "overall")
        return read_report(spark, folder, pipeline.REPORT_SCHEMAS["overall"]).first()["Total Rows"]

    pipeline.sentiment_report_run(spark, inputs, out, fraction=0.3)
    few = overall()
    assert all(_reused(pipeline.sentiment_report_run(spark, inputs, out, fraction=0.3)).values())
    # another fraction: the same models, but new scores and new reports
    log = _reused(pipeline.sentiment_report_run(spark, inputs, out, fraction=1.0))
    assert log["train"] and not log["score"] and not log["report:overall"]
    assert overall() > few
    # a comment file replaced in place: nothing that was read from it is used again
    comments = spark.read.parquet(f"{data}/comments.parquet").limit(200).toPandas()
    spark.createDataFrame(comments, COMMENTS).write.mode("overwrite").parquet(f"{data}/comments.parquet")
    log = _reused(pipeline.sentiment_report_run(spark, inputs, out, fraction=1.0))
    assert not log["stage:comments"] and log["stage:submissions"]
    assert not log["train"] and not log["score"] and not log["report:overall"]
    # other files in the same folder are other inputs
    other = InputFolder(data, files=(("comments", "submissions.parquet"),))
    assert other.key(spark) != inputs.key(spark)
