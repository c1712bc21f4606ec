"""The whole sentiment run: stage, train, score a sample, write seven reports.

Every stage is resumable (see ``forumsense.sources.stages``): a rerun after a
stop reuses each finished stage, rebuilds the ones that did not finish, and
ends with the same reports as an uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense import schemas
from forumsense.operators.reports import REPORT_NAMES, all_rates, chart_points, reports_from_rates
from forumsense.plans.inputs import InputFolder
from forumsense.plans.scoring import score_comment_sample
from forumsense.plans.training import train_sentiment_models
from forumsense.sources.files import read_report, write_report
from forumsense.sources.stages import fingerprint, load_or_compute, load_or_run, newest_attempt

STAGE_ORDER = ("stage", "train", "score", "reports")
REPORT_SCHEMAS = {
    "overall": schemas.OVERALL_REPORT,
    "day": schemas.DAILY_REPORT,
    "state": schemas.STATE_REPORT,
    "submission_score": schemas.SUBMISSION_SCORE_REPORT,
    "comment_score": schemas.COMMENT_SCORE_REPORT,
    "top_positive": schemas.TITLE_REPORT,
    "top_negative": schemas.TITLE_REPORT,
}
REPORT_ORDER = {
    "overall": None, "day": ["date"], "state": ["state"],
    "submission_score": ["submission_score"], "comment_score": ["comment_score"],
    "top_positive": ["Percentage", "title"], "top_negative": ["Percentage", "title"],
}
STAGED_TABLES = ("comments", "submissions", "hand_labels")


def stage_raw_inputs(spark: SparkSession, inputs: InputFolder,
                     store_dir: str) -> tuple[dict[str, DataFrame], dict[str, bool]]:
    """Store each raw input, read with its declared schema, as a staged Parquet table.

    Returns the staged tables (re-read from storage) and which were reused.
    A finished stage is reused while the raw files are the same, or gone.
    """
    readers = {"comments": inputs.comments, "submissions": inputs.submissions,
               "hand_labels": inputs.hand_labels}
    staged, reused = {}, {}
    for name in STAGED_TABLES:
        files = inputs.file_key(spark, name)
        done = newest_attempt(spark, f"{store_dir}/{name}") if files is None else None
        if done is not None:
            staged[name], reused[name] = spark.read.parquet(done), True
            continue
        fp = fingerprint(source=inputs.path(name), files=files)
        staged[name], reused[name] = load_or_compute(
            spark, f"{store_dir}/{name}", lambda r=readers[name]: r(spark), fp)
    return staged, reused


def staged_summary(spark: SparkSession, staged: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows, columns`` of the staged tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_rows(staged: dict[str, DataFrame]) -> DataFrame:
    """Every row of the staged tables in one layout: ``source, id, created_utc, score, text``."""
    none = F.lit(None).cast("bigint")
    columns = {"comments": ("id", "created_utc", "score", "body"),
               "submissions": ("id", "created_utc", "score", "title"),
               "hand_labels": ("Input_id", none, none, "labeldjt")}
    parts = [staged[name].select(F.lit(name), *columns[name]).toDF(
        "source", "id", "created_utc", "score", "text") for name in STAGED_TABLES]
    return parts[0].union(parts[1]).union(parts[2])


def report_fingerprint(scored: DataFrame, regions: DataFrame, source_key: str, k: int) -> str:
    """Changes with the stored scores, the regions and ``k``.

    ``source_key`` is for scores that are not a stored table of their own.
    """
    names = sorted(str(r[0]) for r in regions.select("value").collect())
    return fingerprint(source=source_key, scored=sorted(scored.inputFiles()), regions=names, k=k)


def _write_reports(spark: SparkSession, scored: DataFrame, regions: DataFrame, store_dir: str,
                   source_key: str, k: int) -> list[tuple[str, str, bool]]:
    fp = report_fingerprint(scored, regions, source_key, k)
    rates, _ = load_or_compute(spark, f"{store_dir}/rates",
                               lambda: all_rates(scored, regions), fp)
    reports = reports_from_rates(rates, k)

    def one(name: str) -> tuple[str, str, bool]:
        folder, reused = load_or_run(
            spark, f"{store_dir}/{name}",
            lambda f: write_report(reports[name], f, REPORT_ORDER[name]), fp)
        return name, folder, reused

    # The reports read one small stored aggregate and are independent of each
    # other, so their small write jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(one, REPORT_NAMES))


def _report_counts(spark: SparkSession, written) -> DataFrame:
    counts = [read_report(spark, folder, REPORT_SCHEMAS[name])
              .agg(F.count(F.lit(1)).alias("report_rows"))
              .select(F.lit(name).alias("report"), "report_rows", F.lit(reused).alias("reused"))
              for name, folder, reused in written]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_sentiment_reports(spark: SparkSession, scored: DataFrame, regions: DataFrame,
                            store_dir: str, source_key: str = "", k: int = 10) -> DataFrame:
    """Write the seven reports as one-part CSV folders with a header.

    All keyed groups are computed by one aggregation over one scan of the
    scored table and stored; each report is then read from that small
    aggregate. Each report is its own resumable stage, so a rerun reuses the
    finished ones. Returns ``report, report_rows``.
    """
    written = _write_reports(spark, scored, regions, store_dir, source_key, k)
    return _report_counts(spark, written).select("report", "report_rows")


def report_folder(spark: SparkSession, store_dir: str, name: str) -> str | None:
    """The newest finished CSV folder of one report, if there is one."""
    return newest_attempt(spark, f"{store_dir}/{name}")


def stored_chart_points(spark: SparkSession, store_dir: str) -> DataFrame:
    """The data behind all charts, from the reports that were written to ``store_dir``."""
    return chart_points(*[read_report(spark, report_folder(spark, store_dir, name), REPORT_SCHEMAS[name])
                          for name in ("day", "state", "submission_score", "comment_score")])


def sentiment_report_run(spark: SparkSession, inputs: InputFolder, out_dir: str,
                         fraction: float = 0.02, reg_params=(1.0,),
                         stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the whole job; returns ``stage, reused, rows`` per stage.

    ``stop_after`` ends the run after the named stage (one of
    ``STAGE_ORDER``), as an interrupted run would.
    """
    log = []
    key = inputs.key(spark)
    staged, reused = stage_raw_inputs(spark, inputs, f"{out_dir}/staged")
    for name in STAGED_TABLES:
        log.append((f"stage:{name}", reused[name], staged[name].count()))
    if stop_after == "stage":
        return spark.createDataFrame(log, "stage string, reused boolean, rows bigint")

    models = train_sentiment_models(spark, staged["comments"], staged["hand_labels"],
                                    f"{out_dir}/models", key, reg_params)
    log.append(("train", models.reused, models.training(spark).count()))
    if stop_after == "train":
        return spark.createDataFrame(log, "stage string, reused boolean, rows bigint")

    scored, scored_reused = score_comment_sample(
        spark, staged["comments"], staged["submissions"], models, f"{out_dir}/scored",
        fraction, key)
    log.append(("score", scored_reused, scored.count()))
    if stop_after == "score":
        return spark.createDataFrame(log, "stage string, reused boolean, rows bigint")

    regions = inputs.regions(spark)
    written = _write_reports(spark, scored, regions, f"{out_dir}/reports", "", 10)
    for r in _report_counts(spark, written).collect():
        log.append((f"report:{r['report']}", r["reused"], r["report_rows"]))
    return spark.createDataFrame(log, "stage string, reused boolean, rows bigint")
