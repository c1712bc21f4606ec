"""Sentiment share reports over a scored comment table.

A scored table has 0/1 columns ``pos`` and ``neg`` per comment. Every report
uses one measure: the mean of a flag over a group, so each comment has equal
weight, there is no minimum group size, and a NULL key forms its own group.
All aggregations are partial-then-final, so a key holding a large share of
the rows (one megathread story, one popular state) is pre-aggregated in every
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumsense.functions.columns import epoch_to_date, scale_intensity
from forumsense.operators.sizing import broadcast_if_small
from forumsense.operators.relational import restrict_to_regions

# Days removed from the charted daily series: the crawl's last, partial day.
BAD_DAYS = ("2018-12-31",)
# Regions left out of the state comparison.
EXCLUDED_REGIONS = ("District of Columbia", "Puerto Rico")
# Colour ranges (vmin, vmax) of the state maps.
POSITIVE_RANGE = (0.0, 0.1)
NEGATIVE_RANGE = (0.9, 1.0)
GAP_RANGE = (0.8, 0.95)

REPORT_NAMES = ("overall", "day", "state", "submission_score", "comment_score",
                "top_positive", "top_negative")


def _shares(pos: str = "pos", neg: str = "neg") -> list[Column]:
    return [F.avg(pos).alias("Positive"), F.avg(neg).alias("Negative")]


def sentiment_rates(scored: DataFrame, keys: list[str | Column],
                    pos: str = "pos", neg: str = "neg") -> DataFrame:
    """``keys..., Positive, Negative``: mean flags per group."""
    return scored.groupBy(*keys).agg(*_shares(pos, neg))


def overall_rates(scored: DataFrame) -> DataFrame:
    """One row: total count and the positive and negative shares (NULL when empty)."""
    return scored.agg(F.count(F.lit(1)).alias("Total Rows"),
                      F.avg("pos").alias("Percentage of Positive Comments"),
                      F.avg("neg").alias("Percentage of Negative Comments"))


def rates_by_day(scored: DataFrame, tz: str = "UTC", time_col: str = "created_utc") -> DataFrame:
    """Shares per calendar day of posting in ``tz``; days without rows are absent."""
    return sentiment_rates(scored, [epoch_to_date(time_col, tz).alias("date")])


def rates_by_state(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Shares per region whose name the flair equals exactly (DC included)."""
    return sentiment_rates(restrict_to_regions(scored, regions), ["state"])


def rates_by_submission_score(scored: DataFrame) -> DataFrame:
    """Shares per exact story score (not binned)."""
    return sentiment_rates(scored, ["submission_score"])


def rates_by_comment_score(scored: DataFrame) -> DataFrame:
    """Shares per exact comment score (not binned)."""
    return sentiment_rates(scored, ["comment_score"])


def rates_by_title(scored: DataFrame) -> DataFrame:
    """Shares per exact title text; stories sharing a title form one group."""
    return sentiment_rates(scored, ["title"])


def top_titles(by_title: DataFrame, share: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest share, ties by title (NULL last).

    A bounded top-k: each task keeps its best ``k`` rows before one merge.
    """
    ranked = by_title.select("title", F.col(share).alias("Percentage"))
    return ranked.orderBy(F.desc("Percentage"), F.asc_nulls_last("title")).limit(k)


def top_positive_titles(scored: DataFrame, k: int = 10) -> DataFrame:
    return top_titles(rates_by_title(scored), "Positive", k)


def top_negative_titles(scored: DataFrame, k: int = 10) -> DataFrame:
    return top_titles(rates_by_title(scored), "Negative", k)


def exclude_dates(daily: DataFrame, dates=BAD_DAYS, date_col: str = "date") -> DataFrame:
    """Remove known-bad days from a daily series; a NULL date is kept."""
    bad = [F.lit(d).cast("date") for d in dates]
    return daily.where(~F.coalesce(F.col(date_col).isin(*bad), F.lit(False)))


def daily_series(report: DataFrame, date_col: str = "date") -> DataFrame:
    """A daily report keyed by a parsed ``yyyy-MM-dd`` date, in date order."""
    return report.withColumn(date_col, F.to_date(F.col(date_col).cast("string"), "yyyy-MM-dd")) \
                 .orderBy(date_col)


def sentiment_gap_by_state(by_state: DataFrame, excluded=EXCLUDED_REGIONS) -> DataFrame:
    """``state, Positive, Negative, gap = Negative - Positive`` without the excluded regions."""
    kept = by_state.where(~F.col("state").isin(*excluded))
    return kept.select("state", "Positive", "Negative",
                       (F.col("Negative") - F.col("Positive")).alias("gap"))


def intensity_by_state(gaps: DataFrame, positive=POSITIVE_RANGE, negative=NEGATIVE_RANGE,
                       gap=GAP_RANGE) -> DataFrame:
    """Colour intensities of the positive, negative and gap shares per state."""
    return gaps.select(
        "state",
        scale_intensity("Positive", *positive).alias("pos_intensity"),
        scale_intensity("Negative", *negative).alias("neg_intensity"),
        scale_intensity("gap", *gap).alias("gap_intensity"))


def score_series(scored: DataFrame) -> DataFrame:
    """Shares by story score and by comment score in one table: ``axis, score, ...``.

    Each row is expanded into its two (axis, score) pairs and aggregated once,
    so the scored table is scanned and shuffled a single time.
    """
    pairs = F.array(
        F.struct(F.lit("submission").alias("axis"), F.col("submission_score").alias("score")),
        F.struct(F.lit("comment").alias("axis"), F.col("comment_score").alias("score")))
    exploded = scored.select(F.inline(pairs), "pos", "neg")
    return sentiment_rates(exploded, ["axis", "score"])


def _both_series(report: DataFrame, chart: str, key: str, over: str) -> DataFrame:
    """The two shares of a report as points of ``chart``, placed by ``key``."""
    shares = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value"))
                       for s in ("Positive", "Negative")])
    return report.select(F.lit(chart).alias("chart"), F.col(key).alias(over), F.inline(shares))


def chart_points(day: DataFrame, state: DataFrame, submission_score: DataFrame,
                 comment_score: DataFrame) -> DataFrame:
    """The points of all charts of the reports: ``chart, series, position, date, state, score, value``.

    ``time`` numbers the days of each series in date order (``position``, a
    NULL date last) without the known-bad days; three maps colour the states;
    two charts run over story score and comment score.
    """
    in_order = Window.partitionBy("series").orderBy(F.asc_nulls_last("date"))
    time = _both_series(exclude_dates(day), "time", "date", "date").withColumn(
        "position", F.row_number().over(in_order))
    colours = F.array(*[F.struct(F.lit(chart).alias("chart"), F.col(c).alias("value")) for chart, c in (
        ("positive_map", "pos_intensity"), ("negative_map", "neg_intensity"),
        ("difference_map", "gap_intensity"))])
    points = time.unionByName(
        intensity_by_state(sentiment_gap_by_state(state)).select(
            "state", F.lit("intensity").alias("series"), F.inline(colours)), allowMissingColumns=True)
    for report, key in ((submission_score, "submission_score"), (comment_score, "comment_score")):
        points = points.unionByName(_both_series(report, key, key, "score"), allowMissingColumns=True)
    return points.select("chart", "series", "position", "date", "state", "score", "value")


def all_rates(scored: DataFrame, regions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every keyed report's groups in one aggregation over one scan.

    Grouping sets over (date), (state), (submission_score), (comment_score),
    (title) and the grand total; column ``report`` names the set a row
    belongs to. The flair is mapped to a region name with a broadcast of the
    fixed region list, so no separate pass is needed for the state report.
    """
    names = broadcast_if_small(regions.select(F.col("value").alias("_region")).distinct())
    keyed = (scored.join(names, scored["author_flair_text"] == names["_region"], "left")
             .select(epoch_to_date("created_utc", tz).alias("date"),
                     F.col("_region").alias("state"),
                     "submission_score", "comment_score", "title", "pos", "neg"))
    keys = ["date", "state", "submission_score", "comment_score", "title"]
    sets = [[k] for k in keys] + [[]]
    agg = keyed.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        *_shares())
    n = len(keys)
    report = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        report = F.when(F.col("_gid") == F.lit(((1 << n) - 1) ^ (1 << (n - 1 - i))),
                        F.lit(k)).otherwise(report)
    report = F.when(F.col("_gid") == F.lit((1 << n) - 1), F.lit("overall")).otherwise(report)
    out = agg.withColumn("report", report).drop("_gid")
    # Rows whose flair is no region fall in a NULL state group; that group is not a state.
    return out.where(~((F.col("report") == "state") & F.col("state").isNull()))


def reports_from_rates(rates: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The seven reports, each read from the combined aggregate of ``all_rates``."""
    def pick(name: str, key: str) -> DataFrame:
        return rates.where(F.col("report") == name).select(key, "Positive", "Negative")

    # A global aggregate, so an empty scored table still gives one row (count 0).
    overall = rates.where(F.col("report") == "overall").agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("Total Rows"),
        F.max("Positive").alias("Percentage of Positive Comments"),
        F.max("Negative").alias("Percentage of Negative Comments"))
    by_title = pick("title", "title")
    return {
        "overall": overall,
        "day": pick("date", "date"),
        "state": pick("state", "state"),
        "submission_score": pick("submission_score", "submission_score"),
        "comment_score": pick("comment_score", "comment_score"),
        "top_positive": top_titles(by_title, "Positive", k),
        "top_negative": top_titles(by_title, "Negative", k),
    }
