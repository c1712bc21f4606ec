"""Judge URLs by rules and by the reputation of their host.

A host is judged by the outcomes of its labelled pages. Most hosts have few,
so their rate of bad pages is shrunk towards that of the registered domain,
the domain's towards that of the public suffix, and the suffix's towards the
rate of all pages: on each level the rate has a beta prior whose mean is the
posterior mean of the level above and whose weight is estimated from how much
the groups differ (empirical Bayes). A host is blocked when its rate of bad
pages is above a limit even at the lower bound of the posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

MOST_BAD = 0.5
DEVIATIONS = 1.645
LEVELS = ("suffix", "domain", "host")
# Public suffixes of more than one label under which anyone can register a domain.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
            "co.kr", "com.cn", "com.hk", "com.sg", "com.tw", "co.in", "co.za", "com.ar", "com.br", "com.mx", "com.tr")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    c = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(c, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(c, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": host, "path": path})


def matching_rule(rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``name, verdict``, or null."""
    fitting = []
    for r in sorted(rules, key=lambda r: len(r.name), reverse=True):
        on_host = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fitting.append(F.when(on_host & F.col("path").startswith(r.path), F.struct(
            F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def _levels(df: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Add the ``suffix`` of ``host``, the longest listed one or its last label, and the ``domain`` below it."""
    labels = F.lit(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        listed = [s for s in suffixes if s.count(".") + 1 == n]
        labels = F.when(F.substring_index("host", ".", -n).isin(listed), n).otherwise(labels)
    last = F.split("host", r"\.")
    def of(n: Column) -> Column:
        return F.array_join(F.slice(last, F.greatest(F.size(last) - n + 1, F.lit(1)), n), ".")
    return df.withColumns({"suffix": of(labels), "domain": of(labels + 1)})


def _prior_weight(groups: DataFrame) -> float:
    """How many outcomes the prior of these groups is worth, from 1 to 1000.

    ``groups`` has ``n``, ``bad`` and the prior mean ``mean``. Binomial noise
    alone makes the squared distance of ``bad`` from ``n m`` equal ``n m (1 - m)``
    on average; what goes beyond that is the spread of the true rates.
    """
    noise = F.col("mean") * (1 - F.col("mean"))
    sums = groups.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("mean")) ** 2 - F.col("n") * noise).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("full")).first()
    if not sums["full"] or sums["excess"] <= 0:
        return 1000.0
    return min(1000.0, max(1.0, sums["full"] / sums["excess"] - 1))


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS,
                    suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """The posterior of the rate of bad pages for every host in ``outcomes``.

    ``outcomes`` has one row per page with ``host`` and ``bad`` (0, 1 or null
    for pages without a label). Returns ``host, n, bad, mean, bound``; a host
    without labelled pages has the posterior of its domain.
    """
    hosts = stored(_levels(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), suffixes), "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rate = F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2))
    posterior = None
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if posterior is None:
            groups = groups.withColumn("mean", rate)
        else:
            groups = groups.join(posterior.select(*keys[:-1], F.col("rate").alias("mean")), keys[:-1])
        weight = _prior_weight(groups)
        size = F.col("n") + weight
        posterior = groups.select(*keys, "n", "bad", size.alias("size"),
                                  ((F.col("mean") * weight + F.col("bad")) / size).alias("rate"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("size") + 1))
    return posterior.select("host", "n", "bad", F.col("rate").alias("mean"),
                            (F.col("rate") - deviations * spread).alias("bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES,
                most_bad: float = MOST_BAD, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Add ``host, path, rule, verdict`` and the host's posterior, ``bad_rate, bad_bound``, to every page.

    ``outcomes`` is as in ``host_reputation``. Where a rule fits, the longest
    decides. A page whose host has no row in ``outcomes`` is allowed. Repeated
    rows are judged once each. Columns of ``pages`` named like those added are
    replaced, all others stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "bad_rate", "bad_bound")
    known = host_reputation(outcomes, suffixes=suffixes).select(
        F.col("host").alias("_host"), F.col("mean").alias("bad_rate"), F.col("bound").alias("bad_bound"))
    judged = with_url_parts(pages).withColumn("_rule", matching_rule(rules))
    judged = judged.join(known, F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")
    return judged.withColumns({
        "rule": F.col("_rule")["name"],
        "verdict": F.coalesce(F.col("_rule")["verdict"], by_host)}).drop("_rule", "_host")


def outcomes_of_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``host, bad`` of every page, from the labels of the documents that pages show.

    The last number in a page's path is its document's id. A document is bad
    if its quality label is 0; a document labelled more than once counts once,
    as bad if any label says so.
    """
    parts = with_url_parts(pages.select("url")).select(
        "host", F.expr(r"try_cast(regexp_extract(path, '([0-9]+)[^0-9]*$', 1) as bigint)").alias("doc_id"))
    bad = labels.where("quality is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0).cast("int")).alias("bad"))
    return parts.join(bad, "doc_id", "left").select("host", "bad")


