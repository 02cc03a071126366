"""URL filter: explicit rules first, else the reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.shrinkage import MOST_SHARE, likeness
from downpour.llm.storage import stored

# A host is blocked when even the upper posterior bound of its share of good pages is lower.
LEAST_GOOD_SHARE = 0.5
# Standard deviations between the posterior mean and its bound.
BOUND = 1.64
# The rate above a group weighs at least as much as this number of its own observations.
LEAST_WEIGHT = 2
# General labels below which countries register domains, as in co.uk or com.au.
GENERAL_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column) -> list[Column]:
    """The public suffix, the registered domain (one label more) and the host itself.

    The suffix is the last label, or the last two where a country's domain has a general one such
    as ``co.uk``. An address in numbers is one domain.
    """
    name = F.regexp_replace(host, r":\d*$", "")
    country = name.rlike(rf"(^|\.)({'|'.join(GENERAL_LABELS)})\.[a-z]{{2}}$")
    address = name.rlike(r"^[\d.]+$|^\[")
    suffix = F.when(country, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(country, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return [F.when(address, name).otherwise(suffix).alias("suffix"), F.when(address, name).otherwise(domain).alias("domain"), host.alias("host")]


def _bound(rate: Column, share: Column) -> Column:
    """The upper posterior bound of a rate that is known up to this share of its variance."""
    return rate + BOUND * F.sqrt(rate * (1 - rate) * F.least(share, F.lit(1.0)))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each host its good_share, the posterior rate of good pages, and the upper bound of it.

    ``outcomes`` has a host and good (1 or 0) for each labelled page. The rate of a host is shrunk
    towards that of its registered domain, and this towards that of its suffix. Pages of one host
    tend to be alike, so for the wider levels many pages of a host count as few. A host without
    outcomes has the rate of its domain, else of its suffix, and may differ from it as much as
    hosts do: one bad host doesn't decide for others.
    """
    levels = ["suffix", "domain", "host"]
    groups = stored(
        outcomes.where("good is not null").select(*_levels(F.col("host")), "good")
        .groupBy(*levels).agg(F.sum("good").alias("sum"), F.count("*").cast("double").alias("n")),
        "outcomes",
    )
    # From narrow to wide: what is alike within a group counts as few for the level above.
    tables = []
    for depth in (3, 2, 1):
        alike = likeness(groups, MOST_SHARE)[1]
        tables.insert(0, (levels[depth - 1], alike, groups))
        few = 1 / (1 + (F.greatest(F.col("n"), F.lit(1.0)) - 1) * alike)
        groups = groups.withColumns({"sum": F.col("sum") * few, "n": F.col("n") * few}).groupBy(*levels[: depth - 1]).agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    total = groups.first()
    # From wide to narrow: each level starts from the rate above it, and adds its own outcomes.
    rate = F.lit(((total["sum"] or 0) + 1) / ((total["n"] or 0) + 2))
    open_share = F.lit(1 / ((total["n"] or 0) + 3))
    found = hosts.select("host").distinct().select(*_levels(F.col("host")))
    for level, alike, groups in tables:
        weight = max(1 / alike - 1, LEAST_WEIGHT)
        own = groups.select(level, F.col("sum").alias("own_sum"), F.col("n").alias("own_n"))
        seen = F.col("own_n").isNotNull()
        found = found.withColumns({"rate": rate, "open_share": open_share}).join(own, level, "left").withColumns({
            "rate": F.when(seen, (weight * F.col("rate") + F.col("own_sum")) / (weight + F.col("own_n"))).otherwise(F.col("rate")),
            # Without outcomes a group may differ from the rate above as much as groups do.
            "open_share": F.when(seen, 1 / (weight + F.col("own_n") + 1)).otherwise(F.col("open_share") + alike),
        }).drop("own_sum", "own_n")
        rate, open_share = F.col("rate"), F.col("open_share")
    return found.select("host", rate.alias("good_share"), _bound(rate, open_share).alias("upper"))


def _fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct host and path that any rule fits."""
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(F.slice(labels, first, F.size(labels)), ".")
    )
    return (
        urls.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("rule_host"))
        .join(rules, "rule_host").where(F.expr("startswith(path, rule_path)"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.verdict").alias("rule_verdict"))
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    outcomes: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    least_good_share: float = LEAST_GOOD_SHARE,
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict (allow or block) and the host's good_share.

    ``rules`` are pairs of a rule (a host and the start of a path, such as ``example.org/es/``)
    and its verdict. A rule fits its host and all subdomains; the longest fitting rule decides.
    Other pages go by reputation: ``outcomes`` has the url and a boolean good of labelled pages,
    see :func:`host_reputation`. A host is blocked when even the upper bound is too low. Null urls and those without ``://`` have
    an empty host and path. Repeated rows stay; an empty table gives an empty result. Other
    columns are neither read nor returned.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    parts = [(rule, verdict, rule.partition("/")[0], "/" + rule.partition("/")[2]) for rule, verdict in rules]
    table = spark.createDataFrame(parts, "rule string, verdict string, rule_host string, rule_path string")

    good = outcomes.select(url_host(F.col("url")).alias("host"), F.col("good").cast("double").alias("good"))
    by_host = F.when(F.col("upper") < least_good_share, "block").otherwise("allow").alias("by_host")
    hosts = host_reputation(urls, good).select("host", "good_share", by_host)

    return (
        urls.join(_fitting_rules(urls, table), ["host", "path"], "left").join(hosts, "host")
        .select(
            F.col("id").alias(id_column), "host", "path", "rule",
            F.coalesce("rule_verdict", "by_host").alias("verdict"), "good_share",
        )
    )
