"""Empirical-Bayes rates of nested groups, each shrunk towards the group around it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from downpour.llm.storage import stored

# Bounds of the estimated share of variance between groups; the prior of a group weighs
# 1 / share - 1 observations.
LEAST_SHARE, MOST_SHARE = 0.001, 0.9


def likeness(groups: DataFrame, unknown: float) -> tuple[float, float]:
    """The mean of all observations, and the share of their variance that lies between groups.

    ``groups`` has the sum and the number n of observations of each group. With one group, one
    observation in each, or equal observations throughout, the share is ``unknown``.
    """
    total = groups.agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("sum") * F.col("sum") / F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("sizes"),
    ).first()
    if not total["n"]:
        return 0.5, MOST_SHARE
    mean = total["sum"] / total["n"]
    spread = (total["squares"] - total["n"] * mean * mean) / max(mean * (1 - mean), 1e-9)
    free = total["n"] - total["sizes"] / total["n"] - (total["groups"] - 1)
    varied = free > 0 and 1e-9 < mean < 1 - 1e-9
    share = (spread - (total["groups"] - 1)) / free if varied else unknown
    return mean, min(max(share, LEAST_SHARE), MOST_SHARE)


def shrunk_rates(rows: DataFrame, levels: Sequence[str], good: str = "good") -> list[DataFrame]:
    """The posterior rates of the groups of each level, from wide to narrow.

    ``rows`` has one row per observation: its group at each level, from wide to narrow, and how
    good it is, from 0 to 1. Each level has a beta-binomial prior around the rate of the level
    above, which weighs as much as the groups of that level are found to be alike. Each table has
    the columns of its level and those above, rate, and weight in observations, prior included.
    A null group counts as a group; observations without a value are left out.
    """
    levels = list(levels)
    counts = stored(
        rows.where(F.col(good).isNotNull()).groupBy(*levels).agg(F.sum(good).cast("double").alias("sum"), F.count("*").alias("n")),
        "observed",
    )
    results: list[DataFrame] = []
    for depth, level in enumerate(levels, 1):
        groups = counts.groupBy(*levels[:depth]).agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
        mean, share = likeness(groups, LEAST_SHARE)
        strength = 1 / share - 1
        if not results:
            groups = groups.withColumn("around", F.lit(mean))
        else:
            above = results[-1].withColumnRenamed("rate", "around").drop("weight")
            same = [groups[name].eqNullSafe(above[name]) for name in levels[: depth - 1]]
            groups = groups.join(above, same).select(
                *(groups[name] for name in levels[:depth]), "sum", groups["n"], "around"
            )
        rates = groups.select(
            *levels[:depth],
            ((strength * F.col("around") + F.col("sum")) / (strength + F.col("n"))).alias("rate"),
            (strength + F.col("n")).alias("weight"),
        )
        results.append(stored(rates, "rates"))
    return results
