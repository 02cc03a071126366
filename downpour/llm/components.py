"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from downpour.llm.storage import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return (
        both.join(lowest, "high").where("low > high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("least").alias("low")))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or has one link, to that node."""
    ends = F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs"))
    )
    nodes = links.select(F.explode(ends).alias("end")).groupBy("end.node").agg(
        F.sum("end.hangs").alias("hangs"), F.min("end.hangs").alias("least")
    )
    return nodes.where("hangs > 1 or hangs > least").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns id and component.

    ``links`` has columns low and high with low < high. Each pass hangs nodes lower until every
    component is a star around its smallest node; the number of passes grows with the logarithm
    of the longest path. Nodes of one component are never gathered in one task.
    """
    while not _are_stars(links):
        links = stored(_hang_smaller(_hang_larger(links)).distinct(), "components")
    nodes = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return nodes.unionByName(links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
