"""Joins whose keys may be very uneven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Parts over which the rows of one key are spread.
PARTS = 16


def looked_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join rows to a table that has few rows for each key, where one key may hold most rows.

    The rows of a key are spread over ``PARTS`` tasks by another column, and the table is copied to
    each. Spark still broadcasts a table that is small enough. Null keys match nothing.
    """
    copies = table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    spread = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int"))
    return spread.join(copies, [*keys, "part"], how).drop("part")
