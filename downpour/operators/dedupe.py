"""Removing repeated rows and merging corrections by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per key, keeping any one of its rows (a map-side partial aggregation keeps
    one row per key before the shuffle)."""
    return df.dropDuplicates([key])


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row: removes repeated copies of a row.

    Where rows sharing a key are promised to be exact copies this equals ``dedupe_by_key``
    and is cheaper: a hash aggregation on the whole row (partial, map-side, so a key with
    very many copies sends one row per task) instead of a sort-based one.
    """
    return df.distinct()


def upsert(
    base: DataFrame,
    updates: DataFrame,
    *,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``base`` by ``key``: for each key in either, the update with the
    greatest ``order`` wins whole (source 'delivery'); keys without an update keep the base
    row (source 'base'). Base must hold one row per key.

    Both sides are aggregated by the key and then full-outer-joined on it; each side is
    already hash-partitioned by the key, so the join adds no shuffle of its own.
    """
    cols = list(columns)
    latest = updates.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_u")
    )
    b = base.select(key, F.struct(*cols).alias("_b"))
    merged = b.join(latest, key, "full_outer")
    has_update = F.col("_u").isNotNull()
    return merged.select(
        key,
        *[F.when(has_update, F.col("_u")[c]).otherwise(F.col("_b")[c]).alias(c) for c in cols],
        F.when(has_update, F.lit("delivery")).otherwise(F.lit("base")).alias("source"),
    )


# SQL statement of what the query returns (DuckDB dialect, tables as views under their
# names); the tests compare the query with it.

TRAFFIC_DEDUPE_SQL = "SELECT DISTINCT * FROM traffic_events"
