"""Point-in-interval join that scales: an equi-join on place keys and a time bin.

Spark has no range-join strategy, so ``start <= t <= end`` alone plans as a nested loop.
Each interval is exploded into the time bins it touches and each point gets the one bin it
falls in; the join is then an equi-join on (keys, bin) with the exact inclusive predicate
as a residual condition. A point lies in exactly one bin, so every (point, interval) pair
is produced once and nothing needs de-duplicating: an event inside k intervals still gives
k rows.

Bins are numbered in a cycle of ``BIN_CYCLE``, so that an interval of any length, such as one
with a mistyped end in a far century, takes at most that many rows. Two bins with the same
number are told apart by the exact predicate.

Spark broadcasts the interval side when it is below ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise the join shuffles both sides on (keys, bin), which spreads a hot place over its many
bins, and AQE splits any skewed partition that remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downpour.defaults import BIN_CYCLE, JOIN_BIN_SECONDS
from downpour.functions.times import bin_index


def time_bin(ts: Column, bin_seconds: int) -> Column:
    """Number of the ``bin_seconds`` wide bin holding ``ts`` within its cycle (zone-free)."""
    return F.pmod(bin_index(ts, bin_seconds), F.lit(BIN_CYCLE))


def bin_intervals(
    intervals: DataFrame, start: str, end: str, bin_seconds: int = JOIN_BIN_SECONDS
) -> DataFrame:
    """Intervals that can match anything, one row per numbered bin they touch (column ``_bin``).

    Intervals with a null bound or an end before the start never match a point and are
    dropped here (``sequence`` would count downward on them).
    """
    usable = intervals.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))
    )
    first, last = bin_index(F.col(start), bin_seconds), bin_index(F.col(end), bin_seconds)
    touched = F.sequence(first, F.least(last, first + (BIN_CYCLE - 1)))
    return usable.withColumn("_bin", F.explode(touched)).withColumn("_bin", F.pmod("_bin", F.lit(BIN_CYCLE)))


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    point_time: str,
    start: str,
    end: str,
    keys: Sequence[str] | Sequence[tuple[str, str]] = (),
    how: str = "left",
    bin_seconds: int = JOIN_BIN_SECONDS,
) -> DataFrame:
    """Join each point to every interval with ``start <= point_time <= end`` and equal keys.

    ``keys`` are column names shared by both sides, or (point column, interval column) pairs;
    a null key never matches. ``how`` is 'left' (unmatched points kept once, interval
    columns null) or 'inner'. Other interval columns must not share names with point
    columns.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in keys]
    renamed = intervals
    right_names = []
    for i, (_, right) in enumerate(pairs):
        renamed = renamed.withColumn(f"_key{i}", F.col(right))
        right_names.append(f"_key{i}")
    # A key named alike on both sides is kept once, from the points.
    renamed = renamed.drop(*[right for _, right in pairs if right in points.columns])
    binned = bin_intervals(renamed, start, end, bin_seconds).withColumnRenamed("_bin", "_ibin")
    left = points.withColumn("_pbin", time_bin(F.col(point_time), bin_seconds))
    cond = left["_pbin"] == binned["_ibin"]
    for (left_key, _), right_key in zip(pairs, right_names):
        cond = cond & (left[left_key] == binned[right_key])
    cond = cond & (left[point_time] >= binned[start]) & (left[point_time] <= binned[end])
    joined = left.join(binned, cond, how)
    return joined.drop("_pbin", "_ibin", *right_names)
