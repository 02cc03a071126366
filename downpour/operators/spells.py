"""Merge overlapping or touching intervals into spells (gaps and islands), split across tasks.

Within a key, intervals in order of start open a new spell when they start after every
earlier interval has ended. Done naively with one window per key, a key holding a large
share of the rows would sit in one task. Instead each key's rows are cut into consecutive
time buckets by their start (a week by default), so a large key spans many small groups,
and the running maximum is a distributed prefix scan:

1. In each (key, bucket), one sorted window pass gives the latest end before each row and
   the last start so far that would open a spell if nothing reached in from earlier
   buckets.
2. A small summary (one row per key and bucket) gives, through windows over bucket
   numbers, the latest end of all earlier buckets (the carry) and the last real opening
   of earlier buckets. It is joined back (Spark broadcasts it if it is small; it has one row per
   key and non-empty bucket).
3. A row's spell starts at the last real opening at or before it; rows are aggregated by
   (key, spell start), with partial aggregation map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downpour.functions.times import bin_index



def _join_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Attach carry columns by key (null-safe) and bucket."""
    c = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_pid").alias("_c_pid"), *names)
    cond = df["_pid"] == c["_c_pid"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(c[f"_c_{k}"])
    return df.join(c, cond, "left").drop("_c_pid", *[f"_c_{k}" for k in keys])


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    aggregates: Mapping[str, Column] | None = None,
    bucket_seconds: int = 7 * 86_400,
) -> DataFrame:
    """One row per spell: keys, ``spell_start``, ``spell_end`` and the given aggregates.

    Intervals a and b belong to one spell when a chain of intervals links them with
    ``a.start <= b.end and b.start <= a.end`` (touching counts). Rows with a null bound or an
    end before the start must be removed by the caller; null keys form their own key.
    ``bucket_seconds`` is the width of the time buckets that split a key's rows.
    """
    keys = list(keys)
    s, e = F.col(start), F.col(end)
    bucketed = intervals.withColumn("_pid", bin_index(s, bucket_seconds))
    local = Window.partitionBy("_pid", *keys).orderBy(s, e)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Within the bucket: the latest end before each row, and whether the row would open a
    # spell if nothing earlier than the bucket reached into it.
    rows = bucketed.withColumn("_prev_end", F.max(e).over(before))
    rows = rows.withColumn("_local_open", F.when(F.col("_prev_end").isNull() | (s > F.col("_prev_end")), s))
    rows = rows.withColumn("_last_local_open", F.max("_local_open").over(upto))

    # One row per key and bucket: its latest end and its last local opening start. Over the
    # buckets in order, the carry is the latest end of all earlier buckets; a bucket's last
    # local opening truly opens a spell only if it starts after that carry.
    summary = rows.groupBy(*keys, "_pid").agg(F.max(e).alias("_max_end"), F.max("_local_open").alias("_last_open"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry_end", F.max("_max_end").over(earlier))
    real_open = F.when(F.col("_carry_end").isNull() | (F.col("_last_open") > F.col("_carry_end")), F.col("_last_open"))
    summary = summary.withColumn("_real_open", real_open)
    summary = summary.withColumn("_carry_spell", F.max("_real_open").over(earlier))
    carry = summary.select(*keys, "_pid", "_carry_end", "_carry_spell")
    joined = _join_carry(rows, carry, keys, ["_carry_end", "_carry_spell"])

    # A row's spell starts at the last opening at or before it: in its bucket if that
    # opening starts after the carry, else the last real opening of earlier buckets.
    opened_here = F.col("_last_local_open").isNotNull() & (
        F.col("_carry_end").isNull() | (F.col("_last_local_open") > F.col("_carry_end"))
    )
    tagged = joined.withColumn("_spell", F.when(opened_here, F.col("_last_local_open")).otherwise(F.col("_carry_spell")))

    aggs = [F.min(start).alias("spell_start"), F.max(end).alias("spell_end")]
    aggs += [expr.alias(name) for name, expr in (aggregates or {}).items()]
    return tagged.groupBy(*keys, "_spell").agg(*aggs).drop("_spell")
