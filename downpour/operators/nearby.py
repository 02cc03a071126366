"""Pairs of events that are close in place and time, without comparing all with all.

The earth is cut into cells of a tenth of a degree and time into bins. A later event has one cell
and bin; an earlier one is looked for in every cell and bin that a follower could lie in, mostly
a few. The exact great-circle distance and time then decide. Cells with very many events are
split, so that no task gets a whole city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downpour.functions.times import bin_index, micros_between

EARTH_RADIUS_MILES = 3_958.8
_CELLS = 10  # in a degree
_ROUND = 360 * _CELLS
# Later events in one cell and bin above which they are split into parts of about this size.
BUSY_CELL = 10_000
_KEY = ("_lat", "_lng", "_bin")


def great_circle_miles(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance between two positions in degrees on a sphere (haversine formula)."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    half += F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * _CELLS)


def followers(
    earlier: DataFrame, later: DataFrame, *, miles: float, seconds: int, busy_cell: int = BUSY_CELL
) -> DataFrame:
    """Every pair (event_id, follower_id, start_time_utc, follower_start) of an earlier event and
    one that starts after it, at most ``seconds`` later and ``miles`` away, both inclusive.

    Both tables have event_id, start_time_utc, location_lat and location_lng, without nulls.
    """
    reach = math.degrees(miles / EARTH_RADIUS_MILES) * 1.0001  # a margin for rounding
    lat, lng, start = F.col("location_lat"), F.col("location_lng"), F.col("start_time_utc")
    # Degrees of longitude get shorter towards the poles; beyond them, every longitude is near.
    widest = F.cos(F.radians(F.least(F.abs(lat) + reach, F.lit(90.0))))
    aside = F.degrees(2 * F.asin(F.least(F.lit(1.0), math.sin(math.radians(reach) / 2) / F.greatest(widest, F.lit(1e-9)))))
    first_lng = _cell(lng - aside)
    looked = (
        earlier.select("event_id", start, lat, lng, aside.alias("_aside"), first_lng.alias("_first"))
        .withColumn("_lat", F.explode(F.sequence(_cell(lat - reach), _cell(lat + reach))))
        .withColumn("_lng", F.explode(F.sequence(F.col("_first"), F.least(_cell(lng + F.col("_aside")), F.col("_first") + _ROUND - 1))))
        .withColumn("_lng", F.pmod("_lng", F.lit(_ROUND)))
        .withColumn("_bin", F.explode(F.sequence(bin_index(start, seconds), bin_index(start, seconds) + 1)))
        .drop("_aside", "_first")
    )
    found = later.select(
        F.col("event_id").alias("follower_id"), start.alias("follower_start"), lat.alias("_f_lat"), lng.alias("_f_lng"),
        _cell(lat).alias("_lat"), F.pmod(_cell(lng), F.lit(_ROUND)).alias("_lng"), bin_index(start, seconds).alias("_bin"),
    )
    busy = found.groupBy(*_KEY).count().where(F.col("count") > busy_cell).select(*_KEY, F.ceil(F.col("count") / busy_cell).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    looked = looked.join(busy, [*_KEY], "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    found = found.join(busy, [*_KEY], "left").withColumn("_part", F.pmod(F.xxhash64("follower_id"), parts))
    passed = micros_between(start, F.col("follower_start"))
    near = great_circle_miles(lat, lng, F.col("_f_lat"), F.col("_f_lng")) <= miles
    pairs = looked.drop("_parts").join(found.drop("_parts"), [*_KEY, "_part"])
    return pairs.where((passed > 0) & (passed <= seconds * 1_000_000) & near).select(
        "event_id", "follower_id", "start_time_utc", "follower_start"
    )
