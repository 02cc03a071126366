"""Every version of the events of a live feed, so that any past state of knowledge can be read."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a report says of its event; a version holds until one of these changes.
REPORTED = (
    "type", "severity", "start_time_utc", "end_time_utc", "location_lat", "location_lng", "street", "city", "state",
)


def event_versions(feed: DataFrame) -> DataFrame:
    """One row per version of an event, with the time from which and up to which it held.

    Messages count in the order of their receipt. One with a revision no higher than an earlier
    one's changes nothing, nor does one that says the same as the version before.
    """
    order = F.struct("received_time_utc", "message_id")
    # Only a revision's first message can count, so that messages sent again go before any sorting.
    first = feed.groupBy("event_id", "revision").agg(F.min_by(F.struct("received_time_utc", "message_id", F.struct(*REPORTED).alias("said")), order).alias("m"))
    received = Window.partitionBy("event_id").orderBy("received_time_utc", "message_id")
    earlier = received.rowsBetween(Window.unboundedPreceding, -1)
    counting = (
        first.select("event_id", "revision", "m.*").withColumn("highest", F.max("revision").over(earlier))
        .where("highest is null or revision > highest")
    )
    changed = F.col("highest").isNull() | ~F.col("said").eqNullSafe(F.lag("said").over(received))
    versions = counting.withColumn("opens", changed).where("opens")
    return versions.select(
        "event_id", "revision", "said.*", F.col("received_time_utc").alias("valid_from"),
        F.lead("received_time_utc").over(received).alias("valid_to"),
    )


def known_at(versions: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The events as they were known at a moment: one version of each that was reported by then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# SQL statement of what the query returns (DuckDB dialect, tables as views under their
# names); the tests compare the query with it.

EVENT_HISTORY_SQL = """
WITH m AS (SELECT *, {'a': type, 'b': severity, 'c': start_time_utc, 'd': end_time_utc, 'e': location_lat,
                      'f': location_lng, 'g': street, 'h': city, 'i': state} AS said,
                  max(revision) OVER (PARTITION BY event_id ORDER BY received_time_utc, message_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest FROM traffic_feed),
c AS (SELECT *, lag(said) OVER (PARTITION BY event_id ORDER BY received_time_utc, message_id) AS before
      FROM m WHERE highest IS NULL OR revision > highest)
SELECT event_id, revision, type, severity, start_time_utc, end_time_utc, location_lat, location_lng, street, city, state,
       received_time_utc AS valid_from,
       lead(received_time_utc) OVER (PARTITION BY event_id ORDER BY received_time_utc, message_id) AS valid_to
FROM c WHERE highest IS NULL OR said IS DISTINCT FROM before
"""
