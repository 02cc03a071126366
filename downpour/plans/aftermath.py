"""What follows an accident: congestion that starts nearby soon afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downpour.functions.times import minutes_between
from downpour.operators.dedupe import drop_copies
from downpour.operators.interval_join import point_in_interval_join
from downpour.operators.nearby import BUSY_CELL, followers
from downpour.plans.profiles import rain_spells


def accident_aftermath(
    traffic: DataFrame, weather: DataFrame, miles: float = 2.0, hours: int = 2, busy_cell: int = BUSY_CELL
) -> DataFrame:
    """One row per accident: congestion events that follow it, and whether it began in rain.

    A follower starts after the accident, at most ``hours`` later and ``miles`` away, in whatever
    city; it may follow several accidents. ``first_after_minutes`` is the time to the earliest one.
    Rain is that of the accident's city. Events without a start or position are left out.
    """
    columns = ("event_id", "type", "city", "start_time_utc", "location_lat", "location_lng")
    events = drop_copies(traffic.where(F.col("type").isin("Accident", "Congestion")).select(*columns)).dropna(subset=columns[3:])
    accidents = events.where(F.col("type") == "Accident")
    pairs = followers(accidents, events.where(F.col("type") == "Congestion"), miles=miles, seconds=hours * 3600, busy_cell=busy_cell)
    after = pairs.groupBy("event_id").agg(F.count("*").alias("congestion_events"), F.min("follower_start").alias("first_start"))
    # Spells of a city never overlap, so an accident meets one at most.
    spells = rain_spells(weather).select(F.col("city").alias("rain_city"), "spell_start", "spell_end")
    weathered = point_in_interval_join(
        accidents, spells, point_time="start_time_utc", start="spell_start", end="spell_end", keys=[("city", "rain_city")]
    )
    return weathered.join(after, "event_id", "left").select(
        "event_id", "city", F.col("spell_start").isNotNull().alias("in_rain"),
        F.coalesce("congestion_events", F.lit(0)).cast("bigint").alias("congestion_events"),
        minutes_between(F.col("start_time_utc"), F.col("first_start")).alias("first_after_minutes"),
    )


# SQL statement of what the query returns (DuckDB dialect, tables as views under their
# names); the tests compare the query with it.

ACCIDENT_AFTERMATH_SQL = """
WITH e AS (SELECT DISTINCT event_id, type, city, start_time_utc AS s, location_lat AS lat, location_lng AS lng
           FROM traffic_events WHERE start_time_utc IS NOT NULL AND location_lat IS NOT NULL AND location_lng IS NOT NULL),
p AS (SELECT a.event_id, c.s AS follower FROM e a JOIN e c ON c.s > a.s AND c.s <= a.s + INTERVAL 2 HOURS
      WHERE a.type = 'Accident' AND c.type = 'Congestion' AND 2 * 3958.8 * asin(sqrt(
        pow(sin(radians(c.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - a.lng) / 2), 2))) <= 2)
SELECT a.event_id, a.city,
       EXISTS (SELECT 1 FROM weather_events w WHERE w.type = 'Rain' AND w.city = a.city
               AND a.s BETWEEN w.start_time_utc AND w.end_time_utc) AS in_rain,
       count(p.follower) AS congestion_events, (epoch_us(min(p.follower)) - epoch_us(a.s)) / 60000000.0 AS first_after_minutes
FROM e a LEFT JOIN p USING (event_id) WHERE a.type = 'Accident' GROUP BY a.event_id, a.city, a.s
"""
