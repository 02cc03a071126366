"""Projections and filters over traffic and weather events.

Filters are plain column predicates so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downpour.defaults import RAIN, RAIN_LEVELS, TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.conditions import rain_level_of

# The six analysed columns and the types they are fixed to for each event kind.
TRAFFIC_COLUMNS = (
    ("type", "string"), ("severity", "int"), ("start_time_utc", "timestamp_ntz"),
    ("end_time_utc", "timestamp_ntz"), ("city", "string"), ("state", "string"),
)
WEATHER_COLUMNS = (
    ("type", "string"), ("severity", "string"), ("start_time_utc", "timestamp_ntz"),
    ("end_time_utc", "timestamp_ntz"), ("city", "string"), ("state", "string"),
)


def project_events(events: DataFrame, columns=TRAFFIC_COLUMNS) -> DataFrame:
    """Keep the six analysed columns under fixed names and types; no row is dropped."""
    return events.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def filter_rain(weather: DataFrame, weather_type: str = RAIN) -> DataFrame:
    """Weather rows whose type equals ``weather_type`` exactly (case and spaces matter)."""
    return weather.where(F.col("type") == weather_type)


def encode_rain_level(rain: DataFrame, levels=RAIN_LEVELS, severity: str = "severity") -> DataFrame:
    """Add ``rain_level``: Light 1, Moderate 2, Heavy 3, anything else (null included) 0."""
    return rain.withColumn("rain_level", rain_level_of(F.col(severity), levels))


def filter_cities(events: DataFrame, cities: Iterable[str] = TARGET_CITIES) -> DataFrame:
    """Rows whose city equals one of ``cities`` exactly; a null city never matches."""
    return events.where(F.col("city").isin(list(cities)))


def filter_traffic_types(traffic: DataFrame, types: Iterable[str] = TRAFFIC_TYPES) -> DataFrame:
    """Traffic rows whose type equals one of ``types`` exactly."""
    return traffic.where(F.col("type").isin(list(types)))


def prepare_rain(
    weather: DataFrame,
    *,
    cities: Iterable[str] | None = None,
    weather_type: str = RAIN,
    levels=RAIN_LEVELS,
    keys: Iterable[str] = ("city",),
) -> DataFrame:
    """Rain intervals ready for the join: ``rain_event_id``, the place keys, both bounds and the level.

    Weather is cut to ``weather_type`` before anything else, so a traffic row that matches no
    rain interval counts as dry even during snow.
    """
    rain = filter_rain(weather, weather_type)
    if cities is not None:
        rain = filter_cities(rain, cities)
    rain = encode_rain_level(rain, levels)
    return rain.select(
        F.col("event_id").alias("rain_event_id"),
        *[F.col(k) for k in keys],
        F.col("start_time_utc").alias("rain_start"),
        F.col("end_time_utc").alias("rain_end"),
        F.col("type").alias("rain_type"),
        "rain_level",
    )


# SQL statements of what each query returns (DuckDB dialect, tables as views under their
# names); the tests compare the queries with them.

PROJECT_EVENTS_SQL = "SELECT type, severity, start_time_utc, end_time_utc, city, state FROM traffic_events"

FILTER_RAIN_SQL = """
SELECT event_id, severity, start_time_utc, end_time_utc, city, state FROM weather_events WHERE type = 'Rain'
"""

ENCODE_RAIN_LEVEL_SQL = """
SELECT event_id, severity,
       CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_level
FROM weather_events WHERE type = 'Rain'
"""

FILTER_CITIES_SQL = """
SELECT 'traffic' AS input, event_id, city, state FROM traffic_events WHERE city IN
  ('Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', 'Chicago', 'New York', 'Miami', 'Atlanta', 'Seattle')
UNION ALL
SELECT 'weather', event_id, city, state FROM weather_events WHERE city IN
  ('Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', 'Chicago', 'New York', 'Miami', 'Atlanta', 'Seattle')
"""

FILTER_TRAFFIC_TYPES_SQL = """
SELECT event_id, type, severity FROM traffic_events WHERE type IN
  ('Accident', 'Broken-Vehicle', 'Congestion', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident')
"""
