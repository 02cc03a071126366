"""Counts over the raw event tables: per type, per severity, per city, and their rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downpour.defaults import RAIN, TARGET_CITIES
from downpour.functions.text import map_key
from downpour.operators.events import filter_cities, filter_rain


def type_distribution(traffic: DataFrame) -> DataFrame:
    """Traffic rows per type, every row counting; a null type is its own row."""
    return traffic.groupBy("type").agg(F.count(F.lit(1)).alias("events"))


def severity_distribution(traffic: DataFrame) -> DataFrame:
    """Traffic rows per severity value; a null severity is its own row."""
    return traffic.groupBy("severity").agg(F.count(F.lit(1)).alias("events"))


def total_events(types: DataFrame) -> DataFrame:
    """The sum of the per-type counts (the number of traffic rows)."""
    return types.agg(F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("total_events"))


def ranked(counts: DataFrame, order: Sequence) -> DataFrame:
    """Add a gap-free ``rank`` (1, 2, ...) in the given order.

    Used on small results (one row per type, severity or city), so the single window
    partition holds only those rows.
    """
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def types_by_count(types: DataFrame) -> DataFrame:
    """Types ranked by events, most first; ties by type, a null type first."""
    r = ranked(types, [F.col("events").desc(), F.col("type").asc_nulls_first()])
    return r.select("rank", "type", "events")


def severities_ascending(severities: DataFrame) -> DataFrame:
    """Severities in ascending order, a null severity first."""
    r = ranked(severities, [F.col("severity").asc_nulls_first()])
    return r.select("rank", "severity", "events")


def metric_keys(traffic: DataFrame) -> DataFrame:
    """Map keys of the stored distributions with their counts: kind, key, events.

    One grouping-sets aggregation serves both kinds, so traffic is scanned once.
    """
    g = traffic.groupingSets([["type"], ["severity"]], "type", "severity").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_gid")
    )
    # grouping_id is 1 for the (type) set (severity aggregated away) and 2 for (severity).
    kind = F.when(F.col("_gid") == 1, F.lit("type")).otherwise(F.lit("severity"))
    key = F.when(F.col("_gid") == 1, map_key(F.col("type"))).otherwise(map_key(F.col("severity")))
    return g.select(kind.alias("kind"), key.alias("key"), "events")


def input_counts(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Row counts of the raw inputs, before any filtering."""
    t = traffic.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("traffic").alias("input"), "rows")
    w = weather.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("weather").alias("input"), "rows")
    return t.unionByName(w)


def city_volumes(
    traffic: DataFrame, weather: DataFrame, cities: Sequence[str] = TARGET_CITIES, weather_type: str = RAIN
) -> DataFrame:
    """Traffic rows and rain rows per listed city that has traffic; 0 rain when none."""
    t = filter_cities(traffic, cities).groupBy("city").agg(F.count(F.lit(1)).alias("traffic_events"))
    w = filter_cities(filter_rain(weather, weather_type), cities).groupBy("city").agg(
        F.count(F.lit(1)).alias("weather_events")
    )
    # Both sides have at most one row per listed city.
    joined = t.join(F.broadcast(w), "city", "left")
    return joined.select("city", "traffic_events", F.coalesce("weather_events", F.lit(0)).alias("weather_events"))


def cities_by_volume(volumes: DataFrame) -> DataFrame:
    """Cities ranked by traffic volume, largest first, ties by name."""
    r = ranked(volumes, [F.col("traffic_events").desc(), F.col("city").asc()])
    return r.select("rank", "city", "traffic_events", "weather_events")


# SQL statements of what each query returns (DuckDB dialect, tables as views under their
# names); the tests compare the queries with them.

TYPE_DISTRIBUTION_SQL = "SELECT type, count(*) AS events FROM traffic_events GROUP BY type"

SEVERITY_DISTRIBUTION_SQL = "SELECT severity, count(*) AS events FROM traffic_events GROUP BY severity"

TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM traffic_events"

TYPES_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, type ASC NULLS FIRST) AS INT) AS rank, type, events
FROM (SELECT type, count(*) AS events FROM traffic_events GROUP BY type)
"""

SEVERITIES_ASCENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY severity ASC NULLS FIRST) AS INT) AS rank, severity, events
FROM (SELECT severity, count(*) AS events FROM traffic_events GROUP BY severity)
"""

METRIC_KEYS_SQL = """
SELECT 'type' AS kind, coalesce(type, 'None') AS key, count(*) AS events FROM traffic_events GROUP BY type
UNION ALL
SELECT 'severity', coalesce(CAST(severity AS VARCHAR), 'None'), count(*) FROM traffic_events GROUP BY severity
"""

INPUT_COUNTS_SQL = """
SELECT 'traffic' AS input, count(*) AS rows FROM traffic_events
UNION ALL SELECT 'weather', count(*) FROM weather_events
"""

TARGET_CITIES_SQL = (
    "('Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', "
    "'Chicago', 'New York', 'Miami', 'Atlanta', 'Seattle')"
)

CITY_VOLUMES_SQL = f"""
SELECT t.city, t.n AS traffic_events, coalesce(w.n, 0) AS weather_events
FROM (SELECT city, count(*) AS n FROM traffic_events WHERE city IN {TARGET_CITIES_SQL} GROUP BY city) t
LEFT JOIN (SELECT city, count(*) AS n FROM weather_events WHERE type = 'Rain' GROUP BY city) w USING (city)
"""

CITIES_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY traffic_events DESC, city) AS INT) AS rank, *
FROM ({CITY_VOLUMES_SQL})
"""
