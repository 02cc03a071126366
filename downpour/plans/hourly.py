"""Hourly series of traffic events and rain per city, and what rain adds at like times."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downpour.defaults import TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.times import EPOCH, bin_index, micros_between
from downpour.operators.dedupe import drop_copies
from downpour.operators.events import encode_rain_level, filter_cities, filter_rain, filter_traffic_types
from downpour.plans.profiles import rain_spells

# First hour of the series, and the first one after it.
FIRST_HOUR, END_HOUR = _dt.datetime(2016, 8, 1), _dt.datetime(2021, 1, 1)
_HOUR = 3600
# What hours are compared by: hours of one city that are alike but for their year and week.
_LIKE = ("city", "month", "weekday", "clock")


def _number(hour: _dt.datetime) -> int:
    return int((hour - _dt.datetime(1970, 1, 1)).total_seconds()) // _HOUR


def _start(hour: Column) -> Column:
    """The start of an hour counted from 1970."""
    return F.timestamp_add("SECOND", hour * _HOUR, F.expr(EPOCH))


def all_hours(spark: SparkSession, cities: Sequence[str], first: _dt.datetime = FIRST_HOUR, end: _dt.datetime = END_HOUR) -> DataFrame:
    """A row for each city and hour (counted from 1970), whatever happened."""
    return spark.range(_number(first), _number(end)).select(F.explode(F.array(*[F.lit(c) for c in cities])).alias("city"), F.col("id").alias("hour"))


def _split_by_hour(intervals: DataFrame, start: str, end: str, first: _dt.datetime, end_hour: _dt.datetime) -> DataFrame:
    """One row per interval and hour of the series that share some time: ``hour`` and ``micros``."""
    bounds = [F.lit(bound).cast("timestamp_ntz") for bound in (first, end_hour)]
    # Null bounds must go first: greatest and least would skip them.
    cut = intervals.dropna(subset=[start, end]).withColumns({"_from": F.greatest(start, bounds[0]), "_to": F.least(end, bounds[1])}).where("_to > _from")
    hours = cut.withColumn("hour", F.explode(F.sequence(bin_index(F.col("_from"), _HOUR), bin_index(F.col("_to"), _HOUR))))
    shared = micros_between(F.greatest("_from", _start(F.col("hour"))), F.least("_to", _start(F.col("hour") + 1)))
    return hours.withColumn("micros", shared).where("micros > 0").drop("_from", "_to")


def rain_hours(weather: DataFrame, cities: Sequence[str] = TARGET_CITIES, first: _dt.datetime = FIRST_HOUR, end: _dt.datetime = END_HOUR) -> DataFrame:
    """Each city's hours with rain: ``rain_minutes`` and the highest ``rain_level`` in them."""
    spells = _split_by_hour(rain_spells(weather, cities=cities), "spell_start", "spell_end", first, end)
    minutes = spells.groupBy("city", "hour").agg((F.sum("micros") / 60_000_000).alias("rain_minutes"))
    rain = encode_rain_level(filter_rain(filter_cities(weather, cities)))
    levels = _split_by_hour(rain, "start_time_utc", "end_time_utc", first, end).groupBy("city", "hour").agg(F.max("rain_level").alias("rain_level"))
    return minutes.join(levels, ["city", "hour"])


def city_hour_panel(
    traffic: DataFrame, weather: DataFrame, cities: Sequence[str] = TARGET_CITIES,
    first: _dt.datetime = FIRST_HOUR, end: _dt.datetime = END_HOUR,
) -> DataFrame:
    """One row for each city and hour, quiet hours included: events and their mean severity, each
    event once, the minutes of rain, and its highest level (null without rain)."""
    events = drop_copies(filter_cities(traffic, cities).select("event_id", "city", "severity", bin_index(F.col("start_time_utc"), _HOUR).alias("hour")))
    counts = events.groupBy("city", "hour").agg(F.count_distinct("event_id").alias("events"), F.avg("severity").alias("avg_severity"))
    panel = all_hours(traffic.sparkSession, cities, first, end).join(counts, ["city", "hour"], "left")
    return panel.join(rain_hours(weather, cities, first, end), ["city", "hour"], "left").select(
        "city", _start(F.col("hour")).alias("hour"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "avg_severity",
        F.coalesce("rain_minutes", F.lit(0.0)).alias("rain_minutes"), "rain_level",
    )


def _like(hours: DataFrame) -> DataFrame:
    """Add what hours are compared by: month, weekday and time of day."""
    start = _start(F.col("hour"))
    return hours.withColumns({"month": F.month(start), "weekday": F.weekday(start), "clock": F.hour(start)})


def rain_effect_adjusted(
    traffic: DataFrame, weather: DataFrame, cities: Sequence[str] = TARGET_CITIES, types: Sequence[str] = TRAFFIC_TYPES,
    first: _dt.datetime = FIRST_HOUR, end: _dt.datetime = END_HOUR,
) -> DataFrame:
    """Events in wet hours against those expected from dry hours of the same month, weekday and
    time of day, per city and type; their ratio is null when none are expected.

    Hours with any rain are wet. Only kinds of hours that were both wet and dry count.
    """
    wet = rain_hours(weather, cities, first, end).select("city", "hour", F.lit(True).alias("wet"))
    hours = all_hours(traffic.sparkSession, cities, first, end)
    strata = _like(hours.join(wet, ["city", "hour"], "left")).groupBy(*_LIKE).agg(
        F.count("wet").alias("wet_hours"), F.count_if(F.col("wet").isNull()).alias("dry_hours")
    )
    both = strata.where("wet_hours > 0 and dry_hours > 0")

    chosen = filter_traffic_types(filter_cities(traffic, cities), types)
    hour = bin_index(F.col("start_time_utc"), _HOUR)
    events = drop_copies(chosen.select("event_id", "city", "type", hour.alias("hour")).where(F.col("hour").between(_number(first), _number(end) - 1)))
    hourly = events.groupBy("city", "type", "hour").agg(F.count("*").alias("n"))
    by_kind = _like(hourly.join(wet, ["city", "hour"], "left")).groupBy(*_LIKE, "type").agg(
        F.sum(F.when(F.col("wet"), F.col("n")).otherwise(0)).alias("in_wet"), F.sum(F.when(F.col("wet").isNull(), F.col("n")).otherwise(0)).alias("in_dry")
    )
    found = by_kind.join(both, [*_LIKE]).groupBy("city", "type").agg(
        F.sum("in_wet").alias("observed"), F.sum(F.col("wet_hours") * F.col("in_dry") / F.col("dry_hours")).alias("expected")
    )
    # Every city has hours, and so a row here, also where none of them count.
    counting = F.when((F.col("wet_hours") > 0) & (F.col("dry_hours") > 0), F.col("wet_hours")).otherwise(0)
    grid = strata.groupBy("city").agg(F.sum(counting).alias("wet_hours")).withColumn("type", F.explode(F.array(*[F.lit(t) for t in types])))
    expected = F.coalesce("expected", F.lit(0.0))
    return grid.join(found, ["city", "type"], "left").select(
        "city", "type", "wet_hours", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"), expected.alias("expected"),
        F.when(expected > 0, F.col("observed") / F.col("expected")).alias("ratio"),
    )


# SQL statements of what each query returns (DuckDB dialect, tables as views under their names);
# the tests compare the queries with them.

_HOURS_SQL = """
WITH c AS (SELECT unnest(['Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', 'Chicago', 'New York', 'Miami',
                          'Atlanta', 'Seattle']) AS city),
h AS (SELECT city, hour FROM c, generate_series(TIMESTAMP '2016-08-01', TIMESTAMP '2020-12-31 23:00', INTERVAL 1 HOUR) AS g(hour)),
t AS (SELECT DISTINCT event_id, city, type, severity, date_trunc('hour', start_time_utc) AS hour FROM traffic_events),
r AS (SELECT DISTINCT city, severity, start_time_utc AS s, end_time_utc AS e FROM weather_events
      WHERE type = 'Rain' AND city IN (SELECT city FROM c) AND end_time_utc > start_time_utc),
piece AS (SELECT h.city, h.hour, severity, greatest(s, hour) AS s, least(e, hour + INTERVAL 1 HOUR) AS e
          FROM h JOIN r ON r.city = h.city AND s < hour + INTERVAL 1 HOUR AND e > hour),
covered AS (SELECT *, greatest(s, coalesce(max(e) OVER (PARTITION BY city, hour ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING), s)) AS new_from FROM piece),
rain AS (SELECT city, hour, sum(greatest(0, epoch_us(e) - epoch_us(new_from))) / 60000000.0 AS rain_minutes,
                max(CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END) AS rain_level
         FROM covered GROUP BY city, hour)
"""

CITY_HOUR_PANEL_SQL = _HOURS_SQL + """
SELECT h.city, h.hour, count(DISTINCT t.event_id) AS events, avg(t.severity) AS avg_severity,
       coalesce(any_value(rain_minutes), 0) AS rain_minutes, any_value(rain_level) AS rain_level
FROM h LEFT JOIN t USING (city, hour) LEFT JOIN rain USING (city, hour) GROUP BY h.city, h.hour
"""

RAIN_EFFECT_ADJUSTED_SQL = _HOURS_SQL + """,
hours AS (SELECT h.city, h.hour, rain.city IS NOT NULL AS wet, month(hour) AS m, dayofweek(hour) AS d, hour(hour) AS o
          FROM h LEFT JOIN rain USING (city, hour)),
strata AS (SELECT city, m, d, o, count(*) FILTER (wet) AS wet_hours, count(*) FILTER (NOT wet) AS dry_hours
           FROM hours GROUP BY ALL HAVING count(*) FILTER (wet) > 0 AND count(*) FILTER (NOT wet) > 0),
types AS (SELECT unnest(['Accident', 'Broken-Vehicle', 'Congestion', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident']) AS type),
kinds AS (SELECT s.*, type, (SELECT count(*) FROM hours JOIN t USING (city, hour) WHERE wet AND (hours.city, m, d, o, t.type) = (s.city, s.m, s.d, s.o, types.type)) AS in_wet,
                 (SELECT count(*) FROM hours JOIN t USING (city, hour) WHERE NOT wet AND (hours.city, m, d, o, t.type) = (s.city, s.m, s.d, s.o, types.type)) AS in_dry
          FROM strata s, types),
sums AS (SELECT city, type, sum(wet_hours) AS wet_hours, sum(in_wet) AS observed, sum(wet_hours * in_dry / dry_hours) AS expected FROM kinds GROUP BY ALL)
SELECT city, type, CAST(coalesce(wet_hours, 0) AS BIGINT), CAST(coalesce(observed, 0) AS BIGINT), coalesce(expected, 0),
       CASE WHEN expected > 0 THEN observed / expected END
FROM (SELECT * FROM c, types) LEFT JOIN sums USING (city, type)
"""
