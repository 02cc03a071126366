"""Profiles and data-quality reports of the event tables, spells and weather exposure."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downpour.defaults import NO_WEATHER, RAIN_LEVELS, TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.times import hours_between, minutes_between
from downpour.operators.events import encode_rain_level, filter_cities, filter_rain, filter_traffic_types
from downpour.operators.grid import grid_sums
from downpour.operators.interval_join import point_in_interval_join
from downpour.operators.spells import merge_intervals

def _usable(start: str = "start_time_utc", end: str = "end_time_utc") -> Column:
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))


def weather_type_profile(weather: DataFrame) -> DataFrame:
    """Per city, type and severity: events, events usable as intervals and their total hours."""
    usable = _usable()
    return weather.groupBy("city", "type", "severity").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(usable).alias("valid_events"),
        F.coalesce(F.sum(F.when(usable, hours_between(F.col("start_time_utc"), F.col("end_time_utc")))), F.lit(0.0)).alias("hours"),
    )


def interval_quality(traffic: DataFrame, weather: DataFrame, max_days: int = 7) -> DataFrame:
    """Rows with each issue, per input: null start or end, end before start, longer than
    ``max_days`` days, null city, and repeated rows.

    Repeated rows are rows minus distinct rows. The tables promise that rows with equal
    ``event_id`` are copies, so distinct rows are counted as distinct ``event_id`` values:
    one column is shuffled instead of whole rows.
    """
    def report(df: DataFrame, name: str) -> DataFrame:
        s, e = F.col("start_time_utc"), F.col("end_time_utc")
        both = s.isNotNull() & e.isNotNull()
        counts = df.agg(
            F.count_if(s.isNull()).alias("null_start"),
            F.count_if(e.isNull()).alias("null_end"),
            F.count_if(both & (e < s)).alias("end_before_start"),
            F.count_if(both & (e > s + F.expr(f"INTERVAL {max_days} DAYS"))).alias(f"longer_than_{max_days}_days"),
            F.count_if(F.col("city").isNull()).alias("null_city"),
            (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeated_row"),
        )
        issues = ["null_start", "null_end", "end_before_start", f"longer_than_{max_days}_days", "null_city", "repeated_row"]
        pairs = F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rows")) for i in issues])
        return counts.select(F.lit(name).alias("input"), F.inline(pairs))

    return report(traffic, "traffic").unionByName(report(weather, "weather"))


def approx_distinct_events(traffic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct event ids per non-null city."""
    return traffic.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.approx_count_distinct("event_id", rsd).cast("double").alias("distinct_events_estimate")
    )


def approx_duration_quantiles(
    traffic: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of event duration (minutes) per city and type.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1/accuracy),
    so a hot city never gathers its rows in one place.
    """
    t = filter_traffic_types(filter_cities(traffic, cities), types).where(_usable())
    minutes = minutes_between(F.col("start_time_utc"), F.col("end_time_utc"))
    g = t.groupBy("city", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(minutes, [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("city", "type", "n", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def rain_spells(weather: DataFrame, levels=RAIN_LEVELS, cities: Sequence[str] | None = None) -> DataFrame:
    """Continuous rain spells per city: merged overlapping or touching rain intervals."""
    rain = encode_rain_level(filter_rain(weather), levels)
    if cities is not None:
        rain = filter_cities(rain, cities)
    rain = rain.where(F.col("city").isNotNull() & _usable())
    return merge_intervals(
        rain, ["city"], "start_time_utc", "end_time_utc",
        {"intervals": F.count(F.lit(1)), "max_level": F.max("rain_level")},
    )


_PERIOD = (_dt.datetime(2016, 8, 1), _dt.datetime(2021, 1, 1))


def _exposure(traffic: DataFrame, weather: DataFrame, key: str, period) -> tuple[DataFrame, DataFrame]:
    """Per ``key``: rain hours (spells cut to the period) and per-event rain flags.

    Returns (hours per key, one row per key and distinct event id with ``in_rain``).
    """
    period_start, period_end = period
    p0, p1 = F.lit(period_start).cast("timestamp_ntz"), F.lit(period_end).cast("timestamp_ntz")
    rain = filter_rain(weather).where(F.col(key).isNotNull() & _usable())
    spells = merge_intervals(rain, [key], "start_time_utc", "end_time_utc")
    cut_start, cut_end = F.greatest(F.col("spell_start"), p0), F.least(F.col("spell_end"), p1)
    hours = spells.select(key, F.when(cut_end > cut_start, hours_between(cut_start, cut_end)).otherwise(0.0).alias("hours"))
    events = traffic.where(F.col(key).isNotNull() & (F.col("start_time_utc") >= p0) & (F.col("start_time_utc") < p1))
    events = events.select("event_id", key, "start_time_utc")
    spells_side = spells.select(F.col(key).alias("_s_key"), "spell_start", "spell_end")
    matched = point_in_interval_join(
        events, spells_side, point_time="start_time_utc", start="spell_start", end="spell_end",
        keys=[(key, "_s_key")], how="left",
    )
    # Spells of one key never overlap, so each event row matches at most one spell; copies of
    # an event collapse in the map-side partial aggregation.
    per_event = matched.groupBy(key, "event_id").agg(F.max(F.col("spell_start").isNotNull()).alias("in_rain"))
    return hours, per_event


def _rates(rain_hours: Column, period_hours: float, rain_n: Column, dry_n: Column) -> list[Column]:
    dry_hours = F.lit(period_hours) - rain_hours
    return [
        rain_hours.alias("rain_hours"), dry_hours.alias("dry_hours"),
        rain_n.alias("rain_events"), dry_n.alias("dry_events"),
        F.when(rain_hours > 0, rain_n / rain_hours).alias("rain_rate"),
        F.when(dry_hours > 0, dry_n / dry_hours).alias("dry_rate"),
    ]


def rain_event_rate(
    traffic: DataFrame,
    weather: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    period_start: _dt.datetime = _PERIOD[0],
    period_end: _dt.datetime = _PERIOD[1],
) -> DataFrame:
    """Traffic events per hour of rain against per hour of dry weather, per city.

    Rain hours are the length of the city's spells cut to the period; events are distinct
    event ids starting in the period, rain events those starting inside a spell. Every
    listed city has a row.
    """
    period_hours = (period_end - period_start).total_seconds() / 3600.0
    hours, per_event = _exposure(
        filter_cities(traffic, cities), filter_cities(weather, cities), "city", (period_start, period_end)
    )
    combined = per_event.select(
        "city",
        F.when(F.col("in_rain"), 1).alias("rain_events"),
        F.when(~F.col("in_rain"), 1).alias("dry_events"),
        F.lit(None).cast("double").alias("hours"),
    ).unionByName(hours.select("city", F.lit(None).cast("int").alias("rain_events"),
                               F.lit(None).cast("int").alias("dry_events"), "hours"))
    cells = [{"city": c} for c in cities]
    g = grid_sums(combined, [], cells, {"rain_events": F.col("rain_events"), "dry_events": F.col("dry_events"), "hours": F.col("hours")})
    return g.select(
        "city",
        *_rates(F.coalesce(F.col("hours"), F.lit(0.0)), period_hours,
                F.coalesce(F.col("rain_events"), F.lit(0)).cast("bigint"),
                F.coalesce(F.col("dry_events"), F.lit(0)).cast("bigint")),
    )


def station_rain_exposure(
    traffic: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    period_start: _dt.datetime = _PERIOD[0],
    period_end: _dt.datetime = _PERIOD[1],
) -> DataFrame:
    """Per weather station: rain hours observed there, traffic events naming it as their
    nearest station in rain and in dry weather, and the events per hour of each.

    Traffic and rain are matched by station code, which is how the feed links an event to
    the weather observed nearest to it. Every station has a row.
    """
    period_hours = (period_end - period_start).total_seconds() / 3600.0
    hours, per_event = _exposure(traffic, weather, "airport_code", (period_start, period_end))
    station_hours = hours.groupBy("airport_code").agg(F.sum("hours").alias("hours"))
    station_events = per_event.groupBy("airport_code").agg(
        F.count_if(F.col("in_rain")).alias("rain_events"), F.count_if(~F.col("in_rain")).alias("dry_events")
    )
    base = stations.select("airport_code", "city", "state", "elevation_m")
    # One row per station on each side (aggregated by station code).
    out = base.join(station_hours, "airport_code", "left").join(station_events, "airport_code", "left")
    return out.select(
        "airport_code", "city", "state", "elevation_m",
        *_rates(F.coalesce(F.col("hours"), F.lit(0.0)), period_hours,
                F.coalesce(F.col("rain_events"), F.lit(0)).cast("bigint"),
                F.coalesce(F.col("dry_events"), F.lit(0)).cast("bigint")),
    )


def dry_vs_any_weather(
    traffic: DataFrame,
    weather: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
) -> DataFrame:
    """Traffic rows and mean severity per city, type and weather condition.

    A row is under weather type W when an interval of W in its city covers its start. The
    intervals of each (city, W) are merged into spells first; spells of one type never
    overlap, so a row meets at most one spell per type and counts once per type without
    any de-duplication. Rows under no type are 'No Weather Event'.
    """
    w = filter_cities(weather, cities).where(F.col("type").isNotNull() & _usable())
    spells = merge_intervals(w, ["city", "type"], "start_time_utc", "end_time_utc").select(
        F.col("city").alias("w_city"), F.col("type").alias("condition"), "spell_start", "spell_end"
    )
    t = filter_traffic_types(filter_cities(traffic, cities), types).select("city", "type", "severity", "start_time_utc")
    joined = point_in_interval_join(
        t, spells, point_time="start_time_utc", start="spell_start", end="spell_end",
        keys=[("city", "w_city")], how="left",
    )
    condition = F.coalesce(F.col("condition"), F.lit(NO_WEATHER))
    return joined.groupBy("city", "type", condition.alias("condition")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("severity").alias("avg_severity")
    )


def rain_after_effect(
    traffic: DataFrame,
    weather: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    hours_after: int = 3,
) -> DataFrame:
    """Traffic events and mean severity per city and type: during rain, in the hours just
    after rain ends, and otherwise dry.

    Rain spells (merged rain intervals of a city) are stretched by ``hours_after`` past
    their end and joined to the events of the city. An event inside a spell is 'rain'; one
    only inside a stretch after a spell is 'after_rain'; the rest are 'dry'. Each event id
    counts once: its copies and its (at most two) matches collapse in one aggregation.
    """
    spells = rain_spells(weather, cities=cities).select(
        F.col("city").alias("s_city"), "spell_start", "spell_end",
        F.timestamp_add("HOUR", F.lit(hours_after), F.col("spell_end")).alias("after_end"),
    )
    events = filter_traffic_types(filter_cities(traffic, cities), types).select(
        "event_id", "city", "type", "severity", "start_time_utc"
    )
    matched = point_in_interval_join(
        events, spells, point_time="start_time_utc", start="spell_start", end="after_end",
        keys=[("city", "s_city")], how="left",
    )
    t = F.col("start_time_utc")
    per_event = matched.groupBy("event_id", "city", "type", "severity").agg(
        F.max(F.coalesce(t <= F.col("spell_end"), F.lit(False))).alias("in_rain"),
        F.max(F.coalesce(t > F.col("spell_end"), F.lit(False))).alias("after"),
    )
    condition = (
        F.when(F.col("in_rain"), F.lit("rain")).when(F.col("after"), F.lit("after_rain")).otherwise(F.lit("dry"))
    )
    return per_event.groupBy("city", "type", condition.alias("condition")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("severity").alias("avg_severity")
    )


# SQL statements of what each query returns (DuckDB dialect, tables as views under their
# names); the tests compare the queries with them.

WEATHER_TYPE_PROFILE_SQL = """
SELECT city, type, severity, count(*) AS events,
       count(CASE WHEN end_time_utc >= start_time_utc THEN 1 END) AS valid_events,
       coalesce(sum(CASE WHEN end_time_utc >= start_time_utc
                         THEN (epoch_us(end_time_utc) - epoch_us(start_time_utc)) / 3600000000.0 END), 0.0)::DOUBLE AS hours
FROM weather_events GROUP BY ALL
"""

INTERVAL_QUALITY_SQL = """
WITH s AS (
  SELECT 'traffic' AS input, * FROM (
    SELECT count(*) FILTER (start_time_utc IS NULL) AS null_start, count(*) FILTER (end_time_utc IS NULL) AS null_end,
           count(*) FILTER (end_time_utc < start_time_utc) AS end_before_start,
           count(*) FILTER (end_time_utc > start_time_utc + INTERVAL 7 DAY) AS longer_than_7_days,
           count(*) FILTER (city IS NULL) AS null_city,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_events)) AS repeated_row
    FROM traffic_events)
  UNION ALL
  SELECT 'weather', * FROM (
    SELECT count(*) FILTER (start_time_utc IS NULL), count(*) FILTER (end_time_utc IS NULL),
           count(*) FILTER (end_time_utc < start_time_utc),
           count(*) FILTER (end_time_utc > start_time_utc + INTERVAL 7 DAY),
           count(*) FILTER (city IS NULL),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_events))
    FROM weather_events))
SELECT input, issue, rows FROM s
UNPIVOT (rows FOR issue IN (null_start, null_end, end_before_start, longer_than_7_days, null_city, repeated_row))
"""

RAIN_SPELLS_SQL = """
WITH r AS (
  SELECT city, start_time_utc AS s, end_time_utc AS e,
         CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS lvl
  FROM weather_events
  WHERE type = 'Rain' AND city IS NOT NULL AND end_time_utc >= start_time_utc),
o AS (
  SELECT *, max(e) OVER (PARTITION BY city ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM r),
k AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY city ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM o)
SELECT city, min(s) AS spell_start, max(e) AS spell_end, count(*) AS intervals, max(lvl) AS max_level
FROM k GROUP BY city, spell
"""

DRY_VS_ANY_WEATHER_SQL = """
WITH t AS (
  SELECT row_number() OVER () AS rid, city, type, severity, start_time_utc FROM traffic_events
  WHERE city IN ('Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', 'Chicago', 'New York', 'Miami', 'Atlanta', 'Seattle')
    AND type IN ('Accident', 'Broken-Vehicle', 'Congestion', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident')),
m AS (
  SELECT DISTINCT t.rid, w.type AS wtype FROM t JOIN weather_events w
    ON w.city = t.city AND w.type IS NOT NULL AND w.start_time_utc <= t.start_time_utc AND t.start_time_utc <= w.end_time_utc),
c AS (
  SELECT t.*, coalesce(m.wtype, 'No Weather Event') AS condition FROM t LEFT JOIN m USING (rid))
SELECT city, type, condition, count(*) AS events, avg(severity) AS avg_severity FROM c GROUP BY ALL
"""
