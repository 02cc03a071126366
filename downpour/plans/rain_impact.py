"""Rain analyses: match traffic to rain intervals, summarise once, derive every table.

The city interval join is summarised by (city, type, weather_type, rain_level) into rows,
non-null severity count and severity sum. All dry-versus-rain tables, level means and
shares follow from that summary, so a run joins once however many analyses it reports.
Means are always ``sum / count`` of the underlying rows, never a mean of means.

Matching rules:

* Bounds are inclusive and only the traffic start is tested; null times and intervals that
  end before they start never match.
* An event inside k rain intervals gives k joined rows, so counts, means and shares are
  weighted by matching pair. ``dry_vs_rain_distinct`` counts events instead.
* Weather is cut to rain before the join: 'No Weather Event' means no rain.
* Dry rows have a null rain level; level 0 is rain of unknown severity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downpour.defaults import (
    IMPACT_CITIES, JOIN_BIN_SECONDS, NO_WEATHER, RAIN, RAIN_LEVELS,
    TARGET_CITIES, TRAFFIC_TYPES, TREND_THRESHOLD,
)
from downpour.functions import text
from downpour.functions.conditions import at_level, is_dry, is_rain
from downpour.functions.rounding import add_round_exact, percent
from downpour.operators.events import filter_cities, filter_traffic_types, prepare_rain
from downpour.operators.grid import cross_cells, grid_sums
from downpour.operators.interval_join import point_in_interval_join

JOINED_COLUMNS = (
    "event_id", "type", "severity", "start_time_utc", "city", "state",
    "rain_event_id", "weather_type", "rain_level",
)


def rain_join(
    traffic: DataFrame,
    weather: DataFrame,
    *,
    keys: Sequence[str] = ("city",),
    rain_cities: Sequence[str] | None = None,
    weather_type: str = RAIN,
    levels=RAIN_LEVELS,
    bin_seconds: int = JOIN_BIN_SECONDS,
) -> DataFrame:
    """Left-join traffic rows to the rain intervals covering their start.

    Matching needs equal ``keys`` (exact, non-null) and ``rain_start <= start_time_utc <=
    rain_end``. Adds ``rain_event_id``, ``weather_type`` ('Rain', or 'No Weather Event' for
    an unmatched row) and ``rain_level`` (null for unmatched rows), keeping traffic columns.
    """
    rain = prepare_rain(weather, cities=rain_cities, weather_type=weather_type, levels=levels, keys=keys)
    rain = rain.select(
        "rain_event_id", *[F.col(k).alias(f"rain_{k}") for k in keys],
        "rain_start", "rain_end", "rain_type", "rain_level",
    )
    joined = point_in_interval_join(
        traffic, rain,
        point_time="start_time_utc", start="rain_start", end="rain_end",
        keys=[(k, f"rain_{k}") for k in keys], how="left",
        bin_seconds=bin_seconds,
    )
    return joined.withColumn("weather_type", F.coalesce(F.col("rain_type"), F.lit(NO_WEATHER))).drop(
        "rain_type", "rain_start", "rain_end", *[f"rain_{k}" for k in keys]
    )


def city_interval_join(
    traffic: DataFrame, weather: DataFrame, cities: Sequence[str] = TARGET_CITIES, **options
) -> DataFrame:
    """Traffic of ``cities`` matched to rain intervals of the same city name (state ignored)."""
    t = filter_cities(traffic, cities)
    return rain_join(t, weather, keys=("city",), rain_cities=cities, **options).select(*JOINED_COLUMNS)


def city_state_interval_join(traffic: DataFrame, weather: DataFrame, **options) -> DataFrame:
    """All traffic matched to rain intervals of the same city and state."""
    return rain_join(traffic, weather, keys=("city", "state"), **options).select(*JOINED_COLUMNS)


def interval_join(traffic: DataFrame, weather: DataFrame, bin_seconds: int = 3_600, **options) -> DataFrame:
    """All traffic matched to every rain interval covering its start, whatever the place.

    Without a place key a bin holds the intervals of every city, so the bins are narrower
    (one hour by default, about the length of a rain interval) to keep the candidates per
    event few.
    """
    joined = rain_join(traffic, weather, keys=(), bin_seconds=bin_seconds, **options)
    return joined.select("event_id", "rain_event_id", "weather_type", "rain_level")


def join_summary(joined: DataFrame, group_cols: Sequence[str] = ("city", "type")) -> DataFrame:
    """Rows, non-null severity count and severity sum per group, weather type and rain level."""
    return joined.groupBy(*group_cols, "weather_type", "rain_level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("severity").alias("severity_count"),
        F.sum("severity").cast("bigint").alias("severity_sum"),
    )


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def _condition_measures(levels: Sequence[int] = ()) -> dict[str, Column]:
    measures = {
        "dry_rows": F.when(is_dry(), F.col("rows")),
        "dry_n": F.when(is_dry(), F.col("severity_count")),
        "dry_sum": F.when(is_dry(), F.col("severity_sum")),
        "rain_rows": F.when(is_rain(), F.col("rows")),
        "rain_n": F.when(is_rain(), F.col("severity_count")),
        "rain_sum": F.when(is_rain(), F.col("severity_sum")),
    }
    for k in levels:
        at = is_rain() & (F.col("rain_level") == k)
        measures[f"l{k}_rows"] = F.when(at, F.col("rows"))
        measures[f"l{k}_n"] = F.when(at, F.col("severity_count"))
        measures[f"l{k}_sum"] = F.when(at, F.col("severity_sum"))
    return measures


def dry_rain_table(
    summary: DataFrame,
    group_cols: Sequence[str] = ("city",),
    types: Sequence[str] = TRAFFIC_TYPES,
    zero_as_null: bool = False,
) -> DataFrame:
    """Dry and rain counts, mean severities and their difference for every group and type.

    Every group present in ``summary`` gets all ``types``, with count 0 and null means when a
    type has no rows. With ``zero_as_null`` a mean of exactly 0 is reported as null, the
    convention of the stored city documents.
    """
    cells = [{"type": t} for t in types]
    g = grid_sums(summary, list(group_cols), cells, _condition_measures())
    dry_avg = _mean(F.col("dry_sum"), F.col("dry_n"))
    rain_avg = _mean(F.col("rain_sum"), F.col("rain_n"))
    if zero_as_null:
        dry_avg = F.when(dry_avg != 0, dry_avg)
        rain_avg = F.when(rain_avg != 0, rain_avg)
    out = g.select(
        *group_cols, "type",
        dry_avg.alias("dry_avg"),
        F.coalesce(F.col("dry_rows"), F.lit(0)).cast("bigint").alias("dry_count"),
        rain_avg.alias("rain_avg"),
        F.coalesce(F.col("rain_rows"), F.lit(0)).cast("bigint").alias("rain_count"),
    )
    return out.withColumn("severity_difference", F.col("rain_avg") - F.col("dry_avg"))


def dry_vs_rain(summary: DataFrame, types: Sequence[str] = TRAFFIC_TYPES, zero_as_null: bool = True) -> DataFrame:
    """Per city with traffic and each type: dry against rain mean severity and row count."""
    return dry_rain_table(summary, ("city",), types, zero_as_null)


def severity_difference(summary: DataFrame, types: Sequence[str] = TRAFFIC_TYPES) -> DataFrame:
    """Rain mean minus dry mean per city and type, keeping true zero means."""
    return dry_rain_table(summary, ("city",), types, zero_as_null=False).select(
        "city", "type", "dry_avg", "rain_avg", "severity_difference"
    )


def rain_severity_impact(
    summary: DataFrame,
    cities: Sequence[str] = IMPACT_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    levels=RAIN_LEVELS,
) -> DataFrame:
    """Mean severity when dry and at each named rain level, for every city and type.

    Level 0 rain is in no column; a mean of exactly 0 stays 0.
    """
    level_numbers = [lvl for _, lvl in levels]
    g = grid_sums(summary, [], cross_cells(city=list(cities), type=list(types)), _condition_measures(level_numbers))
    cols = [F.col("city"), F.col("type"), _mean(F.col("dry_sum"), F.col("dry_n")).alias("dry_avg")]
    for name, lvl in levels:
        cols.append(_mean(F.col(f"l{lvl}_sum"), F.col(f"l{lvl}_n")).alias(f"{name.lower()}_avg"))
    return g.select(*cols)


def level_counts(summary: DataFrame, cities, types, levels) -> DataFrame:
    """Per city and type: all joined rows, rain rows and rows at each level."""
    s = summary.where(F.col("city").isin(list(cities)) & F.col("type").isin(list(types)))
    aggs = [
        F.sum("rows").alias("all_rows"),
        F.sum(F.when(is_rain(), F.col("rows")).otherwise(0)).alias("rain_rows"),
    ]
    for _, lvl in levels:
        aggs.append(F.sum(F.when(F.col("rain_level") == lvl, F.col("rows")).otherwise(0)).alias(f"l{lvl}"))
    return s.groupBy("city", "type").agg(*aggs)


def _shares(counts: DataFrame, denominator: str, levels) -> DataFrame:
    raw = counts.where(F.col(denominator) > 0).select(
        "city", "type",
        *[percent(F.col(f"l{lvl}"), F.col(denominator)).alias(f"_p{lvl}") for _, lvl in levels],
    )
    raw = add_round_exact(raw, {text.level_key(name): f"_p{lvl}" for name, lvl in levels}, 2)
    return raw.select("city", "type", *[text.level_key(name) for name, _ in levels])


def rain_share_all(
    summary: DataFrame, cities=TARGET_CITIES, types=TRAFFIC_TYPES, levels=RAIN_LEVELS
) -> DataFrame:
    """Percent of all joined rows at each rain level, per city and type with rows.

    Level 0 stays in the denominator without a column, so the shares may add to under 100.
    """
    return _shares(level_counts(summary, cities, types, levels), "all_rows", levels)


def rain_share_rain_only(
    summary: DataFrame, cities=TARGET_CITIES, types=TRAFFIC_TYPES, levels=RAIN_LEVELS
) -> DataFrame:
    """Percent of rain-matched rows at each rain level, per city and type with rain rows."""
    return _shares(level_counts(summary, cities, types, levels), "rain_rows", levels)


def rain_percent(summary: DataFrame, cities=TARGET_CITIES, types=TRAFFIC_TYPES) -> DataFrame:
    """Share of rain-matched joined rows for every city and type; null where there are none."""
    measures = {"k": F.when(is_rain(), F.col("rows")), "n": F.col("rows")}
    g = grid_sums(summary, [], cross_cells(city=list(cities), type=list(types)), measures)
    k = F.coalesce(F.col("k"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    raw = g.select("city", "type", k.alias("k"), n.alias("n")).withColumn("_p", percent(F.col("k"), F.col("n")))
    return add_round_exact(raw, {"rain_percent": "_p"}, 2).select("city", "type", "k", "n", "rain_percent")


def trend_flags(table: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Flag each city and type whose unrounded difference exceeds ``threshold`` in size."""
    return table.select(
        "city", "type", "severity_difference",
        text.trend_flag(F.col("severity_difference"), threshold).alias("flag"),
    )


def format_metrics(table: DataFrame) -> DataFrame:
    """Display text of a dry-versus-rain table: means to three places, grouped counts."""
    rounded = add_round_exact(table, {f"_{c}_3": c for c in ("dry_avg", "rain_avg", "severity_difference")}, 3)
    return rounded.select(
        "city", "type",
        text.fixed(F.col("_dry_avg_3")).alias("dry_text"),
        text.grouped(F.col("dry_count")).alias("dry_count_text"),
        text.fixed(F.col("_rain_avg_3")).alias("rain_text"),
        text.grouped(F.col("rain_count")).alias("rain_count_text"),
        text.signed(F.col("_severity_difference_3")).alias("difference_text"),
    )


def condition_counts(summary: DataFrame, types: Sequence[str] = TRAFFIC_TYPES, levels: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """Joined rows per city, type and condition: dry, rain, dry_or_rain and level_k."""
    s = summary.where(F.col("type").isin(list(types)))
    labels = [
        F.when(is_dry(), F.lit("dry")),
        F.when(is_rain(), F.lit("rain")),
        F.when(is_dry() | is_rain(), F.lit("dry_or_rain")),
        *[F.when(at_level(k), F.lit(f"level_{k}")) for k in levels],
    ]
    exploded = s.select("city", "type", "rows", F.explode(F.array_compact(F.array(*labels))).alias("condition"))
    return exploded.groupBy("city", "type", "condition").agg(F.sum("rows").cast("bigint").alias("rows"))


def severity_histogram(joined: DataFrame, types: Sequence[str] = TRAFFIC_TYPES) -> DataFrame:
    """Joined rows per city, type, condition (dry or rain) and severity value."""
    j = joined.where(F.col("type").isin(list(types)) & (is_dry() | is_rain()))
    condition = F.when(is_dry(), F.lit("dry")).otherwise(F.lit("rain"))
    return j.groupBy("city", "type", condition.alias("condition"), "severity").agg(
        F.count(F.lit(1)).alias("rows")
    )


def monthly(joined: DataFrame, types: Sequence[str] = TRAFFIC_TYPES) -> DataFrame:
    """Dry and rain counts and means per city, type and calendar month of the traffic start."""
    j = joined.where(F.col("type").isin(list(types)) & F.col("start_time_utc").isNotNull())
    month = F.trunc(F.col("start_time_utc").cast("date"), "month").alias("month")
    dry, rain = is_dry(), is_rain()
    g = j.groupBy("city", "type", month).agg(
        F.count_if(dry).alias("dry_count"),
        F.count_if(rain).alias("rain_count"),
        F.avg(F.when(dry, F.col("severity"))).alias("dry_avg"),
        F.avg(F.when(rain, F.col("severity"))).alias("rain_avg"),
    )
    return g.select("city", "type", "month", "dry_count", "rain_count", "dry_avg", "rain_avg")


def dry_vs_rain_distinct(
    traffic: DataFrame,
    weather: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    heavy_level: int = 3,
    **options,
) -> DataFrame:
    """Dry against rain per city and type counting each event once.

    All rows are joined, copies included; one aggregation per event then collapses an
    event's copies and its matches together (partial aggregation map-side, so an event
    with many copies or matches sends one row per task). An event is rain when it has any
    match; its level is the highest among its matches.
    """
    events = filter_traffic_types(filter_cities(traffic, cities), types).select(
        "event_id", "type", "severity", "start_time_utc", "city", "state"
    )
    joined = rain_join(events, weather, keys=("city",), rain_cities=cities, **options)
    per_event = joined.groupBy("event_id", "city", "type", "severity").agg(
        F.max(F.col("rain_event_id").isNotNull()).alias("is_rain"),
        F.max("rain_level").alias("level"),
    )
    cells = [{"type": t} for t in types]
    measures = {
        "dry_events": F.when(~F.col("is_rain"), F.lit(1)),
        "rain_events": F.when(F.col("is_rain"), F.lit(1)),
        "heavy_events": F.when(F.col("is_rain") & (F.col("level") == heavy_level), F.lit(1)),
        "dry_n": F.when(~F.col("is_rain") & F.col("severity").isNotNull(), F.lit(1)),
        "dry_sum": F.when(~F.col("is_rain"), F.col("severity")),
        "rain_n": F.when(F.col("is_rain") & F.col("severity").isNotNull(), F.lit(1)),
        "rain_sum": F.when(F.col("is_rain"), F.col("severity")),
    }
    g = grid_sums(per_event, ["city"], cells, measures)

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = g.select(
        "city", "type", zero("dry_events").alias("dry_events"), zero("rain_events").alias("rain_events"),
        zero("heavy_events").alias("heavy_events"),
        _mean(F.col("dry_sum"), F.col("dry_n")).alias("dry_avg"),
        _mean(F.col("rain_sum"), F.col("rain_n")).alias("rain_avg"),
    )
    return out.withColumn("severity_difference", F.col("rain_avg") - F.col("dry_avg"))


# SQL statements of what each query returns (DuckDB dialect, tables as views under their
# names); the tests compare the queries with them.
# The join is the plain range join, independent of the binned plan above.

_CITIES = "('Los Angeles', 'San Francisco', 'Dallas', 'Houston', 'Boston', 'Chicago', 'New York', 'Miami', 'Atlanta', 'Seattle')"
_TYPES = "('Accident', 'Broken-Vehicle', 'Congestion', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident')"
_TYPE_LIST = "(VALUES ('Accident'), ('Broken-Vehicle'), ('Congestion'), ('Construction'), ('Event'), ('Lane-Blocked'), ('Flow-Incident')) AS ty(type)"

RAIN_CTE = """
rain AS (
  SELECT event_id AS rain_event_id, city AS r_city, state AS r_state, airport_code AS r_airport,
         start_time_utc AS rs, end_time_utc AS re,
         CASE severity WHEN 'Light' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Heavy' THEN 3 ELSE 0 END AS rain_level
  FROM weather_events WHERE type = 'Rain')
"""


def _joined(traffic_filter: str, keys: str) -> str:
    return f"""
j AS (
  SELECT t.event_id, t.type, t.severity, t.start_time_utc, t.city, t.state, t.airport_code, r.rain_event_id,
         CASE WHEN r.rain_event_id IS NULL THEN 'No Weather Event' ELSE 'Rain' END AS weather_type, r.rain_level
  FROM (SELECT * FROM traffic_events WHERE {traffic_filter}) t
  LEFT JOIN rain r ON {keys} r.rs <= t.start_time_utc AND t.start_time_utc <= r.re)
"""


CITY_JOIN_CTE = "WITH " + RAIN_CTE + "," + _joined(f"city IN {_CITIES}", "t.city = r.r_city AND")

CITY_INTERVAL_JOIN_SQL = CITY_JOIN_CTE + """
SELECT event_id, type, severity, start_time_utc, city, state, rain_event_id, weather_type, rain_level FROM j
"""

CITY_STATE_INTERVAL_JOIN_SQL = "WITH " + RAIN_CTE + "," + _joined("true", "t.city = r.r_city AND t.state = r.r_state AND") + """
SELECT event_id, type, severity, start_time_utc, city, state, rain_event_id, weather_type, rain_level FROM j
"""

INTERVAL_JOIN_SQL = "WITH " + RAIN_CTE + "," + _joined("true", "") + """
SELECT event_id, rain_event_id, weather_type, rain_level FROM j
"""

LABEL_WEATHER_SQL = CITY_JOIN_CTE + "SELECT event_id, weather_type, rain_level FROM j"

FILTER_DRY_OR_RAIN_SQL = CITY_JOIN_CTE + """
SELECT event_id, weather_type, rain_level FROM j WHERE weather_type IN ('No Weather Event', 'Rain')
"""

JOIN_SUMMARY_SQL = CITY_JOIN_CTE + """
SELECT city, type, weather_type, rain_level, count(*) AS rows, count(severity) AS severity_count,
       CAST(sum(severity) AS BIGINT) AS severity_sum
FROM j GROUP BY ALL
"""

FILTER_CONDITION_SQL = CITY_JOIN_CTE + f"""
SELECT city, type, condition, count(*) AS rows FROM (
  SELECT city, type, 'dry' AS condition FROM j WHERE weather_type = 'No Weather Event'
  UNION ALL SELECT city, type, 'rain' FROM j WHERE weather_type = 'Rain'
  UNION ALL SELECT city, type, 'dry_or_rain' FROM j WHERE weather_type IN ('No Weather Event', 'Rain')
  UNION ALL SELECT city, type, 'level_' || rain_level FROM j WHERE rain_level IS NOT NULL
) WHERE type IN {_TYPES} GROUP BY ALL
"""


def _dry_rain_sql(cte: str, group: str, zero_as_null: bool, groups_from: str) -> str:
    dry = "sum(CASE WHEN weather_type = 'No Weather Event' THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'No Weather Event' THEN severity END)"
    rain = "sum(CASE WHEN weather_type = 'Rain' THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'Rain' THEN severity END)"
    if zero_as_null:
        dry, rain = f"nullif({dry}, 0)", f"nullif({rain}, 0)"
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM s.{c}" for c in group.split(", "))
    return cte + f""",
g AS (SELECT DISTINCT {group} FROM {groups_from}),
s AS (
  SELECT {group}, type,
         {dry} AS dry_avg,
         count(CASE WHEN weather_type = 'No Weather Event' THEN 1 END) AS dry_count,
         {rain} AS rain_avg,
         count(CASE WHEN weather_type = 'Rain' THEN 1 END) AS rain_count
  FROM j GROUP BY ALL)
SELECT {", ".join("g." + c for c in group.split(", "))}, ty.type, s.dry_avg, coalesce(s.dry_count, 0) AS dry_count,
       s.rain_avg, coalesce(s.rain_count, 0) AS rain_count, s.rain_avg - s.dry_avg AS severity_difference
FROM g CROSS JOIN {_TYPE_LIST} LEFT JOIN s ON {on} AND s.type = ty.type
"""


DRY_VS_RAIN_SQL = _dry_rain_sql(CITY_JOIN_CTE, "city", True, "j")

SEVERITY_DIFFERENCE_SQL = (
    "SELECT city, type, dry_avg, rain_avg, severity_difference FROM ("
    + _dry_rain_sql(CITY_JOIN_CTE, "city", False, "j") + ")"
)

TREND_FLAG_SQL = (
    "SELECT city, type, severity_difference, CASE WHEN severity_difference > 0.1 THEN '↑' "
    "WHEN severity_difference < -0.1 THEN '↓' END AS flag FROM (" + DRY_VS_RAIN_SQL + ")"
)

DRY_VS_RAIN_BY_STATE_SQL = _dry_rain_sql(
    "WITH " + RAIN_CTE + "," + _joined(f"city IN {_CITIES}", "t.city = r.r_city AND t.state = r.r_state AND"),
    "city, state", False, "j",
)

DRY_VS_RAIN_ALL_CITIES_SQL = _dry_rain_sql(
    "WITH " + RAIN_CTE + "," + _joined("city IS NOT NULL", "t.city = r.r_city AND"), "city", False, "j"
)

DRY_VS_RAIN_BY_STATION_SQL = _dry_rain_sql(
    "WITH " + RAIN_CTE + "," + _joined(f"airport_code IS NOT NULL AND type IN {_TYPES}", "t.airport_code = r.r_airport AND"),
    "airport_code", False, "j",
)

RAIN_SEVERITY_IMPACT_SQL = CITY_JOIN_CTE + f"""
SELECT c.city, ty.type,
  sum(CASE WHEN weather_type = 'No Weather Event' THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'No Weather Event' THEN severity END) AS dry_avg,
  sum(CASE WHEN weather_type = 'Rain' AND rain_level = 1 THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'Rain' AND rain_level = 1 THEN severity END) AS light_avg,
  sum(CASE WHEN weather_type = 'Rain' AND rain_level = 2 THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'Rain' AND rain_level = 2 THEN severity END) AS moderate_avg,
  sum(CASE WHEN weather_type = 'Rain' AND rain_level = 3 THEN severity END)::DOUBLE / count(CASE WHEN weather_type = 'Rain' AND rain_level = 3 THEN severity END) AS heavy_avg
FROM (VALUES ('Chicago'), ('Houston'), ('Los Angeles'), ('San Francisco')) AS c(city)
CROSS JOIN {_TYPE_LIST}
LEFT JOIN j ON j.city = c.city AND j.type = ty.type
GROUP BY c.city, ty.type
"""

SEVERITY_HISTOGRAM_SQL = CITY_JOIN_CTE + f"""
SELECT city, type, CASE WHEN weather_type = 'No Weather Event' THEN 'dry' ELSE 'rain' END AS condition, severity,
       count(*) AS rows
FROM j WHERE type IN {_TYPES} AND weather_type IN ('No Weather Event', 'Rain') GROUP BY ALL
"""

MONTHLY_SQL = CITY_JOIN_CTE + f"""
SELECT city, type, CAST(date_trunc('month', start_time_utc) AS DATE) AS month,
       count(CASE WHEN weather_type = 'No Weather Event' THEN 1 END) AS dry_count,
       count(CASE WHEN weather_type = 'Rain' THEN 1 END) AS rain_count,
       avg(CASE WHEN weather_type = 'No Weather Event' THEN severity END) AS dry_avg,
       avg(CASE WHEN weather_type = 'Rain' THEN severity END) AS rain_avg
FROM j WHERE type IN {_TYPES} AND start_time_utc IS NOT NULL GROUP BY ALL
"""

DRY_VS_RAIN_DISTINCT_SQL = "WITH " + RAIN_CTE + f""",
e AS (SELECT DISTINCT ON (event_id) * FROM traffic_events WHERE city IN {_CITIES} AND type IN {_TYPES}),
m AS (
  SELECT e.event_id, any_value(e.city) AS city, any_value(e.type) AS type, any_value(e.severity) AS severity,
         count(r.rain_event_id) > 0 AS is_rain, max(r.rain_level) AS level
  FROM e LEFT JOIN rain r ON e.city = r.r_city AND r.rs <= e.start_time_utc AND e.start_time_utc <= r.re
  GROUP BY e.event_id),
g AS (SELECT DISTINCT city FROM m),
s AS (
  SELECT city, type,
         count(CASE WHEN NOT is_rain THEN 1 END) AS dry_events,
         count(CASE WHEN is_rain THEN 1 END) AS rain_events,
         count(CASE WHEN is_rain AND level = 3 THEN 1 END) AS heavy_events,
         avg(CASE WHEN NOT is_rain THEN severity END) AS dry_avg,
         avg(CASE WHEN is_rain THEN severity END) AS rain_avg
  FROM m GROUP BY ALL)
SELECT g.city, ty.type, coalesce(dry_events, 0) AS dry_events, coalesce(rain_events, 0) AS rain_events,
       coalesce(heavy_events, 0) AS heavy_events, dry_avg, rain_avg, rain_avg - dry_avg AS severity_difference
FROM g CROSS JOIN {_TYPE_LIST} LEFT JOIN s ON s.city = g.city AND s.type = ty.type
"""
