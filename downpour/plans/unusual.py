"""Days with far more traffic events than the same weekday usually has."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downpour.defaults import TARGET_CITIES
from downpour.operators.events import filter_cities

FIRST_DAY, LAST_DAY = _dt.date(2016, 8, 1), _dt.date(2020, 12, 31)


def unusual_days(
    traffic: DataFrame, weather: DataFrame, cities: Sequence[str] = TARGET_CITIES,
    first: _dt.date = FIRST_DAY, last: _dt.date = LAST_DAY, weeks: int = 4, top: int = 10,
) -> DataFrame:
    """Each city's ``top`` days by surplus: events beyond the median of the same weekday in the
    ``weeks`` before and after. ``weather`` lists the types of weather the city had on the day.

    Each event counts once. Days without events count as 0; days without a surplus are left out.
    """
    day = F.col("start_time_utc").cast("date")
    counts = filter_cities(traffic, cities).groupBy("city", day.alias("day")).agg(F.count_distinct("event_id").alias("events"))
    days = traffic.sparkSession.range((last - first).days + 1).select(
        F.explode(F.array(*[F.lit(city) for city in cities])).alias("city"), F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    series = days.join(counts, ["city", "day"], "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    same_weekday = Window.partitionBy("city", F.weekday("day")).orderBy("day")
    around = F.array(*[F.lag("events", week).over(same_weekday) for week in range(-weeks, weeks + 1) if week])
    near = series.withColumn("around", F.sort_array(F.array_compact(around))).where(F.size("around") > 0)
    count = F.size("around")
    usual = (F.get("around", F.floor((count - 1) / 2).cast("int")) + F.get("around", F.floor(count / 2).cast("int"))) / 2
    ranked = near.withColumn("usual", usual).withColumn("surplus", F.col("events") - F.col("usual")).where("surplus > 0")
    best = Window.partitionBy("city").orderBy(F.desc("surplus"), "day")
    chosen = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).drop("around")
    spans = weather.where("start_time_utc <= end_time_utc").select(
        F.col("city").alias("place"), F.col("type"), F.col("start_time_utc").cast("date").alias("from"), F.col("end_time_utc").cast("date").alias("to")
    )
    return (
        chosen.join(spans, (F.col("city") == F.col("place")) & F.col("day").between(F.col("from"), F.col("to")), "left")
        .groupBy("city", "rank", "day", "events", "usual", "surplus")
        .agg(F.sort_array(F.collect_set("type")).alias("weather"))
    )


# SQL statement of what the query returns (DuckDB dialect, tables as views under their
# names); the tests compare the query with it.

UNUSUAL_DAYS_SQL = f"""
WITH d AS (SELECT city, CAST(day AS DATE) AS day FROM (SELECT unnest({list(TARGET_CITIES)}) AS city),
           range(DATE '2016-08-01', DATE '2021-01-01', INTERVAL 1 DAY) AS r(day)),
n AS (SELECT d.city, d.day, count(DISTINCT t.event_id) AS events FROM d
      LEFT JOIN traffic_events t ON t.city = d.city AND CAST(t.start_time_utc AS DATE) = d.day GROUP BY ALL),
u AS (SELECT a.city, a.day, a.events, median(b.events) AS usual FROM n a JOIN n b
      ON a.city = b.city AND abs(a.day - b.day) IN (7, 14, 21, 28) GROUP BY ALL),
r AS (SELECT *, events - usual AS surplus, row_number() OVER (PARTITION BY city ORDER BY events - usual DESC, day) AS rank
      FROM u WHERE events > usual)
SELECT city, rank, day, events, usual, surplus,
       (SELECT coalesce(list_sort(list(DISTINCT w.type) FILTER (w.type IS NOT NULL)), []) FROM weather_events w
        WHERE w.city = r.city AND w.start_time_utc <= w.end_time_utc
          AND w.start_time_utc < r.day + INTERVAL 1 DAY AND w.end_time_utc >= r.day) AS weather
FROM r WHERE rank <= 10
"""
