"""Result documents: nested rows (maps and structs) built from the analysis tables.

Flat tables are the main API; a document is a view of them in the shape the result store
keeps: one row per document with an ``analysis_type`` and the run's ``analysis_timestamp``.
Map keys are text; a null type or severity is keyed 'None'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downpour.defaults import RAIN_LEVELS, TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.rounding import add_round_exact, percent
from downpour.functions.text import level_key, map_key
from downpour.plans import rain_impact as ri

DISTRIBUTION = "traffic_types_distribution"
PROPORTION = "rain_severity_proportion"
CITY = "analyze_city"
BY_WEATHER = "traffic_types_by_weather"

SHARES = T.StructType([T.StructField(level_key(n), T.DoubleType()) for n, _ in RAIN_LEVELS])
STATS = T.StructType([T.StructField("avg_severity", T.DoubleType()), T.StructField("count", T.LongType())])
TYPE_ANALYSIS = T.StructType([
    T.StructField("no_weather", STATS), T.StructField("rain", STATS),
    T.StructField("severity_difference", T.DoubleType()),
])

# One schema for every stored document; a field a document lacks is null.
UNION_SCHEMA = T.StructType([
    T.StructField("analysis_type", T.StringType()),
    T.StructField("analysis_timestamp", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("type_distribution", T.MapType(T.StringType(), T.LongType())),
    T.StructField("severity_distribution", T.MapType(T.StringType(), T.LongType())),
    T.StructField("total_events", T.LongType()),
    T.StructField("including_no_weather", T.MapType(T.StringType(), SHARES)),
    T.StructField("excluding_no_weather", T.MapType(T.StringType(), SHARES)),
    T.StructField("traffic_events", T.LongType()),
    T.StructField("weather_events", T.LongType()),
    T.StructField("traffic_type_analysis", T.MapType(T.StringType(), TYPE_ANALYSIS)),
])

# What the store keeps: also the content of the documents by weather condition.
STORED_FIELDS = T.StructType([
    *UNION_SCHEMA.fields,
    T.StructField("weather_conditions", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StructType([
        T.StructField("events", T.LongType()), T.StructField("avg_severity", T.DoubleType()),
    ])))),
])

# The fields of each stored document type (the union schema has the fields of all types).
DOCUMENT_FIELDS = {
    DISTRIBUTION: ("analysis_type", "analysis_timestamp", "type_distribution", "severity_distribution", "total_events"),
    PROPORTION: ("city", "analysis_type", "analysis_timestamp", "including_no_weather", "excluding_no_weather"),
    CITY: ("city", "analysis_type", "analysis_timestamp", "traffic_events", "weather_events", "traffic_type_analysis"),
}


def distribution_document(traffic: DataFrame, stamp: str) -> DataFrame:
    """Traffic rows per type and per severity as two maps, and the total, in one document.

    A grouping-sets aggregation counts both in one scan; every row counts.
    """
    g = traffic.groupingSets([["type"], ["severity"]], "type", "severity").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    keyed = g.select(
        F.col("_gid"),
        F.when(F.col("_gid") == 1, map_key(F.col("type"))).otherwise(map_key(F.col("severity"))).alias("key"),
        "n",
    )
    # Merge keys that collide (a type literally named 'None' and a null type) instead of failing.
    keyed = keyed.groupBy("_gid", "key").agg(F.sum("n").alias("n"))
    entry = F.struct("key", "n")
    doc = keyed.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_gid") == 1, entry))).alias("type_distribution"),
        F.map_from_entries(F.collect_list(F.when(F.col("_gid") == 2, entry))).alias("severity_distribution"),
        F.coalesce(F.sum(F.when(F.col("_gid") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("total_events"),
    )
    return doc.select(
        F.lit(DISTRIBUTION).alias("analysis_type"), F.lit(stamp).alias("analysis_timestamp"),
        "type_distribution", "severity_distribution", "total_events",
    )


def proportion_document(
    summary: DataFrame,
    stamp: str,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    levels=RAIN_LEVELS,
) -> DataFrame:
    """One document per listed city (also without traffic): the rain-level shares of each
    type over all joined rows and over rain rows. Types without rows are left out.

    Both share sets come from one aggregation of the summary and one rounding pass.
    """
    counts = ri.level_counts(summary, cities, types, levels)
    names = [level_key(n) for n, _ in levels]
    raw = counts.select(
        "city", "type", "all_rows", "rain_rows",
        *[percent(F.col(f"l{lvl}"), F.col("all_rows")).alias(f"_all_{lvl}") for _, lvl in levels],
        *[percent(F.col(f"l{lvl}"), F.col("rain_rows")).alias(f"_rain_{lvl}") for _, lvl in levels],
    )
    targets = {}
    for name, lvl in levels:
        targets[f"all_{name}"] = f"_all_{lvl}"
        targets[f"rain_{name}"] = f"_rain_{lvl}"
    rounded = add_round_exact(raw, targets, 2)

    def entry(prefix: str, denominator: str):
        shares = F.struct(*[F.col(f"{prefix}_{n}").alias(k) for (n, _), k in zip(levels, names)])
        return F.when(F.col(denominator) > 0, F.struct(F.col("type"), shares.alias("v")))

    maps = rounded.groupBy("city").agg(
        F.map_from_entries(F.collect_list(entry("all", "all_rows"))).alias("inc"),
        F.map_from_entries(F.collect_list(entry("rain", "rain_rows"))).alias("exc"),
    )
    # Read every listed city out of one map (at most one entry per listed city), so cities
    # without rows still get a document, with two empty maps.
    by_city = maps.agg(F.map_from_entries(F.collect_list(F.struct("city", F.struct("inc", "exc")))).alias("_m"))
    listed = by_city.select("_m", F.explode(F.array(*[F.lit(c) for c in cities])).alias("city"))
    found = F.element_at(F.col("_m"), F.col("city"))
    empty = F.map_from_entries(F.array().cast(T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("v", SHARES)]))))
    return listed.select(
        "city", F.lit(PROPORTION).alias("analysis_type"), F.lit(stamp).alias("analysis_timestamp"),
        F.coalesce(found["inc"], empty).alias("including_no_weather"),
        F.coalesce(found["exc"], empty).alias("excluding_no_weather"),
    )


def city_document(
    summary: DataFrame, volumes: DataFrame, stamp: str, types: Sequence[str] = TRAFFIC_TYPES
) -> DataFrame:
    """One document per city with traffic: its volumes and, per type, the dry and rain
    mean severity and count and their difference (a mean of exactly 0 is stored as null)."""
    table = ri.dry_vs_rain(summary, types, zero_as_null=True)
    entry = F.struct(
        F.col("type"),
        F.struct(
            F.struct(F.col("dry_avg").alias("avg_severity"), F.col("dry_count").alias("count")).alias("no_weather"),
            F.struct(F.col("rain_avg").alias("avg_severity"), F.col("rain_count").alias("count")).alias("rain"),
            F.col("severity_difference"),
        ),
    )
    per_city = table.groupBy("city").agg(F.map_from_entries(F.collect_list(entry)).alias("traffic_type_analysis"))
    # Both sides hold one row per city with traffic.
    docs = volumes.join(per_city, "city", "left")
    return docs.select(
        "city", F.lit(CITY).alias("analysis_type"), F.lit(stamp).alias("analysis_timestamp"),
        F.col("traffic_events").cast("bigint"), F.col("weather_events").cast("bigint"), "traffic_type_analysis",
    )


def weather_condition_document(table: DataFrame, stamp: str) -> DataFrame:
    """One document per city: for each weather condition, each type's rows and mean severity.

    ``table`` is a ``dry_vs_any_weather`` result (city, type, condition, events, avg_severity).
    """
    inner = table.groupBy("city", "condition").agg(
        F.map_from_entries(F.collect_list(F.struct("type", F.struct("events", "avg_severity")))).alias("types")
    )
    docs = inner.groupBy("city").agg(F.map_from_entries(F.collect_list(F.struct("condition", "types"))).alias("weather_conditions"))
    return docs.select(
        "city", F.lit(BY_WEATHER).alias("analysis_type"), F.lit(stamp).alias("analysis_timestamp"), "weather_conditions"
    )


def union_documents(*docs: DataFrame, schema: T.StructType = UNION_SCHEMA) -> DataFrame:
    """Documents of different shapes under one schema; nothing is merged or dropped."""
    out = None
    for d in docs:
        shaped = d.select(*[
            (F.col(f.name) if f.name in d.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
        out = shaped if out is None else out.unionByName(shaped)
    return out


def stamps(*docs: DataFrame) -> DataFrame:
    """analysis_type, city and analysis_timestamp of each document."""
    return union_documents(*docs).select("analysis_type", "city", "analysis_timestamp")


def documents_json(*docs: DataFrame) -> DataFrame:
    """Each document as JSON text with its own fields, nulls written as null."""
    out = None
    for d in docs:
        fields = [c for c in d.columns]
        js = d.select(
            "analysis_type",
            (F.col("city") if "city" in d.columns else F.lit(None).cast("string")).alias("city"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"),
        )
        out = js if out is None else out.unionByName(js)
    return out
