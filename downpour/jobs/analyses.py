"""Entry points ``job(spark, data_dir)`` for the event-table analyses.

Each reads the tables it needs from ``data_dir`` (a folder of ``<table>.parquet``) and
returns one lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downpour.defaults import IMPACT_CITIES, TARGET_CITIES
from downpour.operators import events as ev
from downpour.plans import distributions as dist
from downpour.plans import rain_impact as ri
from downpour.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.traffic_events(spark, data_dir), tables.weather_events(spark, data_dir)


def _city_summary(spark: SparkSession, data_dir: str, cities: Sequence[str] = TARGET_CITIES) -> DataFrame:
    traffic, weather = _inputs(spark, data_dir)
    return ri.join_summary(ri.city_interval_join(traffic, weather, cities))


# -- distributions -----------------------------------------------------------------------

def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.type_distribution(tables.traffic_events(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.severity_distribution(tables.traffic_events(spark, data_dir))


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.total_events(dist.type_distribution(tables.traffic_events(spark, data_dir)))


def types_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.types_by_count(dist.type_distribution(tables.traffic_events(spark, data_dir)))


def severities_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.severities_ascending(dist.severity_distribution(tables.traffic_events(spark, data_dir)))


def metric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.metric_keys(tables.traffic_events(spark, data_dir))


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.input_counts(*_inputs(spark, data_dir))


def city_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.city_volumes(*_inputs(spark, data_dir))


def cities_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.cities_by_volume(dist.city_volumes(*_inputs(spark, data_dir)))


# -- projections and filters -------------------------------------------------------------

def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.project_events(tables.traffic_events(spark, data_dir))


def filter_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.filter_rain(tables.weather_events(spark, data_dir)).select(
        "event_id", "severity", "start_time_utc", "end_time_utc", "city", "state"
    )


def encode_rain_level(spark: SparkSession, data_dir: str) -> DataFrame:
    rain = ev.encode_rain_level(ev.filter_rain(tables.weather_events(spark, data_dir)))
    return rain.select("event_id", "severity", "rain_level")


def filter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic, weather = _inputs(spark, data_dir)
    cols = ["event_id", "city", "state"]
    t = ev.filter_cities(traffic).select(F.lit("traffic").alias("input"), *cols)
    w = ev.filter_cities(weather).select(F.lit("weather").alias("input"), *cols)
    return t.unionByName(w)


def filter_traffic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.filter_traffic_types(tables.traffic_events(spark, data_dir)).select("event_id", "type", "severity")


# -- joins -------------------------------------------------------------------------------

def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.interval_join(*_inputs(spark, data_dir))


def city_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.city_interval_join(*_inputs(spark, data_dir))


def city_state_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.city_state_interval_join(*_inputs(spark, data_dir))


def label_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.city_interval_join(*_inputs(spark, data_dir)).select("event_id", "weather_type", "rain_level")


def filter_dry_or_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.functions.conditions import is_dry_or_rain

    joined = ri.city_interval_join(*_inputs(spark, data_dir))
    return joined.where(is_dry_or_rain()).select("event_id", "weather_type", "rain_level")


def join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _city_summary(spark, data_dir)


def filter_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.condition_counts(_city_summary(spark, data_dir))


# -- dry against rain --------------------------------------------------------------------

def dry_vs_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.dry_vs_rain(_city_summary(spark, data_dir))


def severity_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.severity_difference(_city_summary(spark, data_dir))


def rain_severity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.rain_severity_impact(_city_summary(spark, data_dir, IMPACT_CITIES))


def rain_share_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.rain_share_all(_city_summary(spark, data_dir))


def rain_share_rain_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.rain_share_rain_only(_city_summary(spark, data_dir))


def percent_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.rain_percent(_city_summary(spark, data_dir))


def trend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.trend_flags(ri.dry_vs_rain(_city_summary(spark, data_dir)))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.format_metrics(ri.dry_vs_rain(_city_summary(spark, data_dir)))


def severity_histogram_rain_vs_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.severity_histogram(ri.city_interval_join(*_inputs(spark, data_dir)))


def dry_vs_rain_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.monthly(ri.city_interval_join(*_inputs(spark, data_dir)))


def dry_vs_rain_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic, weather = _inputs(spark, data_dir)
    joined = ri.rain_join(ev.filter_cities(traffic), weather, keys=("city", "state"))
    summary = ri.join_summary(joined, ("city", "state", "type"))
    return ri.dry_rain_table(summary, ("city", "state"))


def dry_vs_rain_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic, weather = _inputs(spark, data_dir)
    joined = ri.rain_join(traffic.where(F.col("city").isNotNull()), weather, keys=("city",))
    return ri.dry_rain_table(ri.join_summary(joined))


def dry_vs_rain_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic, weather = _inputs(spark, data_dir)
    t = ev.filter_traffic_types(traffic.where(F.col("airport_code").isNotNull()))
    joined = ri.rain_join(t, weather, keys=("airport_code",))
    summary = ri.join_summary(joined, ("airport_code", "type"))
    return ri.dry_rain_table(summary, ("airport_code",))


def dry_vs_rain_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return ri.dry_vs_rain_distinct(*_inputs(spark, data_dir))


# -- profiles, spells and exposure -------------------------------------------------------

def weather_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.weather_type_profile(tables.weather_events(spark, data_dir))


def interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.interval_quality(*_inputs(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.approx_distinct_events(tables.traffic_events(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.approx_duration_quantiles(tables.traffic_events(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.rain_spells(tables.weather_events(spark, data_dir))


def rain_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.rain_event_rate(*_inputs(spark, data_dir))


def dry_vs_any_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.dry_vs_any_weather(*_inputs(spark, data_dir))


def traffic_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id; rows sharing an id are copies, so removing copies suffices."""
    from downpour.operators.dedupe import drop_copies

    return drop_copies(tables.traffic_events(spark, data_dir))


def station_rain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    traffic, weather = _inputs(spark, data_dir)
    return profiles.station_rain_exposure(traffic, weather, tables.weather_stations(spark, data_dir))


def rain_after_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    from downpour.plans import profiles

    return profiles.rain_after_effect(*_inputs(spark, data_dir))
