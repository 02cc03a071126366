"""Each query against the SQL statement of what it returns, run in DuckDB on the sf0.01 tables.

The statements use the plain range join, so they also check the binned join plan.
"""

from __future__ import annotations

import os

import pytest

from downpour.jobs import analyses, sources
from downpour.operators import dedupe, events
from downpour.plans import distributions, profiles, rain_impact
from downpour.sources import delimited
from tests.compare import assert_same, duck

CASES = [
    (analyses.type_distribution, distributions.TYPE_DISTRIBUTION_SQL),
    (analyses.severity_distribution, distributions.SEVERITY_DISTRIBUTION_SQL),
    (analyses.total_events, distributions.TOTAL_EVENTS_SQL),
    (analyses.types_by_count, distributions.TYPES_BY_COUNT_SQL),
    (analyses.severities_ascending, distributions.SEVERITIES_ASCENDING_SQL),
    (analyses.metric_keys, distributions.METRIC_KEYS_SQL),
    (analyses.input_counts, distributions.INPUT_COUNTS_SQL),
    (analyses.city_volumes, distributions.CITY_VOLUMES_SQL),
    (analyses.cities_by_volume, distributions.CITIES_BY_VOLUME_SQL),
    (analyses.project_events, events.PROJECT_EVENTS_SQL),
    (analyses.filter_rain, events.FILTER_RAIN_SQL),
    (analyses.encode_rain_level, events.ENCODE_RAIN_LEVEL_SQL),
    (analyses.filter_cities, events.FILTER_CITIES_SQL),
    (analyses.filter_traffic_types, events.FILTER_TRAFFIC_TYPES_SQL),
    (analyses.interval_join, rain_impact.INTERVAL_JOIN_SQL),
    (analyses.city_interval_join, rain_impact.CITY_INTERVAL_JOIN_SQL),
    (analyses.city_state_interval_join, rain_impact.CITY_STATE_INTERVAL_JOIN_SQL),
    (analyses.label_weather, rain_impact.LABEL_WEATHER_SQL),
    (analyses.filter_dry_or_rain, rain_impact.FILTER_DRY_OR_RAIN_SQL),
    (analyses.join_summary, rain_impact.JOIN_SUMMARY_SQL),
    (analyses.filter_condition, rain_impact.FILTER_CONDITION_SQL),
    (analyses.dry_vs_rain, rain_impact.DRY_VS_RAIN_SQL),
    (analyses.severity_difference, rain_impact.SEVERITY_DIFFERENCE_SQL),
    (analyses.trend_flag, rain_impact.TREND_FLAG_SQL),
    (analyses.rain_severity_impact, rain_impact.RAIN_SEVERITY_IMPACT_SQL),
    (analyses.severity_histogram_rain_vs_dry, rain_impact.SEVERITY_HISTOGRAM_SQL),
    (analyses.dry_vs_rain_monthly, rain_impact.MONTHLY_SQL),
    (analyses.dry_vs_rain_by_state, rain_impact.DRY_VS_RAIN_BY_STATE_SQL),
    (analyses.dry_vs_rain_all_cities, rain_impact.DRY_VS_RAIN_ALL_CITIES_SQL),
    (analyses.dry_vs_rain_by_station, rain_impact.DRY_VS_RAIN_BY_STATION_SQL),
    (analyses.dry_vs_rain_distinct, rain_impact.DRY_VS_RAIN_DISTINCT_SQL),
    (analyses.dry_vs_any_weather, profiles.DRY_VS_ANY_WEATHER_SQL),
    (analyses.weather_type_profile, profiles.WEATHER_TYPE_PROFILE_SQL),
    (analyses.interval_quality, profiles.INTERVAL_QUALITY_SQL),
    (analyses.rain_spells, profiles.RAIN_SPELLS_SQL),
    (analyses.traffic_dedupe, dedupe.TRAFFIC_DEDUPE_SQL),
    (sources.csv_header_check, delimited.CSV_HEADER_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement_on_irregular_rows(spark, data_root, job, sql):
    """The same on the small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no irregular copy of the tables")
    assert_same(job(spark, odd), duck(odd), sql)
