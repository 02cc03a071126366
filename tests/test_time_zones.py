"""Results must not depend on the session time zone: all times are zone-free (UTC) values."""

from __future__ import annotations

import pytest

from downpour.jobs import analyses
from downpour.functions.times import bin_start
from pyspark.sql import functions as F

TIME_SENSITIVE = [
    analyses.city_interval_join, analyses.dry_vs_rain_monthly, analyses.rain_spells,
    analyses.rain_event_rate, analyses.rain_after_effect, analyses.interval_quality,
    analyses.weather_type_profile, analyses.approx_duration_quantiles,
]


@pytest.mark.parametrize("job", TIME_SENSITIVE, ids=[j.__name__ for j in TIME_SENSITIVE])
def test_same_result_in_any_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, job(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_hour_start_across_daylight_saving_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2020-03-08 02:30:00' AS t")
        got = df.select(bin_start(F.col("t"), 3600).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(got) == "2020-03-08 02:00:00"
