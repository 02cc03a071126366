"""The binned interval join against a plain nested-loop check, and its physical plan."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from downpour.defaults import BIN_CYCLE
from downpour.operators.interval_join import bin_intervals, point_in_interval_join
from downpour.plans import rain_impact as ri
from tests.fixtures import traffic_df, weather_df


def _plain(points, intervals):
    out = []
    for pid, key, t in points:
        hits = [iid for iid, ikey, s, e in intervals
                if key is not None and ikey == key and t is not None and s is not None and e is not None and s <= t <= e]
        out += [(pid, h) for h in hits] or [(pid, None)]
    return sorted(out, key=str)


def _random_case(seed):
    rng = random.Random(seed)
    base = dt.datetime(2020, 3, 8)

    def ts():
        return None if rng.random() < 0.05 else base + dt.timedelta(seconds=rng.randint(0, 5 * 86400))

    keys = ["a", "b", None]
    points = [(f"p{i}", rng.choice(keys), ts()) for i in range(300)]
    points += points[:20]  # repeated rows count separately
    intervals = []
    for i in range(60):
        s = ts()
        length = rng.choice([0, 60, 3600, 86400, 3 * 86400, -600])
        e = None if s is None or rng.random() < 0.05 else s + dt.timedelta(seconds=length)
        intervals.append((f"i{i}", rng.choice(keys), s, e))
    return points, intervals


@pytest.mark.parametrize("seed,bin_seconds", [(1, 86_400), (2, 3_600), (3, 600), (4, 7 * 86_400)])
def test_binned_join_equals_nested_loop(spark, seed, bin_seconds):
    points, intervals = _random_case(seed)
    p = spark.createDataFrame(points, "pid string, key string, t timestamp_ntz")
    i = spark.createDataFrame(intervals, "iid string, ikey string, s timestamp_ntz, e timestamp_ntz")
    joined = point_in_interval_join(p, i, point_time="t", start="s", end="e", keys=[("key", "ikey")], bin_seconds=bin_seconds)
    got = sorted(((r.pid, r.iid) for r in joined.collect()), key=str)
    assert got == _plain(points, intervals)


def test_join_without_place_keys(spark):
    points, intervals = _random_case(6)
    p = spark.createDataFrame(points, "pid string, key string, t timestamp_ntz")
    i = spark.createDataFrame(intervals, "iid string, ikey string, s timestamp_ntz, e timestamp_ntz")
    joined = point_in_interval_join(p, i, point_time="t", start="s", end="e", bin_seconds=3_600)
    got = sorted(((r.pid, r.iid) for r in joined.collect()), key=str)
    anywhere = [(pid, "k", t) for pid, _, t in points]
    assert got == _plain(anywhere, [(iid, "k", s, e) for iid, _, s, e in intervals])


def test_shuffled_fallback_gives_the_same_rows(spark):
    points, intervals = _random_case(5)
    p = spark.createDataFrame(points, "pid string, key string, t timestamp_ntz")
    i = spark.createDataFrame(intervals, "iid string, ikey string, s timestamp_ntz, e timestamp_ntz")
    joined = point_in_interval_join(p, i, point_time="t", start="s", end="e", keys=[("key", "ikey")])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    got = sorted(((r.pid, r.iid) for r in joined.collect()), key=str)
    assert got == _plain(points, intervals)


def test_city_join_plans_as_hash_join_without_nested_loop(spark):
    joined = ri.city_interval_join(traffic_df(spark), weather_df(spark))
    joined.collect()  # the strategy is chosen from the sizes found while running
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_pushes_city_filter_and_prunes_columns(spark, sf001):
    from downpour.jobs import analyses

    plan = analyses.dry_vs_rain(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(city" in plan
    assert "description" not in plan  # unused wide text column never read


def test_shared_key_names_appear_once(spark):
    points, intervals = _random_case(7)
    p = spark.createDataFrame(points, "pid string, key string, t timestamp_ntz")
    i = spark.createDataFrame(intervals, "iid string, key string, s timestamp_ntz, e timestamp_ntz")
    joined = point_in_interval_join(p, i, point_time="t", start="s", end="e", keys=["key"])
    assert joined.columns.count("key") == 1
    got = sorted(((r.pid, r.iid) for r in joined.collect()), key=str)
    assert got == _plain(points, intervals)


def test_job_count_does_not_grow_with_cities(spark, sf001):
    from downpour.defaults import TARGET_CITIES
    from downpour.plans import rain_impact as ri
    from downpour.sources import tables

    traffic, weather = tables.traffic_events(spark, sf001), tables.weather_events(spark, sf001)
    tracker = spark.sparkContext.statusTracker()

    def jobs_for(cities, group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            summary = ri.join_summary(ri.city_interval_join(traffic, weather, cities))
            ri.dry_vs_rain(summary).collect()
        finally:
            spark.sparkContext.setJobGroup("", "")
        return len(tracker.getJobIdsForGroup(group))

    one = jobs_for(TARGET_CITIES[:1], "one-city")
    ten = jobs_for(TARGET_CITIES, "ten-cities")
    assert ten <= one


def test_an_interval_of_many_centuries_takes_a_bounded_number_of_rows(spark):
    far = spark.sql("select timestamp_ntz'2020-01-01 00:00:00' s, timestamp_ntz'9999-12-31 00:00:00' e, 1 number")
    assert bin_intervals(far, "s", "e", 3600).count() == BIN_CYCLE
    points = spark.sql("select explode(array(timestamp_ntz'2019-12-31 23:59:59', timestamp_ntz'2020-01-01 00:00:00', timestamp_ntz'8000-05-05 05:00:00')) t")
    joined = point_in_interval_join(points, far, point_time="t", start="s", end="e", bin_seconds=3600)
    assert sorted((row.t.year, row.number) for row in joined.collect()) == [(2019, None), (2020, 1), (8000, 1)]
