"""Hourly series and followers of accidents against SQL that compares everything with everything."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from downpour.operators.nearby import followers
from downpour.plans import history
from downpour.sources.tables import SCHEMAS

SETS = ("sf0.01", "odd")


def _miles(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in one] for one in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("busy", [3, 10_000])
def test_followers_equal_a_comparison_of_all_pairs(spark, busy):
    """Made-up events around five places, two of them at the date line and near a pole."""
    rng = random.Random(8)
    start = dt.datetime(2020, 3, 1, 12)
    rows = []
    for number in range(700):
        lat, lng = rng.choice([(34.05, -118.25), (0.0, 0.0), (61.2, 179.995), (89.99, 10.0), (-33.9, 151.2)])
        wide = 0.03 / max(math.cos(math.radians(lat)), 0.001)
        lng += rng.uniform(-wide, wide)
        rows.append((str(number), start + dt.timedelta(seconds=rng.choice([0, 3600, rng.randrange(14_400)])), lat + rng.uniform(-0.03, 0.03) if lat < 89 else lat, (lng + 180) % 360 - 180))
    events = spark.createDataFrame(rows, "event_id string, start_time_utc timestamp_ntz, location_lat double, location_lng double")
    found = [(row.event_id, row.follower_id) for row in followers(events, events, miles=2.0, seconds=3600, busy_cell=busy).collect()]
    expected = {
        (a[0], b[0]) for a in rows for b in rows
        if dt.timedelta(0) < b[1] - a[1] <= dt.timedelta(hours=1) and _miles(a[2:], b[2:]) <= 2
    }
    assert set(found) == expected and len(found) == len(expected) > 1000


def test_events_are_read_as_they_were_known_then(spark):
    """Made-up messages: one overtaken, one sent again, one that changes nothing."""
    at = lambda hour: dt.datetime(2021, 1, 1, hour)
    messages = [(1, at(1), 1, 2), (2, at(2), 3, 4), (3, at(3), 2, 1), (4, at(4), 3, 4), (5, at(5), 4, 4), (6, at(6), 5, None)]
    feed = spark.createDataFrame(
        [(number, time, "T-1", revision, "Accident", severity) + (None,) * 7 for number, time, revision, severity in messages], SCHEMAS["traffic_feed"]
    )
    versions = history.event_versions(feed)
    found = sorted((row.revision, row.severity, row.valid_from, row.valid_to) for row in versions.collect())
    assert found == [(1, 2, at(1), at(2)), (3, 4, at(2), at(6)), (5, None, at(6), None)]
    known = {hour: [row.revision for row in history.known_at(versions, at(hour)).collect()] for hour in (0, 1, 2, 5, 6, 9)}
    assert known == {0: [], 1: [1], 2: [3], 5: [3], 6: [5], 9: [5]}
