"""Upsert laws, de-duplication, spells, approximate sketches and exposure rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from downpour.operators.dedupe import dedupe_by_key, upsert
from downpour.operators.spells import merge_intervals
from downpour.plans import profiles
from downpour.sources import delimited
from downpour.sources.tables import read_table

COLS = ["type", "severity", "start_time_utc", "end_time_utc", "city", "state"]


def test_upsert_laws(spark, sf001):
    base = dedupe_by_key(read_table(spark, sf001, "traffic_events")).select("event_id", *COLS)
    delivered = delimited.scan(read_table(spark, sf001, "traffic_deliveries"))
    merged = upsert(base, delivered, key="event_id", columns=COLS, order=["file_name", "line_no"]).cache()
    ids = base.select("event_id").union(delivered.select("event_id")).distinct().count()
    assert merged.count() == ids == merged.select("event_id").distinct().count()
    again = upsert(merged.drop("source"), delivered, key="event_id", columns=COLS, order=["file_name", "line_no"])
    assert sorted(map(tuple, again.drop("source").collect()), key=str) == sorted(map(tuple, merged.drop("source").collect()), key=str)
    winners = {r.event_id: r for r in delivered.collect()}
    latest = {}
    for r in delivered.collect():
        if r.event_id not in latest or (r.file_name, r.line_no) > (latest[r.event_id].file_name, latest[r.event_id].line_no):
            latest[r.event_id] = r
    for r in merged.where(F.col("source") == "delivery").collect():
        w = latest[r.event_id]
        assert (r.type, r.severity, r.city) == (w.type, w.severity, w.city)
    assert winners


def test_merge_intervals_laws(spark):
    base = dt.datetime(2020, 1, 1)

    def h(x):
        return base + dt.timedelta(hours=x)

    rows = [("a", h(0), h(2)), ("a", h(2), h(3)), ("a", h(1), h(1)), ("a", h(5), h(6)), ("a", h(5), h(6)), ("b", h(0), h(9))]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    spells = sorted(tuple(r) for r in merge_intervals(df, ["k"], "s", "e", {"n": F.count(F.lit(1))}).collect())
    assert spells == [("a", h(0), h(3), 3), ("a", h(5), h(6), 2), ("b", h(0), h(9), 1)]


def test_approximate_sketches_within_their_bounds(spark, sf001):
    traffic = read_table(spark, sf001, "traffic_events")
    exact = {r.city: r.n for r in traffic.where("city is not null").groupBy("city").agg(F.countDistinct("event_id").alias("n")).collect()}
    approx = {r.city: r.distinct_events_estimate for r in profiles.approx_distinct_events(traffic).collect()}
    assert set(approx) == set(exact)
    for city, n in exact.items():
        assert abs(approx[city] - n) <= 0.05 * n
    q = profiles.approx_duration_quantiles(traffic).collect()
    durations = {}
    for r in profiles.approx_duration_quantiles(traffic).select("city", "type").collect():
        durations[(r.city, r.type)] = []
    t = traffic.where("end_time_utc >= start_time_utc").select(
        "city", "type", ((F.unix_micros(F.col("end_time_utc").cast("timestamp")) - F.unix_micros(F.col("start_time_utc").cast("timestamp"))) / 6e7).alias("d"))
    for r in t.collect():
        if (r.city, r.type) in durations:
            durations[(r.city, r.type)].append(r.d)
    for r in q:
        values = sorted(durations[(r.city, r.type)])
        assert r.n == len(values)
        for qq, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = -(-qq * len(values) // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got)]
            assert any(abs(rank - target) <= 0.01 * len(values) + 1 for rank in ranks)


def test_rain_event_rate_against_spells(spark, sf001):
    traffic, weather = read_table(spark, sf001, "traffic_events"), read_table(spark, sf001, "weather_events")
    rates = {r.city: r for r in profiles.rain_event_rate(traffic, weather).collect()}
    assert len(rates) == 10
    spells = profiles.rain_spells(weather).where("city = 'Houston'").collect()
    p0, p1 = dt.datetime(2016, 8, 1), dt.datetime(2021, 1, 1)
    hours = sum(max(0.0, (min(s.spell_end, p1) - max(s.spell_start, p0)).total_seconds() / 3600) for s in spells)
    events = {}
    for r in traffic.where("city = 'Houston'").select("event_id", "start_time_utc").collect():
        if r.start_time_utc is not None and p0 <= r.start_time_utc < p1:
            events[r.event_id] = any(s.spell_start <= r.start_time_utc <= s.spell_end for s in spells)
    h = rates["Houston"]
    assert h.rain_hours == pytest.approx(hours)
    assert h.rain_events == sum(events.values()) and h.dry_events == len(events) - sum(events.values())
    assert h.rain_rate == pytest.approx(h.rain_events / hours)


def test_station_rain_exposure_against_spells(spark, sf001):
    traffic, weather = read_table(spark, sf001, "traffic_events"), read_table(spark, sf001, "weather_events")
    stations = read_table(spark, sf001, "weather_stations")
    rows = {r.airport_code: r for r in profiles.station_rain_exposure(traffic, weather, stations).collect()}
    assert set(rows) == {r.airport_code for r in stations.collect()}
    code = "KXUC"
    intervals = sorted(
        (r.start_time_utc, r.end_time_utc) for r in weather.where(f"type = 'Rain' AND airport_code = '{code}'").collect()
        if r.start_time_utc is not None and r.end_time_utc is not None and r.end_time_utc >= r.start_time_utc
    )
    spells = []
    for s, e in intervals:
        if spells and s <= spells[-1][1]:
            spells[-1][1] = max(spells[-1][1], e)
        else:
            spells.append([s, e])
    p0, p1 = dt.datetime(2016, 8, 1), dt.datetime(2021, 1, 1)
    hours = sum(max(0.0, (min(e, p1) - max(s, p0)).total_seconds() / 3600) for s, e in spells)
    events = {}
    for r in traffic.where(f"airport_code = '{code}'").select("event_id", "start_time_utc").collect():
        if r.start_time_utc is not None and p0 <= r.start_time_utc < p1:
            events[r.event_id] = any(s <= r.start_time_utc <= e for s, e in spells)
    got = rows[code]
    assert got.rain_hours == pytest.approx(hours)
    assert (got.rain_events, got.dry_events) == (sum(events.values()), len(events) - sum(events.values()))


def test_rain_after_effect_against_spells(spark, sf001):
    traffic, weather = read_table(spark, sf001, "traffic_events"), read_table(spark, sf001, "weather_events")
    got = {(r.city, r.type, r.condition): (r.events, r.avg_severity) for r in profiles.rain_after_effect(traffic, weather).collect()}
    city = "Chicago"
    spells = [(r.spell_start, r.spell_end) for r in profiles.rain_spells(weather).where(f"city = '{city}'").collect()]
    after = dt.timedelta(hours=3)
    seen, want = set(), {}
    types = ("Accident", "Broken-Vehicle", "Congestion", "Construction", "Event", "Lane-Blocked", "Flow-Incident")
    for r in traffic.where(f"city = '{city}'").collect():
        if r.type not in types or r.event_id in seen:
            continue
        seen.add(r.event_id)
        t = r.start_time_utc
        if t is not None and any(s <= t <= e for s, e in spells):
            cond = "rain"
        elif t is not None and any(e < t <= e + after for s, e in spells):
            cond = "after_rain"
        else:
            cond = "dry"
        want.setdefault((city, r.type, cond), []).append(r.severity)
    for key, sevs in want.items():
        n, avg = got[key]
        known = [s for s in sevs if s is not None]
        assert n == len(sevs)
        assert (avg is None and not known) or avg == pytest.approx(sum(known) / len(known))
    assert {k for k in got if k[0] == city} == set(want)


def _merge_by_hand(rows):
    out, by = [], {}
    for k, s, e in rows:
        by.setdefault(k, []).append((s, e))
    for k, intervals in by.items():
        intervals.sort()
        cur = None
        for s, e in intervals:
            if cur and s <= cur[1]:
                cur[1], cur[2] = max(cur[1], e), cur[2] + 1
            else:
                if cur:
                    out.append((k, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        out.append((k, cur[0], cur[1], cur[2]))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_merge_intervals_splits_a_hot_key_across_buckets(spark, seed):
    import random

    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for _ in range(400):
        k = "hot" if rng.random() < 0.6 else rng.choice(["a", None])
        s = base + dt.timedelta(minutes=rng.randint(0, 20000))
        rows.append((k, s, s + dt.timedelta(minutes=rng.choice([0, 1, 3, 10, 40, 3000]))))
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    merged = merge_intervals(df, ["k"], "s", "e", {"n": F.count(F.lit(1))}, bucket_seconds=3600)
    assert sorted((tuple(r) for r in merged.collect()), key=str) == _merge_by_hand(rows)
