"""Rain analyses on the hand-made edge tables, against hand-computed values."""

from __future__ import annotations

import pytest

from downpour.plans import distributions as dist
from downpour.plans import documents as docs
from downpour.plans import rain_impact as ri
from tests.fixtures import traffic_df, weather_df


@pytest.fixture(scope="module")
def tables(spark):
    return traffic_df(spark), weather_df(spark)


@pytest.fixture(scope="module")
def summary(tables):
    return ri.join_summary(ri.city_interval_join(*tables)).cache()


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_join_matches_inclusive_bounds_and_fans_out(tables):
    rows = ri.city_interval_join(*tables).collect()
    pairs = sorted((r.event_id, r.rain_event_id) for r in rows)
    assert pairs == sorted([
        ("T1", None), ("T2", "W1"), ("T3", "W1"), ("T3", "W2"), ("T4", None), ("T5", "W4"),
        ("T6", None), ("T7", None), ("T8", "W1"), ("T9", "W7"), ("T10", None), ("T11", "W1"), ("T12", None),
    ])
    for r in rows:
        assert (r.weather_type == "No Weather Event") == (r.rain_level is None)


def test_every_traffic_row_survives_the_join(tables):
    joined = ri.city_state_interval_join(*tables)
    assert {r.event_id for r in joined.collect()} == {f"T{i}" for i in range(1, 14)}


def test_state_keys_keep_same_named_cities_apart(tables):
    rows = ri.city_state_interval_join(*tables).collect()
    t9 = [r for r in rows if r.event_id == "T9"]
    assert len(t9) == 1 and t9[0].weather_type == "No Weather Event"


def test_dry_vs_rain_keeps_empty_types_and_nulls_zero_means(summary):
    rows = _by(ri.dry_vs_rain(summary).collect(), "city", "type")
    assert len(rows) == 21  # Houston, Miami, Boston with seven types each
    acc = rows[("Houston", "Accident")]
    assert (acc.dry_avg, acc.dry_count, acc.rain_avg, acc.rain_count) == (1.5, 3, 3.25, 4)
    assert acc.severity_difference == pytest.approx(1.75)
    cong = rows[("Houston", "Congestion")]
    assert cong.dry_avg is None and cong.dry_count == 1 and cong.severity_difference is None
    miami = rows[("Miami", "Accident")]
    assert miami.dry_avg is None and miami.dry_count == 0 and miami.rain_avg == 3.0
    empty = rows[("Boston", "Lane-Blocked")]
    assert (empty.dry_count, empty.rain_count, empty.dry_avg) == (0, 0, None)


def test_severity_difference_keeps_true_zero(summary):
    rows = _by(ri.severity_difference(summary).collect(), "city", "type")
    assert rows[("Houston", "Congestion")].dry_avg == 0.0
    assert rows[("Houston", "Congestion")].severity_difference == 1.0


def test_impact_grid_and_levels(spark, summary):
    rows = _by(ri.rain_severity_impact(summary, cities=("Houston", "Miami", "Boston", "Seattle")).collect(), "city", "type")
    assert len(rows) == 28
    acc = rows[("Houston", "Accident")]
    assert (acc.dry_avg, acc.light_avg, acc.moderate_avg, acc.heavy_avg) == (1.5, 3.5, None, 4.0)
    assert rows[("Seattle", "Accident")].dry_avg is None


def test_shares_over_all_rows_and_rain_rows(summary):
    all_rows = _by(ri.rain_share_all(summary).collect(), "city", "type")
    rain_rows = _by(ri.rain_share_rain_only(summary).collect(), "city", "type")
    acc = all_rows[("Houston", "Accident")]
    assert (acc.light_rain_percent, acc.moderate_rain_percent, acc.heavy_rain_percent) == (28.57, 0.0, 14.29)
    acc = rain_rows[("Houston", "Accident")]
    assert (acc.light_rain_percent, acc.moderate_rain_percent, acc.heavy_rain_percent) == (50.0, 0.0, 25.0)
    assert ("Boston", "Accident") in all_rows and ("Boston", "Accident") not in rain_rows
    assert ("Houston", "Event") in all_rows and ("Houston", "Lane-Blocked") not in all_rows


def test_percent_grid_is_null_without_rows(summary):
    rows = _by(ri.rain_percent(summary).collect(), "city", "type")
    assert len(rows) == 70
    assert rows[("Seattle", "Accident")].rain_percent is None
    assert rows[("Houston", "Accident")].rain_percent == 57.14


def test_trend_flags_use_a_strict_threshold(summary):
    flags = _by(ri.trend_flags(ri.dry_vs_rain(summary), threshold=1.75).collect(), "city", "type")
    assert flags[("Houston", "Accident")].flag is None
    flags = _by(ri.trend_flags(ri.dry_vs_rain(summary), threshold=0.1).collect(), "city", "type")
    assert flags[("Houston", "Accident")].flag == "↑"


def test_format_metrics_text(summary):
    rows = _by(ri.format_metrics(ri.dry_vs_rain(summary)).collect(), "city", "type")
    acc = rows[("Houston", "Accident")]
    assert (acc.dry_text, acc.dry_count_text, acc.rain_text, acc.difference_text) == ("1.500", "3", "3.250", "+1.750")
    cong = rows[("Houston", "Congestion")]
    assert cong.dry_text == "No data" and cong.difference_text == "No data"


def test_condition_counts_laws(summary):
    rows = ri.condition_counts(summary).collect()
    by = {(r.city, r.type, r.condition): r.rows for r in rows}
    for (city, typ, cond), n in by.items():
        if cond == "dry_or_rain":
            assert n == by.get((city, typ, "dry"), 0) + by.get((city, typ, "rain"), 0)
        if cond == "rain":
            assert n == sum(by.get((city, typ, f"level_{k}"), 0) for k in range(4))


def test_distinct_counts_each_event_once(tables):
    rows = _by(ri.dry_vs_rain_distinct(*tables).collect(), "city", "type")
    acc = rows[("Houston", "Accident")]
    assert (acc.dry_events, acc.rain_events, acc.heavy_events) == (3, 3, 1)
    assert acc.rain_avg == pytest.approx(3.0)


def test_city_volumes_drop_cities_without_traffic(tables):
    rows = _by(dist.city_volumes(*tables).collect(), "city")
    assert {k[0]: (r.traffic_events, r.weather_events) for k, r in rows.items()} == {
        "Houston": (10, 5), "Miami": (1, 1), "Boston": (1, 0),
    }


def test_documents(spark, tables, summary):
    d1 = docs.distribution_document(tables[0], "2020-06-01T00:00:00").collect()[0]
    assert d1.total_events == 13
    assert d1.type_distribution == {"Accident": 8, "Congestion": 2, "Event": 1, "Other": 1, "None": 1}
    assert d1.severity_distribution == {"0": 1, "1": 4, "2": 4, "3": 2, "4": 1, "None": 1}
    d2 = _by(docs.proportion_document(summary, "s").collect(), "city")
    assert len(d2) == 10
    assert d2[("Seattle",)].including_no_weather == {} and d2[("Seattle",)].excluding_no_weather == {}
    volumes = dist.city_volumes(*tables)
    d3 = _by(docs.city_document(summary, volumes, "s").collect(), "city")
    assert set(d3) == {("Houston",), ("Miami",), ("Boston",)}
    acc = d3[("Houston",)].traffic_type_analysis["Accident"]
    assert acc.no_weather["count"] == 3 and acc.rain.avg_severity == 3.25
    assert len(d3[("Boston",)].traffic_type_analysis) == 7
