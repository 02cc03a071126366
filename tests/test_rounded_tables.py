"""Shares, percentages and display text against Python on the joined rows (from DuckDB).

These tables round like Python's ``round`` on the exact double, which SQL engines do not
offer, so they are checked against Python itself rather than against a SQL statement.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from downpour.defaults import TARGET_CITIES, TRAFFIC_TYPES
from downpour.jobs import analyses
from downpour.plans.rain_impact import CITY_JOIN_CTE
from tests.compare import duck


@pytest.fixture(scope="module")
def joined(sf001):
    rows = duck(sf001).execute(CITY_JOIN_CTE + " SELECT city, type, severity, weather_type, rain_level FROM j").fetchall()
    groups = defaultdict(list)
    for city, typ, sev, wt, lvl in rows:
        groups[(city, typ)].append((sev, wt, lvl))
    return groups


def _pct(k, n):
    return round((k / n) * 100, 2)


def test_rain_share_all(spark, sf001, joined):
    got = {(r.city, r.type): tuple(r)[2:] for r in analyses.rain_share_all(spark, sf001).collect()}
    want = {}
    for (city, typ), rows in joined.items():
        if city in TARGET_CITIES and typ in TRAFFIC_TYPES and rows:
            want[(city, typ)] = tuple(_pct(sum(1 for _, _, lvl in rows if lvl == k), len(rows)) for k in (1, 2, 3))
    assert got == want


def test_rain_share_rain_only(spark, sf001, joined):
    got = {(r.city, r.type): tuple(r)[2:] for r in analyses.rain_share_rain_only(spark, sf001).collect()}
    want = {}
    for (city, typ), rows in joined.items():
        rain = [lvl for _, wt, lvl in rows if wt == "Rain"]
        if typ in TRAFFIC_TYPES and rain:
            want[(city, typ)] = tuple(_pct(sum(1 for lvl in rain if lvl == k), len(rain)) for k in (1, 2, 3))
    assert got == want


def test_percent_rounded(spark, sf001, joined):
    got = {(r.city, r.type): (r.k, r.n, r.rain_percent) for r in analyses.percent_rounded(spark, sf001).collect()}
    assert len(got) == 70
    for city in TARGET_CITIES:
        for typ in TRAFFIC_TYPES:
            rows = joined.get((city, typ), [])
            k = sum(1 for _, wt, _ in rows if wt == "Rain")
            assert got[(city, typ)] == (k, len(rows), _pct(k, len(rows)) if rows else None)


def test_format_metrics(spark, sf001):
    table = {(r.city, r.type): r for r in analyses.dry_vs_rain(spark, sf001).collect()}
    text = {(r.city, r.type): r for r in analyses.format_metrics(spark, sf001).collect()}
    assert table.keys() == text.keys()

    def fixed(v):
        return "No data" if v is None else f"{round(v, 3):.3f}"

    def signed(v):
        return "No data" if v is None else f"{round(v, 3):+.3f}"

    for key, r in table.items():
        t = text[key]
        assert (t.dry_text, t.rain_text, t.difference_text) == (fixed(r.dry_avg), fixed(r.rain_avg), signed(r.severity_difference))
        assert (t.dry_count_text, t.rain_count_text) == (f"{r.dry_count:,}", f"{r.rain_count:,}")


def test_proportion_documents_hold_the_share_tables(spark, sf001):
    from downpour.jobs import documents

    docs = {r.city: r for r in documents.proportion_document(spark, sf001).collect()}
    assert sorted(docs) == sorted(TARGET_CITIES)
    for table, field in ((analyses.rain_share_all, "including_no_weather"), (analyses.rain_share_rain_only, "excluding_no_weather")):
        want = defaultdict(dict)
        for r in table(spark, sf001).collect():
            want[r.city][r.type] = (r.light_rain_percent, r.moderate_rain_percent, r.heavy_rain_percent)
        for city, doc in docs.items():
            got = {t: tuple(v) for t, v in doc[field].items()}
            assert got == want.get(city, {})
