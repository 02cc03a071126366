"""Small hand-made event tables with the edge cases the analyses must get right.

All rows are made up for the tests. Times are on 2020-06-01; None is a null.
"""

from __future__ import annotations

import datetime as dt

from downpour.sources.tables import SCHEMAS


def _t(hms):
    if hms is None:
        return None
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2020, 6, 1, h, m, s)


# event_id, type, severity, start, end, city, state
WEATHER = [
    ("W1", "Rain", "Light", "10:00:00", "11:00:00", "Houston", "TX"),
    ("W2", "Rain", "Heavy", "10:30:00", "12:00:00", "Houston", "TX"),     # overlaps W1
    ("W3", "Snow", "Heavy", "13:00:00", "14:00:00", "Houston", "TX"),     # not rain
    ("W4", "Rain", "UNK", "15:00:00", "16:00:00", "Houston", "TX"),       # level 0
    ("W5", "Rain", "Moderate", "17:00:00", None, "Houston", "TX"),        # no end
    ("W6", "Rain", "Moderate", "19:00:00", "18:00:00", "Houston", "TX"),  # inverted
    ("W7", "Rain", "Light", "10:00:00", "11:00:00", "Miami", "FL"),
    ("W8", "Rain", "Light", "10:00:00", "11:00:00", "Seattle", "WA"),     # city without traffic
    ("W9", "Rain", "Light", "10:00:00", "11:00:00", None, "TX"),          # null city
]

TRAFFIC = [
    ("T1", "Accident", 2, "09:59:59", "10:30:00", "Houston", "TX"),   # dry: starts before rain
    ("T2", "Accident", 3, "10:00:00", "10:10:00", "Houston", "TX"),   # matches W1 at its start
    ("T3", "Accident", 4, "11:00:00", "11:10:00", "Houston", "TX"),   # matches W1 at its end, and W2
    ("T4", "Accident", 1, "13:30:00", "13:40:00", "Houston", "TX"),   # dry during snow
    ("T5", "Accident", 2, "15:30:00", "15:40:00", "Houston", "TX"),   # matches W4 (level 0)
    ("T6", "Accident", None, "17:30:00", "17:40:00", "Houston", "TX"),  # dry, null severity
    ("T7", "Congestion", 0, "18:30:00", "18:40:00", "Houston", "TX"),   # dry, mean of zero
    ("T8", "Congestion", 1, "10:15:00", "10:20:00", "Houston", "TX"),   # matches W1
    ("T9", "Accident", 3, "10:15:00", "10:20:00", "Miami", "OK"),       # matches W7 across states
    ("T10", "Event", 1, None, None, "Houston", "TX"),                   # dry, null start
    ("T11", "Other", 2, "10:15:00", "10:20:00", "Houston", "TX"),       # unlisted type, matches W1
    ("T12", "Accident", 2, "10:15:00", "10:20:00", "Boston", "MA"),     # city without weather
    ("T13", None, 1, "10:15:00", "10:20:00", None, "TX"),               # null type and city
]


def traffic_df(spark, rows=TRAFFIC):
    full = [
        (e, t, s, None, None, _t(a), _t(b), None, None, None, None, None, None, None, None, c, None, st, None)
        for e, t, s, a, b, c, st in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["traffic_events"])


def weather_df(spark, rows=WEATHER):
    full = [(e, t, s, _t(a), _t(b), None, None, None, None, c, None, st, None) for e, t, s, a, b, c, st in rows]
    return spark.createDataFrame(full, SCHEMAS["weather_events"])
