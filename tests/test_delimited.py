"""Delivered CSV lines: parsing against Python's csv module, and hand-made bad lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

from downpour.defaults import TRAFFIC_FEED_COLUMNS
from downpour.sources import delimited
from downpour.sources.tables import read_table

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _time_ok(v):
    if v is None:
        return True
    if not TIME.match(v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _int_ok(v):
    return v is None or bool(re.fullmatch(r"[+-]?\d+", v)) and -2**31 <= int(v) < 2**31


def _well_formed(line):
    field = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
    return re.fullmatch(f"{field}(?:,{field})*", line) is not None


def _parse_time(v):
    return None if v is None else dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")


def _none_if_empty(v):
    return v if v != "" else None


def brute_force(lines):
    """Expected (typed rows, quarantined rows) computed line by line in Python."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    typed, bad = [], []
    for f, rows in by_file.items():
        header = rows[1].split(",") if 1 in rows else None
        for n, line in rows.items():
            if n == 1 or line.strip() == "":
                continue
            fields = next(csv.reader([line])) if _well_formed(line) else None
            if header is None or fields is None or len(fields) != len(header):
                bad.append((f, n, line, "field_count"))
                continue
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            if not (_time_ok(rec.get("StartTime(UTC)")) and _time_ok(rec.get("EndTime(UTC)"))):
                bad.append((f, n, line, "bad_time"))
                continue
            if not _int_ok(rec.get("Severity")):
                bad.append((f, n, line, "bad_severity"))
                continue
            ts = _parse_time
            sev = rec.get("Severity")
            typed.append((f, n, rec.get("EventId"), rec.get("Type"), None if sev is None else int(sev),
                          ts(rec.get("StartTime(UTC)")), ts(rec.get("EndTime(UTC)")), rec.get("City"), rec.get("State")))
    return sorted(typed, key=str), sorted(bad, key=str)


def test_scan_and_quarantine_match_line_by_line_parse(spark, sf001):
    lines_df = read_table(spark, sf001, "traffic_deliveries")
    lines = [tuple(r) for r in lines_df.collect()]
    typed, bad = brute_force(lines)
    assert sorted((tuple(r) for r in delimited.scan(lines_df).collect()), key=str) == typed
    assert sorted((tuple(r) for r in delimited.quarantine(lines_df).collect()), key=str) == bad
    non_blank_records = sum(1 for f, n, line in lines if n > 1 and line.strip())
    assert len(typed) + len(bad) == non_blank_records


def test_hand_made_lines(spark):
    # Made-up delivery lines: a reordered header, quoting, and several kinds of broken line.
    header = "Severity,City,EventId,StartTime(UTC),Type,Description,EndTime(UTC),State,Source"
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, '2,Houston,T-1,2020-01-01 10:00:00,Accident,"Crash, ""big"" one",,TX,feed'),
        ("f.csv", 3, ""),
        ("f.csv", 4, '1,Houston,T-2,2020-01-01 10:00:00,Accident,"unterminated,,TX,feed'),
        ("f.csv", 5, "1,Houston,T-3,2020-02-30 10:00:00,Accident,x,,TX,feed"),
        ("f.csv", 6, "2.5,Houston,T-4,2020-01-01 10:00:00,Accident,x,,TX,feed"),
        ("f.csv", 7, "high,Houston,T-5,bad,Accident,x,,TX,feed"),
        ("f.csv", 8, "1,Houston,T-6"),
        ("f.csv", 9, ",, T-7 ,,  congestion ,,,,"),
        ("f.csv", 10, "   "),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    typed = {r.line_no: r for r in delimited.scan(df).collect()}
    bad = {r.line_no: r.reason for r in delimited.quarantine(df).collect()}
    assert set(typed) == {2, 9}
    assert typed[2].event_id == "T-1" and typed[2].severity == 2 and typed[2].end_time_utc is None
    assert typed[9].event_id == " T-7 " and typed[9].type == "  congestion " and typed[9].severity is None
    assert bad == {4: "field_count", 5: "bad_time", 6: "bad_severity", 7: "bad_time", 8: "field_count"}


def test_header_check(spark):
    rows = [
        ("a.csv", 1, ",".join(TRAFFIC_FEED_COLUMNS)),
        ("b.csv", 1, ",".join(reversed(TRAFFIC_FEED_COLUMNS)) + ",Source"),
        ("c.csv", 1, "EventId,Type"),
        ("c.csv", 2, "T-1,Accident"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.file_name: r for r in delimited.header_check(df).collect()}
    assert (got["a.csv"].columns, got["a.csv"].missing, got["a.csv"].extra, got["a.csv"].same_order) == (19, [], [], True)
    assert got["b.csv"].extra == ["Source"] and got["b.csv"].same_order is False
    assert got["c.csv"].missing == list(TRAFFIC_FEED_COLUMNS[2:]) and got["c.csv"].same_order is True


def test_round_trip_of_written_records(spark):
    """Records written by Python's csv writer, with random made-up text, parse back exactly."""
    import io
    import random

    rng = random.Random(11)
    alphabet = ['a', 'Z', ' ', ',', '"', '–', 'é', '1', '-', "'"]
    header = ["City", "EventId", "Description", "Type", "Severity", "StartTime(UTC)", "EndTime(UTC)", "State"]
    rows = [("r.csv", 1, ",".join(header))]
    expected = {}
    for n in range(2, 300):
        desc = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
        rec = {
            "City": rng.choice(["Houston", "San José", "", "los angeles "]),
            "EventId": f"T-{n}",
            "Description": desc,
            "Type": rng.choice(["Accident", " congestion", "", "Flow-Incident"]),
            "Severity": rng.choice(["0", "4", "", "-1"]),
            "StartTime(UTC)": rng.choice(["2020-01-01 10:00:00", ""]),
            "EndTime(UTC)": "",
            "State": rng.choice(["TX", ""]),
        }
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow([rec[h] for h in header])
        line = buf.getvalue()
        if line.strip() == "":
            continue
        rows.append(("r.csv", n, line))
        expected[n] = rec
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in delimited.scan(df).collect()}
    assert delimited.quarantine(df).count() == 0
    assert set(got) == set(expected)
    none = _none_if_empty
    for n, rec in expected.items():
        r = got[n]
        assert (r.event_id, r.type, r.city, r.state) == tuple(none(rec[k]) for k in ("EventId", "Type", "City", "State"))
        assert r.severity == (int(rec["Severity"]) if rec["Severity"] else None)


def test_scan_writes_its_quarantine(spark, sf001, tmp_path):
    lines_df = read_table(spark, sf001, "traffic_deliveries")
    target = str(tmp_path / "quarantine")
    valid = delimited.scan_with_quarantine(lines_df, target)
    assert sorted(map(tuple, valid.collect()), key=str) == sorted(map(tuple, delimited.scan(lines_df).collect()), key=str)
    written = sorted(map(tuple, spark.read.parquet(target).collect()), key=str)
    assert written == sorted(map(tuple, delimited.quarantine(lines_df).collect()), key=str)
