"""Time arithmetic on zone-free timestamps (TIMESTAMP_NTZ) that never consults the session
time zone.

Spark's ``timestampdiff`` converts its arguments to the session zone, so a wall-clock time
inside a daylight-saving gap of that zone moves by an hour. Here the microseconds since
1970-01-01 00:00 are built from the date and clock fields of the value, which Spark reads
without any zone, and every difference and bin derives from that count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_MICROS = 86_400_000_000


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the zone-free timestamp ``ts``."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * _DAY_MICROS + clock + seconds


def micros_between(start: Column, end: Column) -> Column:
    return micros_since_epoch(end) - micros_since_epoch(start)


def hours_between(start: Column, end: Column) -> Column:
    """Length of [start, end] in hours."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(60_000_000.0)


def bin_index(ts: Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` wide bin holding ``ts`` (floor division)."""
    width = width_seconds * 1_000_000
    micros = micros_since_epoch(ts)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


def bin_start(ts: Column, width_seconds: int) -> Column:
    """Start of the ``width_seconds`` wide bin holding ``ts``, e.g. the hour it falls in."""
    return F.timestamp_add("SECOND", bin_index(ts, width_seconds) * F.lit(width_seconds), F.expr(EPOCH))


def as_instant(ts: Column) -> Column:
    """The zone-free timestamp read as UTC, as a TIMESTAMP (for watermarks and windows)."""
    return F.timestamp_micros(micros_since_epoch(ts))
