"""Display text and document keys built as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "No data"


def fixed(rounded: Column, places: int = 3) -> Column:
    """An already rounded double written with exactly ``places`` decimals; 'No data' when
    null (``format_string`` itself would write a null as 'nul')."""
    return F.when(rounded.isNull(), F.lit(NO_DATA)).otherwise(F.format_string(f"%.{places}f", rounded))


def signed(rounded: Column, places: int = 3) -> Column:
    """Like ``fixed`` but always with a sign: '+0.064', '-0.011', '+0.000'."""
    return F.when(rounded.isNull(), F.lit(NO_DATA)).otherwise(F.format_string(f"%+.{places}f", rounded))


def grouped(n: Column) -> Column:
    """A whole number with a comma every three digits ('45,397', '0')."""
    return F.format_number(n, 0)


def map_key(value: Column) -> Column:
    """Text key for a stored distribution: the value as text, or 'None' for null."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def level_key(level_name: str) -> str:
    """Field name of a rain level's share, e.g. 'Light' -> 'light_rain_percent'."""
    return f"{level_name.lower()}_rain_percent"


def iso_stamp(run_ts: _dt.datetime | None = None) -> str:
    """ISO-8601 local time of a run, with microseconds only when they are not zero."""
    return (run_ts or _dt.datetime.now()).isoformat()


def trend_flag(difference: Column, threshold: float) -> Column:
    """'↑' when the difference exceeds the threshold, '↓' when below minus it, else null."""
    return F.when(difference > threshold, F.lit("↑")).when(difference < -threshold, F.lit("↓"))
