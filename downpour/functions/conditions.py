"""Reusable predicates over joined traffic rows (``weather_type`` and ``rain_level``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from downpour.defaults import NO_WEATHER, RAIN, RAIN_LEVELS


def is_dry(weather_type: str = "weather_type") -> Column:
    return F.col(weather_type) == NO_WEATHER


def is_rain(weather_type: str = "weather_type", rain: str = RAIN) -> Column:
    return F.col(weather_type) == rain


def is_dry_or_rain(weather_type: str = "weather_type", rain: str = RAIN) -> Column:
    return F.col(weather_type).isin(NO_WEATHER, rain)


def at_level(level: int, rain_level: str = "rain_level") -> Column:
    """Rows at one rain level. Dry rows have a null level and are never at any level."""
    return F.col(rain_level) == level


def rain_level_of(severity: Column, levels=RAIN_LEVELS) -> Column:
    """Ordinal rain level from a severity text: exact names map to their level, else 0."""
    expr = None
    for name, level in levels:
        expr = F.when(severity == name, F.lit(level)) if expr is None else expr.when(severity == name, F.lit(level))
    return expr.otherwise(F.lit(0)).cast("int")
