"""Readers for the event tables stored as Parquet files in one folder (``<dir>/<name>.parquet``).

Readers return lazy scans: projections and filters applied later reach the Parquet scan
(column pruning, pushed filters), so nothing here selects columns early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables' schemas. Reading with a given schema skips inference (no footer is read while
# a plan is built) and pins the types the analyses rely on.
SCHEMAS = {
    "traffic_events": (
        "event_id STRING, type STRING, severity INT, tmc INT, description STRING, "
        "start_time_utc TIMESTAMP_NTZ, end_time_utc TIMESTAMP_NTZ, time_zone STRING, "
        "location_lat DOUBLE, location_lng DOUBLE, distance_mi DOUBLE, airport_code STRING, "
        "number DOUBLE, street STRING, side STRING, city STRING, county STRING, state STRING, zip_code STRING"
    ),
    "weather_events": (
        "event_id STRING, type STRING, severity STRING, start_time_utc TIMESTAMP_NTZ, "
        "end_time_utc TIMESTAMP_NTZ, time_zone STRING, airport_code STRING, location_lat DOUBLE, "
        "location_lng DOUBLE, city STRING, county STRING, state STRING, zip_code STRING"
    ),
    "weather_stations": (
        "airport_code STRING, city STRING, county STRING, state STRING, zip_code STRING, "
        "time_zone STRING, location_lat DOUBLE, location_lng DOUBLE, elevation_m INT"
    ),
    "traffic_deliveries": "file_name STRING, line_no INT, line STRING",
    "traffic_feed": (
        "message_id BIGINT, received_time_utc TIMESTAMP_NTZ, event_id STRING, revision INT, type STRING, severity INT, "
        "start_time_utc TIMESTAMP_NTZ, end_time_utc TIMESTAMP_NTZ, location_lat DOUBLE, location_lng DOUBLE, "
        "street STRING, city STRING, state STRING"
    ),
    "event_archives": "path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, content BINARY",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic events: points at ``start_time_utc``; copies of a row share its ``event_id``."""
    return read_table(spark, data_dir, "traffic_events")


def weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather events: closed intervals ``[start_time_utc, end_time_utc]`` at a station."""
    return read_table(spark, data_dir, "weather_events")


def weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def traffic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered traffic CSV files, one row per physical line (file_name, line_no, line)."""
    return read_table(spark, data_dir, "traffic_deliveries")


def traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the live feed; an event has one for each of its revisions, some sent again."""
    return read_table(spark, data_dir, "traffic_feed")


def event_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed tar exports as a binary file listing (path, modification_time, length, content)."""
    return read_table(spark, data_dir, "event_archives")
