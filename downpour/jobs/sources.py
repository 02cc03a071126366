"""Entry points ``job(spark, data_dir)`` for ingest, landing and the Parquet layout.

Jobs that write use a new folder under the session's shared checkpoint folder and return
what they read back from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from downpour.operators.dedupe import drop_copies, upsert
from downpour.session import fresh_location
from downpour.sources import archives, delimited, landing, tables
from downpour.sources.versioned_table import read_state, replace_state

log = logging.getLogger(__name__)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.header_check(tables.traffic_deliveries(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered records; rejected lines go to a new quarantine table."""
    lines = tables.traffic_deliveries(spark, data_dir)
    return delimited.scan_with_quarantine(lines, fresh_location(spark, "quarantine"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivery lines, written to a quarantine table and read back."""
    target = fresh_location(spark, "quarantine")
    delimited.quarantine(tables.traffic_deliveries(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid deliveries into a copy of the traffic table, written in place of it."""
    columns = ["type", "severity", "start_time_utc", "end_time_utc", "city", "state"]
    table = fresh_location(spark, "traffic-table")
    base = drop_copies(tables.traffic_events(spark, data_dir).select("event_id", *columns))
    replace_state(base, table)
    return merge_deliveries(spark, table, delimited.scan(tables.traffic_deliveries(spark, data_dir)), columns)


def merge_deliveries(spark: SparkSession, table: str, delivered: DataFrame, columns) -> DataFrame:
    """Upsert ``delivered`` into the table at ``table`` (see ``versioned_table``) and read it back.

    A stop at any point leaves the old or the merged table. Merging the same delivery again gives
    the same table.
    """
    merged = upsert(read_state(spark, table).drop("source"), delivered, key="event_id", columns=columns, order=["file_name", "line_no"])
    replace_state(merged, table)
    return read_state(spark, table)


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.manifest(tables.event_archives(spark, data_dir))


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from the archives; unreadable archives are reported in the log."""
    records, unreadable = archives.ingest(tables.event_archives(spark, data_dir))
    for row in unreadable.toLocalIterator():
        log.warning("Archive cannot be read to the end and adds no rows: %s", row.path)
    return records


def parquet_write_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_location(spark, "by-state")
    landing.write_traffic_by_state(tables.traffic_events(spark, data_dir), f"{root}/traffic")
    landing.write_weather_by_state(tables.weather_events(spark, data_dir), f"{root}/weather")
    return landing.read_by_state(spark, f"{root}/traffic", landing.TRAFFIC_COLUMNS)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_location(spark, "by-state")
    landing.write_weather_by_state(tables.weather_events(spark, data_dir), f"{root}/weather")
    return landing.read_by_state(spark, f"{root}/weather", landing.WEATHER_COLUMNS)
