"""From raw CSV files and compressed archives to stored analyses in one run.

The run gets paths only. A file's header tells whether it holds traffic or weather. Events that
come more than once are merged to one record each, by where they come from: a delivery corrects
what archives say, and archives correct the event log. The result documents of the merged events
then replace the stored ones.

Everything is read anew in each run and nothing depends on the order of the files, so that a second
run on the same folder, or a run after one that was stopped, leaves the same documents.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downpour.defaults import TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.text import iso_stamp
from downpour.plans import distributions as dist
from downpour.plans import documents as docs
from downpour.plans import rain_impact as ri
from downpour.session import fresh_location
from downpour.sources import archives, delimited, result_store

_EVENT = ("type", "severity", "start_time_utc", "end_time_utc", "city", "state")
# Which source's record of an event wins, from least to most.
_LOG, _ARCHIVE, _DELIVERY = range(3)


@dataclass
class Refreshed:
    store: DataFrame       # the stored documents after the run
    rejected: DataFrame    # file_name, member, line_no, line and reason of each record left out
    unreadable: DataFrame  # path of each archive that cannot be read to its end


def _written(frame: DataFrame, target: str) -> DataFrame:
    frame.write.parquet(target)
    return frame.sparkSession.read.schema(frame.schema).parquet(target)


def read_records(
    spark: SparkSession, logs: Sequence[str], deliveries: Sequence[str], archived: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Every record of all files with ``reason`` (null when it counts) and the ``source`` that ranks it,
    and the archives that cannot be read. Only records that don't count keep their ``line``."""
    parts = []
    for source, paths in ((_LOG, logs), (_DELIVERY, deliveries)):
        if paths:
            lines = delimited.read_lines(spark, paths)
            headers = _written(delimited.file_headers(lines), fresh_location(spark, "headers"))
            parsed = delimited.parse_events(lines, headers=headers)
            parts.append(parsed.withColumns({"member": F.lit(None).cast("string"), "source": F.lit(source)}))
    unreadable = spark.createDataFrame([], "path string")
    if archived:
        lines, unreadable = archives.csv_lines(archives.list_archives(spark, archived))
        headers = _written(delimited.file_headers(lines, ["path", "member"]), fresh_location(spark, "headers"))
        parsed = delimited.parse_events(lines, ["path", "member"], headers)
        parts.append(parsed.withColumnRenamed("path", "file_name").withColumn("source", F.lit(_ARCHIVE)))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    unnamed = F.when(F.col("event_id").isNull(), F.lit("no_event_id"))
    records = records.withColumn("reason", F.coalesce("reason", unnamed))
    return records.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), unreadable


def merge_events(records: DataFrame, kind: str) -> DataFrame:
    """One record per event id of a kind: that of the highest source, file, member and line wins whole."""
    rank = F.struct("source", "file_name", "member", "line_no")
    best = F.max_by(F.struct(*_EVENT), rank).alias("best")
    valid = records.where(F.col("reason").isNull() & (F.col("kind") == kind))
    return valid.groupBy("event_id").agg(best).select("event_id", "best.*")


def refresh(
    spark: SparkSession,
    root: str,
    *,
    logs: Sequence[str] = (),
    deliveries: Sequence[str] = (),
    archived: Sequence[str] = (),
    run_ts: _dt.datetime | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
) -> Refreshed:
    """Read, merge and analyse all files, and replace the documents stored under ``root``.

    ``logs``, ``deliveries`` and ``archived`` are files or folders; at least one must be given.
    The records and archives left out are kept in a new folder of ``root/reports`` for each run.
    """
    records, unreadable = read_records(spark, logs, deliveries, archived)
    records = _written(records, fresh_location(spark, "records"))
    traffic = _written(merge_events(records, "traffic").withColumn("severity", F.col("severity").try_cast("int")), fresh_location(spark, "traffic"))
    weather = _written(merge_events(records, "weather"), fresh_location(spark, "weather"))

    stamp = iso_stamp(run_ts)
    summary = _written(ri.join_summary(ri.city_interval_join(traffic, weather, cities)), fresh_location(spark, "join-summary"))
    batch = docs.union_documents(
        docs.distribution_document(traffic, stamp),
        docs.proportion_document(summary, stamp, cities, types),
        docs.city_document(summary, dist.city_volumes(traffic, weather, cities), stamp, types),
    )
    results = f"{root.rstrip('/')}/results"
    result_store.store(batch, results, replaces=[docs.DISTRIBUTION, docs.PROPORTION, docs.CITY])
    rejected = records.where(F.col("reason").isNotNull()).select("file_name", "member", "line_no", "line", "reason")
    reports = f"{root.rstrip('/')}/reports/{uuid.uuid4().hex[:12]}"
    return Refreshed(
        result_store.read_store(spark, results),
        _written(rejected, f"{reports}/rejected"), _written(unreadable, f"{reports}/unreadable"),
    )


def city_table(store: DataFrame) -> DataFrame:
    """The stored city documents as a table: one row per city and type, as ``dry_vs_rain`` gives."""
    types = store.where(F.col("analysis_type") == docs.CITY).select("city", F.explode("traffic_type_analysis").alias("type", "found"))
    return types.select(
        "city", "type",
        F.col("found.no_weather.avg_severity").alias("dry_avg"), F.col("found.no_weather.count").alias("dry_count"),
        F.col("found.rain.avg_severity").alias("rain_avg"), F.col("found.rain.count").alias("rain_count"),
        F.col("found.severity_difference").alias("severity_difference"),
    )
