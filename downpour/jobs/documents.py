"""Entry points ``job(spark, data_dir)`` for result documents and the result store.

Jobs that write use a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from downpour.functions.text import iso_stamp
from downpour.plans import distributions as dist
from downpour.plans import documents as docs
from downpour.plans import batch_job
from downpour.plans import profiles
from downpour.plans import rain_impact as ri
from downpour.session import fresh_location
from downpour.sources import result_store, tables


def run_documents(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distribution, proportion and city documents of one run over the tables.

    Two of them derive from the join summary, a small table that is written once for both.
    """
    traffic, weather = tables.traffic_events(spark, data_dir), tables.weather_events(spark, data_dir)
    stamp = iso_stamp(run_ts)
    joined = ri.join_summary(ri.city_interval_join(traffic, weather))
    summary_path = fresh_location(spark, "join-summary")
    joined.write.parquet(summary_path)
    summary = spark.read.schema(joined.schema).parquet(summary_path)
    return (
        docs.distribution_document(traffic, stamp),
        docs.proportion_document(summary, stamp),
        docs.city_document(summary, dist.city_volumes(traffic, weather), stamp),
    )


def distribution_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.distribution_document(tables.traffic_events(spark, data_dir), iso_stamp())


def proportion_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_documents(spark, data_dir)[1]


def city_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_documents(spark, data_dir)[2]


def traffic_types_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic, weather = tables.traffic_events(spark, data_dir), tables.weather_events(spark, data_dir)
    return docs.weather_condition_document(profiles.dry_vs_any_weather(traffic, weather), iso_stamp())


def stamp_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.stamps(*run_documents(spark, data_dir))


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.documents_json(*run_documents(spark, data_dir))


def results_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.union_documents(*run_documents(spark, data_dir))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job into a new folder; the stored documents' collection, type and city."""
    result = batch_job.run(
        spark, tables.traffic_events(spark, data_dir), tables.weather_events(spark, data_dir),
        fresh_location(spark, "full-run"),
    )
    return result.store.select("collection", "analysis_type", "city")


def _stored(spark: SparkSession, data_dir: str) -> str:
    result = batch_job.run(
        spark, tables.traffic_events(spark, data_dir), tables.weather_events(spark, data_dir),
        fresh_location(spark, "store"),
    )
    return f"{result.root}/results"


def results_scan(spark: SparkSession, data_dir: str, collection: str = "rain_proportion_analysis") -> DataFrame:
    root = _stored(spark, data_dir)
    return result_store.scan(spark, root, collection).select("collection", "analysis_type", "city")


def results_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_store.counts(spark, _stored(spark, data_dir))


def results_limit(spark: SparkSession, data_dir: str, collection: str = "rain_proportion_analysis", n: int | None = 4) -> DataFrame:
    return result_store.first_documents(spark, _stored(spark, data_dir), collection, n)
