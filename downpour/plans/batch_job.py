"""The whole batch job: land, convert, match, analyse and store.

Steps, each a Spark job over whole tables:

1. Land the raw traffic and weather inputs, only where nothing was landed before.
2. Convert both to Parquet partitioned by state (replacing earlier output) and read back.
3. Match traffic of the target cities to rain intervals once and write the join summary
   (a few rows per city and type) to the work folder; every analysis reads that table.
4. Build the distribution, proportion and city documents, stamped with one run time, and
   replace the stored documents of those types in one write.

The severity-by-rain-level table is returned to the caller and not stored. Errors propagate (a failed step fails the run), and a rerun, or a
rerun after a stop at any point, leaves the same documents because every write either
skips existing landings or replaces whole outputs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from downpour.defaults import IMPACT_CITIES, TARGET_CITIES, TRAFFIC_TYPES
from downpour.functions.text import iso_stamp
from downpour.plans import distributions as dist
from downpour.plans import documents as docs
from downpour.plans import rain_impact as ri
from downpour.sources import landing, result_store


def _together(*steps: Callable[[], object]) -> list[object]:
    """Run independent Spark jobs from separate threads so the scheduler can overlap them;
    the first failure is raised once all have finished."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


@dataclass
class RunResult:
    store: DataFrame   # the stored documents after the run
    impact: DataFrame  # mean severity by rain level, returned only
    root: str


def run(
    spark: SparkSession,
    traffic_raw: DataFrame,
    weather_raw: DataFrame,
    root: str,
    *,
    run_ts: _dt.datetime | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    types: Sequence[str] = TRAFFIC_TYPES,
    impact_cities: Sequence[str] = IMPACT_CITIES,
) -> RunResult:
    """Run the batch job with all outputs under ``root`` (a shared, durable folder)."""
    root = root.rstrip("/")
    _together(
        lambda: landing.land_if_absent(spark, traffic_raw, f"{root}/landing/traffic"),
        lambda: landing.land_if_absent(spark, weather_raw, f"{root}/landing/weather"),
    )
    _together(
        lambda: landing.write_traffic_by_state(spark.read.parquet(f"{root}/landing/traffic"), f"{root}/parquet/traffic"),
        lambda: landing.write_weather_by_state(spark.read.parquet(f"{root}/landing/weather"), f"{root}/parquet/weather"),
    )
    traffic = landing.read_by_state(spark, f"{root}/parquet/traffic", landing.TRAFFIC_COLUMNS)
    weather = landing.read_by_state(spark, f"{root}/parquet/weather", landing.WEATHER_COLUMNS)
    # The converted Parquet has no event ids; the join only needs them for output rows.
    traffic = traffic.selectExpr("CAST(NULL AS STRING) AS event_id", "*")
    weather = weather.selectExpr("CAST(NULL AS STRING) AS event_id", "*")

    summary_path = f"{root}/work/join_summary"
    ri.join_summary(ri.city_interval_join(traffic, weather, cities)).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)

    stamp = iso_stamp(run_ts)
    volumes = dist.city_volumes(traffic, weather, cities)
    batch = docs.union_documents(
        docs.distribution_document(traffic, stamp),
        docs.proportion_document(summary, stamp, cities, types),
        docs.city_document(summary, volumes, stamp, types),
    )
    result_store.store(batch, f"{root}/results")
    impact = ri.rain_severity_impact(summary, impact_cities, types)
    return RunResult(result_store.read_store(spark, f"{root}/results"), impact, root)
