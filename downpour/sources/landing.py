"""Landing raw data and keeping event columns as state-partitioned Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downpour.operators.events import TRAFFIC_COLUMNS, WEATHER_COLUMNS, project_events
from downpour.sources.files import holds_files, publish_folder


def land_if_absent(spark: SparkSession, dataset: DataFrame, target: str, fmt: str = "parquet") -> bool:
    """Write the whole ``dataset`` to ``target`` only when that holds no file yet.

    Whatever lies at the target already, by whatever tool it came, is left as it is. The data is
    written beside the target and appears there in one rename, so that a stopped landing leaves the
    target free and can be repeated. Returns True when this call landed the data.
    """
    target = target.rstrip("/")
    if holds_files(spark, target):
        return False
    folder, _, name = target.rpartition("/")
    staged = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    dataset.write.format(fmt).save(staged)
    publish_folder(spark, staged, target)
    return True


def write_by_state(events: DataFrame, target: str, columns=TRAFFIC_COLUMNS, compression: str = "snappy") -> None:
    """Store the six analysed columns as Parquet partitioned by state, replacing ``target``.

    The ``rebalance`` hint clusters rows by state before the write (one folder per state,
    few files each) while letting AQE split a state that is too large for one task; a null
    state gets its own folder and reads back as null.
    """
    projected = project_events(events, columns)
    (
        projected.hint("rebalance", "state")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", compression)
        .partitionBy("state")
        .parquet(target)
    )


def read_by_state(spark: SparkSession, path: str, columns=WEATHER_COLUMNS) -> DataFrame:
    """Read a state-partitioned landing back, state recovered from the folder names.

    The schema is given, so nothing is inferred and a filter on state prunes folders.
    """
    schema = T.StructType([T.StructField(n, T.DataType.fromDDL(k)) for n, k in columns])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(n) for n, _ in columns])


def write_traffic_by_state(events: DataFrame, target: str) -> None:
    write_by_state(events, target, TRAFFIC_COLUMNS)


def write_weather_by_state(events: DataFrame, target: str) -> None:
    write_by_state(events, target, WEATHER_COLUMNS)
