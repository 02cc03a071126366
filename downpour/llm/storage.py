"""Intermediate tables in the shared folder that the cluster names in spark.checkpoint.dir."""

from __future__ import annotations

from pyspark.sql import DataFrame

from downpour.session import fresh_location


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to a new shared folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation from the input, and
    Spark knows the table's real size when it chooses how to join it.
    """
    path = fresh_location(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
