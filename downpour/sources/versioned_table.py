"""A Parquet table that is replaced in one step.

Each state of the table is a folder of its own, which appears complete by one rename. Readers take
the newest, so that a stop at any point leaves the old or the new table. Older states stay on disk
for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from downpour.sources.files import folders, publish_folder


def _newest(spark: SparkSession, root: str) -> int:
    """The number of the newest state; 0 when the table was never written."""
    return max((int(path.rpartition("=")[2]) for path in folders(spark, f"{root}/state=*")), default=0)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The table as it is now."""
    newest = _newest(spark, root)
    if not newest:
        raise FileNotFoundError(f"no table at {root}")
    return spark.read.parquet(f"{root}/state={newest}")


def replace_state(rows: DataFrame, root: str) -> None:
    """Make ``rows``, which may be read from the table itself, its new content.

    Of two writers that replace the same state at once, one fails.
    """
    spark = rows.sparkSession
    following = _newest(spark, root) + 1
    staged = f"{root}/_{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    publish_folder(spark, staged, f"{root}/state={following}")
