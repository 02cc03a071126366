"""Continuous ingest of delivered CSV files and tar.gz exports with Structured Streaming.

Files are picked up from a landing folder as they arrive. Each micro-batch is parsed with
the same JVM-side parser as the batch jobs and written with ``foreachBatch`` to folders
named by the batch id, replacing that folder. The file source records in its checkpoint
which files make up each batch, so a batch that is replayed after a stop reads the same
files and rewrites the same folder: nothing is repeated or skipped across restarts. A CSV
file is read whole (one row per file), so it is processed whole or not at all.

A micro-batch takes files up to a total size, not a number of them: each batch has a fixed cost, which
many small files share, while large files don't add up to more than the executors can hold.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from downpour.sources import archives, delimited


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Size of the files of one micro-batch; a larger file makes a batch of its own.
BATCH_BYTES = 128 << 20


def _relative(path_col, landing: str):
    base = re.escape(landing.rstrip("/").rsplit("/", 1)[-1])
    # Spark gives the path URL-encoded, but for the plus sign.
    name = F.regexp_extract(path_col, rf".*/{base}/(.*)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def file_lines(files: DataFrame, landing: str) -> DataFrame:
    """(file_name, line_no, line) from whole-file text rows (``value`` and ``_metadata``)."""
    named = files.select(_relative(F.col("_metadata.file_path"), landing).alias("file_name"), "value")
    # A final line break does not start another line. It goes before the split, so that no line carries its whole file.
    whole = F.when(F.col("value").endswith("\n"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    split = named.where("value != ''").select("file_name", F.posexplode(F.split(whole, "\n")).alias("pos", "line"))
    return split.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("line"), "\r$", "").alias("line"),
    )


def start_csv_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> StreamingQuery:
    """Start ingesting CSV files from ``landing``: typed rows under ``output/typed`` and
    rejected lines under ``output/quarantine``. Runs until the available files are done."""
    files = (
        spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", max_bytes_per_trigger).load(landing)
        .select("value", "_metadata")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = delimited.parse_records(file_lines(batch, landing)).persist()
        parsed.where(F.col("reason").isNull()).select(
            "file_name", "line_no", "event_id", "type", "severity", "start_time_utc", "end_time_utc", "city", "state"
        ).write.mode("overwrite").parquet(f"{output}/typed/batch_id={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{output}/quarantine/batch_id={batch_id}")
        parsed.unpersist()

    return (
        files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_csv_ingest(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and the quarantine table written so far."""
    typed = spark.read.parquet(f"{output}/typed").drop("batch_id")
    quarantined = spark.read.parquet(f"{output}/quarantine").drop("batch_id")
    return typed, quarantined


def start_archive_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> StreamingQuery:
    """Start ingesting ``.tar.gz`` files from ``landing``: typed rows under ``output/records``
    and the paths of unreadable archives under ``output/unreadable``."""
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.tar.gz")
        .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", max_bytes_per_trigger).load(landing)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(_relative(F.col("path"), landing).alias("path"), "content")
        records, unreadable = archives.ingest(named)
        records.write.mode("overwrite").parquet(f"{output}/records/batch_id={batch_id}")
        unreadable.write.mode("overwrite").parquet(f"{output}/unreadable/batch_id={batch_id}")

    return (
        files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_archive_ingest(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    records = spark.read.parquet(f"{output}/records").drop("batch_id")
    unreadable = spark.read.parquet(f"{output}/unreadable").drop("batch_id")
    return records, unreadable
