"""Token counts of the documents in flat token files, which have no index.

Such a file holds token ids one after another, each document followed by an end-of-document id.
Files are cut into blocks that tasks search on their own. A document that began in an earlier
block gets its start from a running maximum over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from downpour.llm.storage import stored

BLOCK_TOKENS = 4_000_000


def _blocks(spark: SparkSession, folder: str, token_bytes: int, block_tokens: int) -> DataFrame:
    """The blocks of all files below a folder; only names and lengths are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    tokens = F.floor(F.col("length") / token_bytes)
    blocks = files.select("path", tokens.alias("tokens")).where("tokens > 0").select(
        "path", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {block_tokens}L)")).alias("first")
    )
    return blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "first")


def count_tokens(
    spark: SparkSession, folder: str, separator: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: path, document (from 0 in each file), start and n_tokens.

    ``token_type`` is the numpy type of an id. The separator isn't counted. Two separators in a
    row enclose an empty document. Tokens after the last separator are a document too; a file
    that ends in a separator has none there, and an empty file has no documents.
    """
    width = np.dtype(token_type).itemsize

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, first in zip(*(batch.column(name).to_pylist() for name in ("path", "tokens", "first"))):
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens, tokens - first) * width, first * width)
                ends = np.flatnonzero(np.frombuffer(data, token_type) == separator) + first
                if first + block_tokens >= tokens and (not len(ends) or ends[-1] != tokens - 1):
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "ends": ends}], schema)

    schema = pa.schema([("path", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))])
    blocks = _blocks(spark, folder, width, block_tokens)
    found = stored(blocks.mapInArrow(rows, "path string, first long, ends array<long>").where("size(ends) > 0"), "separators")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitches = found.select("path", "first", F.size("ends").alias("count"), F.element_at("ends", -1).alias("last")).select(
        "path", "first", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("start"),
    )
    starts = F.concat(F.array("start"), F.transform("ends", lambda end: end + 1))
    return (
        found.join(stitches, ["path", "first"])
        .select("path", "before", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("at", "span"))
        .select("path", (F.col("before") + F.col("at")).alias("document"), "span.start", (F.col("span.end") - F.col("span.start")).alias("n_tokens"))
    )
