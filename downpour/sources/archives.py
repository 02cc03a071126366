"""Compressed tar exports (``.tar.gz``) read inside Spark tasks without unpacking to disk.

Archives come as a table with their paths, as :func:`list_archives` gives, or also with their
content, as a binary file listing does. Each task reads an archive as a stream, twice: first to its
end, which compares the checksum that gzip keeps of the content, then, only if that succeeds, for
the lines of its CSV members. So memory doesn't grow with an archive that is opened by its path.
Gzip cannot be split, so the parallelism is one task per archive at most.

Line parsing (header matching, quoted fields) then happens JVM-side, as for deliveries.
"""

from __future__ import annotations

import gzip
import io
import itertools
import re
import sys
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO
from urllib.parse import unquote

import pandas as pd
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downpour.session import checkpoint_dir
from downpour.sources.delimited import parse_events

# The functions below run in Python workers. They are shipped by value, so executors need
# only the standard library, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_ROWS_SCHEMA = (
    "path string, member string, line_no int, line string, "
    "readable boolean, member_count bigint, file_count bigint"
)

_COLUMNS = ["path", "member", "line_no", "line", "readable", "member_count", "file_count"]
# Lines handed to Spark at once, so that memory does not grow with a member's size.
_LINES = 10_000
# What damaged content raises. Other errors, such as a lost connection, fail the task.
_DAMAGED = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError, ValueError, OverflowError)


def _opened(path: str, content: bytes | None) -> IO[bytes]:
    if content is not None:
        return io.BytesIO(content)
    # Spark writes local paths with a scheme but no host.
    files, place = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return files.open_input_file(place)


def _entries(stream: IO[bytes]) -> Iterator[tuple[tarfile.TarInfo, IO[bytes] | None]]:
    """The entries in order, with the content of regular files; raises where the archive is damaged."""
    with gzip.GzipFile(fileobj=stream) as data, tarfile.open(fileobj=data, mode="r:") as tar:
        reached = -1
        while (entry := tar.next()) is not None:
            if tar.offset <= reached:
                raise tarfile.ReadError("an entry of negative size")
            reached = tar.offset
            yield entry, tar.extractfile(entry) if entry.isfile() else None
            tar.members.clear()
        # Only zeros may follow the last entry. Gzip compares its checksum at the very end.
        data.seek(tar.offset)
        while block := data.read(1 << 20):
            if block.strip(b"\0"):
                raise tarfile.ReadError("an entry without a valid header")


def _check(path: str, content: bytes | None) -> tuple[bool, int | None, int | None]:
    """Read the whole archive; (readable, entries, regular files)."""
    entries = files = 0
    with _opened(path, content) as stream:
        try:
            for entry, _ in _entries(stream):
                entries += 1
                files += entry.isfile()
        except _DAMAGED:
            return False, None, None
    return True, entries, files


def _csv_lines(path: str, content: bytes | None) -> Iterator[tuple[str, int, str]]:
    with _opened(path, content) as stream:
        for entry, data in _entries(stream):
            if data is None or not entry.name.endswith(".csv"):
                continue
            text = io.TextIOWrapper(data, encoding="utf-8", errors="replace", newline="\n")
            for i, line in enumerate(text, start=1):
                yield entry.name, i, line.removesuffix("\n").removesuffix("\r")


def _archives(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes | None]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path, None if content is None else bytes(content)


def _archive_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per archive: one status row (member null), then its CSV lines when readable."""
    for path, content in _archives(batches):
        readable, members, files = _check(path, content)
        yield pd.DataFrame([(path, None, None, None, readable, members, files)], columns=_COLUMNS)
        lines = _csv_lines(path, content) if readable else iter(())
        while block := list(itertools.islice(lines, _LINES)):
            yield pd.DataFrame([(path, *line, None, None, None) for line in block], columns=_COLUMNS)


def _manifest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path, content in _archives(batches):
        yield pd.DataFrame([(path, *_check(path, content))], columns=["path", "readable", "member_count", "file_count"])


def _with_content(archives: DataFrame) -> DataFrame:
    """Path and content; a null content is read from the path."""
    content = F.col("content") if "content" in archives.columns else F.lit(None).cast("binary").alias("content")
    return archives.select("path", content)


def list_archives(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The paths of the archives in files or folders, without their content.

    They come from Spark's own list of files, since a scan leaves out empty ones.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.gz").option("recursiveFileLookup", "true")
    named = [(unquote(path),) for path in files.load(list(paths)).inputFiles()]
    return spark.createDataFrame(named, "path string")


def archive_rows(archives: DataFrame) -> DataFrame:
    """Status and CSV lines of every archive (see ``ARCHIVE_ROWS_SCHEMA``)."""
    return _with_content(archives).mapInPandas(_archive_rows, ARCHIVE_ROWS_SCHEMA)


def manifest(archives: DataFrame) -> DataFrame:
    """One row per archive: path, readable, member_count, file_count (null when unreadable)."""
    return _with_content(archives).mapInPandas(
        _manifest_rows, "path string, readable boolean, member_count bigint, file_count bigint"
    )


def csv_lines(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The CSV lines (path, member, line_no, line) of complete archives, and the unreadable ones."""
    # Decompression is the expensive step and several plans read its output (the report, the
    # headers and the records), so the lines are checkpointed once to the shared checkpoint
    # folder; this also cuts the lineage back to the archive bytes.
    checkpoint_dir(archives.sparkSession)
    rows = archive_rows(archives).checkpoint(eager=True)
    unreadable = rows.where(F.col("member").isNull() & ~F.col("readable")).select("path")
    return rows.where(F.col("member").isNotNull()).select("path", "member", "line_no", "line"), unreadable


def ingest(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed event rows from the CSV members of complete archives, and the unreadable ones.

    Rows: path, member, line_no, kind ('traffic' when the header has a Description column,
    else 'weather'), event_id, type, severity (text as written), both times, city, state.
    """
    lines, unreadable = csv_lines(archives)
    return parse_events(lines, ["path", "member"]).drop("line", "reason"), unreadable
