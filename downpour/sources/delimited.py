"""CSV files as lines (file, line number, text), parsed inside Spark.

Each file's line 1 is its header; later non-blank lines are records. Fields are matched to
columns by header name, never by position, so files may order their columns differently
or carry extra ones. Parsing is JVM-side: a regular expression checks that a line is
well-formed CSV (quoted fields may hold commas and doubled quotes) and splits it into
fields; values are then picked by the position of their name in the file's header.

The headers (one row per file) are joined to the records; Spark
broadcasts them if they are small, else both sides are shuffled by file, and AQE splits a file that is too
large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downpour.defaults import TRAFFIC_FEED_COLUMNS
from downpour.session import checkpoint_dir, fresh_location

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a quote), or empty.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_EACH_FIELD = rf",({_FIELD})"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# Feed column -> analysed column, for the columns a typed traffic record keeps.
RECORD_COLUMNS = (
    ("EventId", "event_id"), ("Type", "type"), ("Severity", "severity"),
    ("StartTime(UTC)", "start_time_utc"), ("EndTime(UTC)", "end_time_utc"),
    ("City", "city"), ("State", "state"),
)


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line as an array; empty fields become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EACH_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.nullif(
            F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
            F.lit(""),
        ),
    )


def field(fields: Column, header: Column, name: str) -> Column:
    """The field under column ``name`` of the header, null when the header lacks it."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def valid_time_text(value: Column) -> Column:
    """True for null or a real calendar time written YYYY-MM-DD HH:MM:SS."""
    return value.isNull() | (value.rlike(TIME_TEXT) & value.try_cast("timestamp_ntz").isNotNull())


def valid_whole_number(value: Column) -> Column:
    return value.isNull() | (value.rlike(WHOLE_NUMBER) & value.try_cast("int").isNotNull())


def file_headers(lines: DataFrame, file_cols: Sequence[str] = ("file_name",)) -> DataFrame:
    """The header names of each file."""
    return lines.where(F.col("line_no") == 1).select(*file_cols, F.split(F.col("line"), ",").alias("header"))


def headers_and_records(lines: DataFrame, file_cols: Sequence[str], headers: DataFrame | None = None) -> DataFrame:
    """Non-blank record lines (line number above 1), each with its file's header names."""
    file_cols = list(file_cols)
    records = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line")))
    return records.join(file_headers(lines, file_cols) if headers is None else headers, file_cols, "left")


def parse_events(lines: DataFrame, file_cols: Sequence[str] = ("file_name",), headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank record line of traffic or weather files with its event columns and ``reason``.

    ``kind`` is 'traffic' when the file's header has a Description column, else 'weather'.
    ``severity`` is the text as written. ``reason`` is null for a valid record, else the first failed
    check: 'field_count' (malformed, e.g. an unterminated quote, or a field count other than the
    header's), 'bad_time' (a start or end that is not a real YYYY-MM-DD HH:MM:SS time) or
    'bad_severity' (a traffic severity that is not a whole number).

    ``headers`` are those of :func:`file_headers` where they are stored already: Spark then knows how
    small they are, and need not shuffle the lines to join them.
    """
    j = headers_and_records(lines, file_cols, headers).withColumn("_fields", split_fields(F.col("line")))
    text = {out: field(F.col("_fields"), F.col("header"), name) for name, out in RECORD_COLUMNS}
    kind = F.when(F.array_contains("header", F.lit("Description")), F.lit("traffic")).otherwise(F.lit("weather"))
    well_formed = F.col("header").isNotNull() & F.col("line").rlike(WELL_FORMED) & (F.size("_fields") == F.size("header"))
    reason = (
        F.when(~well_formed, F.lit("field_count"))
        .when(~(valid_time_text(text["start_time_utc"]) & valid_time_text(text["end_time_utc"])), F.lit("bad_time"))
        .when((kind == "traffic") & ~valid_whole_number(text["severity"]), F.lit("bad_severity"))
    )
    return j.select(
        *file_cols, "line_no", "line", kind.alias("kind"),
        text["event_id"].alias("event_id"),
        text["type"].alias("type"),
        text["severity"].alias("severity"),
        text["start_time_utc"].try_cast("timestamp_ntz").alias("start_time_utc"),
        text["end_time_utc"].try_cast("timestamp_ntz").alias("end_time_utc"),
        text["city"].alias("city"),
        text["state"].alias("state"),
        reason.alias("reason"),
    )


def parse_records(lines: DataFrame, file_cols: Sequence[str] = ("file_name",)) -> DataFrame:
    """Every non-blank record line of traffic files with its typed columns and ``reason``.

    As :func:`parse_events`, but all files hold traffic, whose severity is a whole number.
    """
    parsed = parse_events(lines, file_cols)
    reason = F.coalesce("reason", F.when(~valid_whole_number(F.col("severity")), F.lit("bad_severity")))
    return parsed.withColumns({"reason": reason, "severity": F.col("severity").try_cast("int")}).drop("kind")


def _plain_path(path: Column) -> Column:
    """A file's path as it is named; Spark gives it URL-encoded, but for the plus sign."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The physical lines of text files, with the numbers they have in their file from 1.

    Large files are read in blocks by many tasks. The lines are stored once in the shared folder
    with their place in the block; the lines of the blocks before it then give the number. The blocks
    are stored too, so that Spark knows how small they are and need not shuffle the lines to join them.
    """
    target = fresh_location(spark, "lines")
    read = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(list(paths))
    read.select(
        F.regexp_replace("value", "\r$", "").alias("line"), _plain_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
    ).write.parquet(target)
    placed = spark.read.parquet(target)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .select("file_name", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    )
    counted = fresh_location(spark, "blocks")
    blocks.write.parquet(counted)
    blocks = spark.read.schema(blocks.schema).parquet(counted)
    number = (F.col("place") - F.col("first") + F.col("before") + 1).cast("int")
    return placed.join(blocks, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line")


def scan(lines: DataFrame) -> DataFrame:
    """Valid delivered records as typed rows (repeated event ids included)."""
    parsed = parse_records(lines)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "event_id", "type", "severity", "start_time_utc", "end_time_utc", "city", "state"
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected record lines, exactly as delivered, with the first reason they fail."""
    parsed = parse_records(lines)
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def scan_with_quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Valid records as typed rows; rejected lines are written to ``quarantine_path``.

    The lines are parsed once: the parsed rows are checkpointed (to the session's shared
    checkpoint folder), the quarantine is written from them, and the valid rows are read
    from them too.
    """
    checkpoint_dir(lines.sparkSession)
    parsed = parse_records(lines).checkpoint(eager=True)
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "event_id", "type", "severity", "start_time_utc", "end_time_utc", "city", "state"
    )


def header_check(lines: DataFrame, expected: Sequence[str] = TRAFFIC_FEED_COLUMNS) -> DataFrame:
    """Each file's header against the expected columns: count, missing, extra, order."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = lines.where(F.col("line_no") == 1).select("file_name", F.split(F.col("line"), ",").alias("h"))
    known_in_header = F.filter(F.col("h"), lambda x: F.array_contains(exp, x))
    present_expected = F.filter(exp, lambda x: F.array_contains(F.col("h"), x))
    return h.select(
        "file_name",
        F.size("h").alias("columns"),
        F.filter(exp, lambda x: ~F.array_contains(F.col("h"), x)).alias("missing"),
        F.filter(F.col("h"), lambda x: ~F.array_contains(exp, x)).alias("extra"),
        (known_in_header == present_expected).alias("same_order"),
    )


# SQL statement of what the query returns (DuckDB dialect, tables as views under their
# names); the tests compare the query with it.

CSV_HEADER_CHECK_SQL = """
WITH h AS (SELECT file_name, string_split(line, ',') AS h FROM traffic_deliveries WHERE line_no = 1),
e AS (SELECT ['EventId', 'Type', 'Severity', 'TMC', 'Description', 'StartTime(UTC)', 'EndTime(UTC)', 'TimeZone',
              'LocationLat', 'LocationLng', 'Distance(mi)', 'AirportCode', 'Number', 'Street', 'Side', 'City',
              'County', 'State', 'ZipCode'] AS e)
SELECT file_name, CAST(len(h) AS INT) AS columns,
       list_filter(e, lambda x: NOT list_contains(h, x)) AS missing,
       list_filter(h, lambda x: NOT list_contains(e, x)) AS extra,
       list_filter(h, lambda x: list_contains(e, x)) = list_filter(e, lambda x: list_contains(h, x)) AS same_order
FROM h, e
"""
