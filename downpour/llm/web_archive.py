"""WARC archives of pages, and an index of all their captures in global order.

Every task writes its pages to one compressed archive. Reading an archive back gives a run of
its captures, sorted by URL key and time. Runs are dealt to tasks by ranges of the sort key, and
each task merges what it got of them with a loser tree, so that the index as a whole is ordered.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.storage import stored
from downpour.session import fresh_location

# Payloads from this size on are stored once; later pages with the same payload refer to it.
LEAST_SHARED_BYTES = 100
# An archive is closed and a new one begun beyond this size, so that its run fits in memory.
ARCHIVE_BYTES = 1 << 30
# Captures that one task merges.
CAPTURES_PER_TASK = 1_000_000
_INDEX = "url_key string, captured string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, offset long"


def url_key(url: Column) -> Column:
    """The url without its scheme, its host's labels from right to left: ``org,example)/path``."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)", 1))


def _record(page: dict, captured: str) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    head = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": captured, "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}", "X-Page-ID": page["page_id"],
        "X-URL-Key": page["url_key"].replace("\r", "%0D").replace("\n", "%0A"), "X-Payload-Length": page["payload_bytes"],
    }
    if page["refers_to"] is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page-ID": page["refers_to"]}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if page["record_type"] == "response":
        body += (page["html"] or "").encode("utf-8", "surrogatepass")
    lines = [f"{name}: {value}" for name, value in [*head.items(), ("Content-Length", len(body))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured: str) -> DataFrame:
    """Write a record per page below a shared folder; returns the archives' paths.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at least
    ``LEAST_SHARED_BYTES``, that with the smallest page_id is a response and the others are
    revisits that refer to it. Archives of tasks that failed are left unread.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"), url_key(F.col("url")).alias("url_key"))
    shared = stored(
        pages.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"),
        "shared-payloads",
    )
    first = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    pages = pages.join(shared, "payload_digest", "left").withColumn("refers_to", first).withColumn(
        "record_type", F.when(first.isNull(), "response").otherwise("revisit")
    ).drop("first")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, names = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{base}/{names[-1]}", compression=None)
                out.write(gzip.compress(_record(batch.slice(at, 1).to_pylist()[0], captured), 3))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in names], pa.string())], ["archive"])

    return stored(pages.mapInArrow(rows, "archive string"), "archives")


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's place in the uncompressed archive, its headers and its payload."""
    place = 0
    while line := stream.readline():
        start, size, head = place, len(line), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ")
            head[name] = value
        length = int(head["Content-Length"])
        body = stream.read(length + 4)[:-4]
        place += size + 2 + length + 4
        yield start, head, body.partition(b"\r\n\r\n")[2]


def capture_runs(archives: DataFrame) -> DataFrame:
    """The captures of each archive, sorted by URL key, time and page."""
    names = [part.split(" ")[0] for part in _INDEX.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                files, path = pyarrow.fs.FileSystem.from_uri(archive)
                run = []
                with files.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for place, head, payload in read_records(stream):
                        kind, refers = head["WARC-Type"], head.get("X-Refers-To-Page-ID")
                        size, digest = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged record at {place} of {archive}")
                        run.append((head["X-URL-Key"], head["WARC-Date"], int(head["X-Page-ID"]), kind, refers and int(refers), size, digest, archive, place))
                run.sort(key=lambda capture: capture[:3])
                for start in range(0, len(run), 10_000):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, capture)) for capture in run[start : start + 10_000]], schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(part.split(" ")[0], kinds[part.split(" ")[1]]) for part in _INDEX.split(", ")])
    return archives.repartition(archives.count() or 1, "archive").mapInArrow(rows, _INDEX)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each capture.

    Each inner node keeps the loser of its match and passes the winner up. When the overall
    winner is taken, only the matches on its run's way to the top are played again.
    """
    width = max(1, len(runs))
    heads = [iter(run) for run in runs] or [iter(())]
    current = [next(head, None) for head in heads]

    def loses(one: int, other: int) -> bool:
        return current[one] is None or (current[other] is not None and current[other] < current[one])

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (other, one) if loses(one, other) else (one, other)
    winner = winners[1]
    while current[winner] is not None:
        yield current[winner]
        current[winner] = next(heads[winner], None)
        node = (winner + width) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page, over all partitions.

    ``runs`` are those of :func:`capture_runs`, stored.
    """
    keys = ["url_key", "captured", "page_id"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        captures = zip(*(table.column(key).to_pylist() for key in keys), range(table.num_rows))
        pieces: list[list[tuple]] = []
        for capture in captures:
            if not pieces or capture < pieces[-1][-1]:
                pieces.append([])
            pieces[-1].append(capture)
        order = pa.array([capture[-1] for capture in merge_runs(pieces)], pa.int64())
        yield from table.take(order).to_batches(10_000)

    kinds = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in runs.dtypes])
    tasks = max(runs.count() // CAPTURES_PER_TASK + 1, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return runs.repartitionByRange(tasks, *keys).mapInArrow(rows, _INDEX)


def archive_pages(pages: DataFrame, captured: str | None = None) -> DataFrame:
    """Write pages to WARC archives in the shared folder and index what the archives hold.

    ``pages`` has page_id, url and html; a null html is an empty payload and a null url an empty
    one. Returns one row per page, in the order of :func:`capture_index`: url_key, captured,
    page_id, record_type, refers_to, payload_bytes, payload_digest, archive and offset. An empty
    table gives no rows; page ids are taken as unique and not null; other columns are not read.
    """
    captured = captured or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = write_archives(pages, fresh_location(pages.sparkSession, "warc"), captured)
    return capture_index(stored(capture_runs(archives), "capture-runs"))
