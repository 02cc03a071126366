"""Reading tar.gz exports inside Spark tasks, against Python's tarfile on made-up archives."""

from __future__ import annotations

import gzip
import io
import random
import tarfile

from downpour.sources import archives
from downpour.sources.tables import read_table


def _archive(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _frame(spark, items):
    return spark.createDataFrame([(p, c) for p, c in items], "path string, content binary")


def test_manifest_and_ingest_on_made_up_archives(spark):
    # Made-up exports: one good archive with a folder, a note and two CSV members of different
    # column orders; one empty archive; one truncated download.
    traffic = b"EventId,Type,Severity,Description,StartTime(UTC),EndTime(UTC),City,State\n" \
              b'T-1,Accident,2,"Crash, two cars",2020-01-01 10:00:00,2020-01-01 11:00:00,Houston,TX\n' \
              b"\n" \
              b"T-2,Congestion,0,,2020-01-02 10:00:00,,Miami,FL\n"
    weather = b"City,State,EventId,Type,Severity,StartTime(UTC),EndTime(UTC)\r\nHouston,TX,W-1,Rain,Light,2020-01-01 09:00:00,2020-01-01 12:00:00\r\n"
    good = _archive([("exp", None), ("exp/traffic.csv", traffic), ("exp/note.txt", b"hello"), ("exp/weather.csv", weather)])
    empty = _archive([])
    truncated = good[: len(good) // 2]
    df = _frame(spark, [("good.tar.gz", good), ("empty.tar.gz", empty), ("bad.tar.gz", truncated)])
    manifest = {r.path: (r.readable, r.member_count, r.file_count) for r in archives.manifest(df).collect()}
    assert manifest == {"good.tar.gz": (True, 4, 3), "empty.tar.gz": (True, 0, 0), "bad.tar.gz": (False, None, None)}
    records, unreadable = archives.ingest(df)
    rows = sorted((tuple(r) for r in records.collect()), key=str)
    assert [r.path for r in unreadable.collect()] == ["bad.tar.gz"]
    assert len(rows) == 3
    by_id = {r[4]: r for r in rows}
    assert by_id["T-1"][3] == "traffic" and by_id["T-1"][5] == "Accident" and by_id["T-1"][6] == "2"
    assert by_id["T-2"][2] == 4 and by_id["T-2"][8] is None
    assert by_id["W-1"][3] == "weather" and by_id["W-1"][9] == "Houston" and by_id["W-1"][1] == "exp/weather.csv"


def test_manifest_matches_tarfile_on_the_tables(spark, sf001):
    df = read_table(spark, sf001, "event_archives")
    expected = {}
    for r in df.collect():
        try:
            with tarfile.open(fileobj=io.BytesIO(bytes(r.content)), mode="r:gz") as tar:
                members = tar.getmembers()
                for m in members:
                    if m.isfile():
                        tar.extractfile(m).read()
                expected[r.path] = (True, len(members), sum(m.isfile() for m in members))
        except (tarfile.TarError, EOFError, OSError):
            expected[r.path] = (False, None, None)
    got = {r.path: (r.readable, r.member_count, r.file_count) for r in archives.manifest(df).collect()}
    assert got == expected


def _damaged(good: bytes) -> dict[str, bytes]:
    """Deliberately damaged copies of an archive, made up for the test."""
    rng = random.Random(5)
    tar = gzip.decompress(good)
    damaged = {"headless.tar.gz": gzip.compress(tar[:512] + b"x" * 512 + tar[1024:]), "text.tar.gz": b"not an archive", "nothing.tar.gz": b""}
    for number in range(25):
        place = rng.randrange(20, len(good))
        flipped = bytearray(good)
        flipped[place] ^= 1 << rng.randrange(8)
        damaged[f"flipped-{number}.tar.gz"] = bytes(flipped)
        damaged[f"cut-{number}.tar.gz"] = good[: place]
        damaged[f"block-{number}.tar.gz"] = good[:place] + rng.randbytes(40) + good[place + 40 :]
    return damaged


def test_damaged_archives_are_reported_and_add_no_rows(spark, tmp_path):
    header = b"EventId,Type,Severity,Description,StartTime(UTC),EndTime(UTC),City,State\n"
    lines = b"".join(b"T-%d,Accident,2,note %d,2020-01-01 10:00:00,,Houston,TX\n" % (i, i * i) for i in range(3000))
    good = _archive([("exp", None), ("exp/a.csv", header + lines), ("exp/b.csv", header + lines[:4000])])
    archived = _damaged(good) | {"good+1 .tar.gz": good}
    for name, content in archived.items():
        (tmp_path / name).write_bytes(content)
    by_path = archives.list_archives(spark, [str(tmp_path)])
    for frame in (_frame(spark, archived.items()), by_path):
        manifest = {row.path.rsplit("/", 1)[-1]: (row.readable, row.member_count, row.file_count) for row in archives.manifest(frame).collect()}
        assert manifest == {name: (True, 3, 2) if name.startswith("good") else (False, None, None) for name in archived}
        records, unreadable = archives.ingest(frame)
        assert unreadable.count() == len(archived) - 1
        assert {row.path.rsplit("/", 1)[-1] for row in records.select("path").distinct().collect()} == {"good+1 .tar.gz"}
        assert records.where("member = 'exp/a.csv'").count() == 3000
