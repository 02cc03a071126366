"""Raw files to stored documents, on small made-up files."""

from __future__ import annotations

import io
import tarfile

import pytest

from downpour.plans import documents as docs
from downpour.plans import refresh
from downpour.sources import delimited, result_store

TRAFFIC = "EventId,Type,Severity,Description,StartTime(UTC),EndTime(UTC),City,State"
WEATHER = "City,State,EventId,Type,Severity,StartTime(UTC),EndTime(UTC)"


def _write(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def _archive(path, **members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with tarfile.open(path, "w:gz") as tar:
        for name, lines in members.items():
            data = "\n".join(lines).encode()
            info = tarfile.TarInfo(f"export/{name}.csv")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_lines_keep_their_numbers_in_files_read_in_blocks(spark, tmp_path):
    written = {}
    for name, count, end in (("a b+c%20.csv", 5000, "\n"), ("sub/é.csv", 900, "\r\n"), ("one.csv", 1, "")):
        lines = [f"{name} {'x' * (i % 90)}{i}" if i % 7 else "" for i in range(1, count + 1)]
        _write(tmp_path / "f" / name, *lines, end=end)
        written |= {(name, i): line for i, line in enumerate(lines, 1) if end or line}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = delimited.read_lines(spark, [str(tmp_path / "f")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(row.file_name.partition("/f/")[2], row.line_no): row.line for row in found} == written
    assert len(found) == len(written)


@pytest.fixture
def files(tmp_path):
    raw = tmp_path / "raw"
    _write(raw / "log" / "traffic.csv", TRAFFIC,
           "T-1,Accident,1,log,2020-06-01 10:30:00,,Houston,TX", "T-2,Accident,2,log,2020-06-01 10:30:00,,Houston,TX",
           "T-3,Accident,3,log,2020-06-01 12:30:00,,Houston,TX", ",Accident,3,no id,2020-06-01 12:30:00,,Houston,TX")
    _write(raw / "log" / "weather.csv", WEATHER, "Houston,TX,W-1,Rain,Light,2020-06-01 10:00:00,2020-06-01 11:00:00",
           "Houston,TX,W-2,Snow,UNK,2020-06-01 12:00:00,2020-06-01 13:00:00")
    _archive(raw / "archived" / "a.tar.gz",
             traffic=[TRAFFIC, "T-2,Accident,4,archived,2020-06-01 10:45:00,,Houston,TX", "T-1,Event,0,archived,,,Miami,FL", "T-9,Event,x,bad,,,Miami,FL"],
             weather=[WEATHER, "Houston,TX,W-2,Rain,any text,2020-06-01 12:00:00,2020-06-01 13:00:00"])
    _write(raw / "archived" / "broken.tar.gz", "no archive")
    _write(raw / "delivered" / "1.csv", TRAFFIC, "T-1,Accident,3,first,2020-06-01 09:00:00,,Houston,TX", "T-1,Accident,2,second,2020-06-01 09:00:00,,Houston,TX",
           "T-1,Accident,4,bad time,2020-06-31 09:00:00,,Houston,TX", "", "short,line")
    _write(raw / "delivered" / "0.csv", TRAFFIC, "T-1,Accident,4,earlier file,2020-06-01 09:00:00,,Houston,TX")
    return {"logs": [f"{raw}/log/weather.csv", f"{raw}/log/traffic.csv"], "archived": [f"{raw}/archived"], "deliveries": [f"{raw}/delivered"]}


def _houston(done):
    rows = {row.type: row for row in refresh.city_table(done.store).where("city = 'Houston'").collect()}
    assert len(rows) == 7
    accident = rows["Accident"]
    return accident.dry_count, accident.dry_avg, accident.rain_count, accident.rain_avg, accident.severity_difference


def test_the_best_record_of_each_event_counts(spark, files, tmp_path):
    done = refresh.refresh(spark, str(tmp_path / "run"), **files)
    # T-1 as delivered last (2, dry), T-2 as archived (4, in rain), T-3 from the log, where W-2 is rain only by the archive.
    assert _houston(done) == (1, 2.0, 2, 3.5, 1.5)
    assert {(row.file_name.rsplit("/", 1)[-1], row.line_no, row.reason) for row in done.rejected.collect()} == {
        ("traffic.csv", 5, "no_event_id"), ("a.tar.gz", 4, "bad_severity"), ("1.csv", 4, "bad_time"), ("1.csv", 6, "field_count"),
    }
    assert [row.path.rsplit("/", 1)[-1] for row in done.unreadable.collect()] == ["broken.tar.gz"]
    assert {row.analysis_type for row in done.store.collect()} == {docs.DISTRIBUTION, docs.PROPORTION, docs.CITY}


def test_a_run_after_a_stop_leaves_the_same_documents(spark, files, tmp_path, monkeypatch):
    def stop(*_, **__):
        raise KeyboardInterrupt

    root = str(tmp_path / "run")
    shown = lambda done: sorted(done.store.drop("analysis_timestamp").toJSON().collect())
    first = shown(refresh.refresh(spark, root, **files))
    for module, name in ((refresh, "merge_events"), (result_store, "store")):
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(module, name, stop)
            refresh.refresh(spark, root, **files)
    other_order = {name: paths[::-1] for name, paths in reversed(files.items())}
    assert shown(refresh.refresh(spark, root, **other_order)) == first


def test_lines_are_joined_to_their_headers_without_a_shuffle(spark, tmp_path):
    lines = [f"T-{i * 7919 % 1_000_003},Accident,{i % 5},text {i * i},2020-06-01 10:30:00,,Houston,TX" for i in range(20_000)]
    _write(tmp_path / "log" / "traffic.csv", TRAFFIC, *lines, "short,line")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        records, _ = refresh.read_records(spark, [str(tmp_path / "log")], [], [])
        plan = records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan
    assert records.count() == 20_001
    # Records that count are not kept twice, as fields and as text.
    assert [row.line for row in records.where("line is not null").collect()] == ["short,line"]
