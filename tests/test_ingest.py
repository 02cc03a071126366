"""Continuous ingest of files, on small made-up deliveries."""

from __future__ import annotations

from downpour.streaming import ingest

HEADER = "EventId,Type,Severity,StartTime(UTC),EndTime(UTC),City,State"


def _deliver(folder, names):
    folder.mkdir(exist_ok=True)
    for name in names:
        lines = [HEADER, f"T-{name},Accident,2,2020-06-01 10:30:00,,Houston,TX", f"T-{name},Accident,x,,,Houston,TX"]
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")


def test_lines_of_whole_files(spark, tmp_path):
    texts = {"none": "", "break": "\n", "open": "a\n\nb", "closed": "a\r\nb\n", "blank": "a\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = spark.read.text(str(tmp_path), wholetext=True).select("value", "_metadata")
    lines = ingest.file_lines(files, str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == [
        ("blank", 1, "a"), ("blank", 2, ""), ("break", 1, ""), ("closed", 1, "a"), ("closed", 2, "b"),
        ("open", 1, "a"), ("open", 2, ""), ("open", 3, "b"),
    ]
    # Each line must be made without its whole file at hand, or the time grows with the square of a file's size.
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_small_files_share_batches_and_large_ones_do_not(spark, tmp_path):
    def run(output, **limit):
        ingest.start_csv_ingest(spark, str(tmp_path / "in"), str(output), f"{output}-progress", **limit).awaitTermination()
        typed, rejected = (frame.select("file_name", "line_no").collect() for frame in ingest.read_csv_ingest(spark, str(output)))
        names = sorted(path.stem for path in (tmp_path / "in").iterdir())
        assert sorted(map(tuple, typed)) == [(f"{name}.csv", 2) for name in names]
        assert sorted(map(tuple, rejected)) == [(f"{name}.csv", 3) for name in names]
        return len(list((output / "typed").glob("batch_id=*")))

    _deliver(tmp_path / "in", [f"a{i:03d}" for i in range(120)])
    assert run(tmp_path / "out") == 1
    _deliver(tmp_path / "in", ["b1", "b2"])
    assert run(tmp_path / "out") == 2
    _deliver(tmp_path / "few", ["c1", "c2", "c3"])
    ingest.start_csv_ingest(spark, str(tmp_path / "few"), str(tmp_path / "each"), str(tmp_path / "p"), max_bytes_per_trigger=1).awaitTermination()
    assert len(list((tmp_path / "each" / "typed").glob("batch_id=*"))) == 3
