"""Result store replacement rules, routing, JSON, landing and the state-partitioned layout."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from downpour.plans import distributions as dist
from downpour.plans import documents as docs
from downpour.plans import batch_job
from downpour.plans import rain_impact as ri
from downpour.sources import landing, result_store
from tests.fixtures import traffic_df, weather_df


@pytest.fixture(scope="module")
def batch(spark):
    t, w = traffic_df(spark), weather_df(spark)
    summary = ri.join_summary(ri.city_interval_join(t, w))
    return (
        docs.distribution_document(t, "2020-06-01T12:00:00"),
        docs.proportion_document(summary, "2020-06-01T12:00:00"),
        docs.city_document(summary, dist.city_volumes(t, w), "2020-06-01T12:00:00"),
    )


def _content(spark, root):
    return sorted((r.collection, r.analysis_type, r.city or "") for r in result_store.read_store(spark, root).collect())


def test_replace_by_type_never_by_city(spark, batch):
    root = tempfile.mkdtemp(prefix="store-") + "/results"
    result_store.store(docs.union_documents(*batch), root)
    assert len(_content(spark, root)) == 1 + 10 + 3
    result_store.store(docs.union_documents(batch[2].where(F.col("city") == "Miami")), root)
    content = _content(spark, root)
    assert [c for c in content if c[1] == "analyze_city"] == [("traffic_weather_analysis", "analyze_city", "Miami")]
    assert len([c for c in content if c[1] == "rain_severity_proportion"]) == 10
    assert len([c for c in content if c[1] == "traffic_types_distribution"]) == 1


def test_route_drops_empty_and_unknown_documents(spark, batch):
    union = docs.union_documents(*batch)
    empty = spark.createDataFrame([tuple([None] * len(docs.UNION_SCHEMA.fields))], docs.UNION_SCHEMA)
    unknown = docs.union_documents(spark.createDataFrame([("unknown_type", "x", "Houston")], "analysis_type string, analysis_timestamp string, city string"))
    routed = result_store.route(union.unionByName(empty).unionByName(unknown)).collect()
    assert len(routed) == 14 and {r.collection for r in routed} == {
        "traffic_distribution_analysis", "rain_proportion_analysis", "traffic_weather_analysis"}


def test_counts_limit_and_scan(spark, batch):
    root = tempfile.mkdtemp(prefix="store-") + "/results"
    result_store.store(docs.union_documents(*batch), root)
    counts = {r.collection: r.documents for r in result_store.counts(spark, root).collect()}
    assert counts == {None: 14, "traffic_distribution_analysis": 1, "rain_proportion_analysis": 10, "traffic_weather_analysis": 3}
    first = result_store.first_documents(spark, root, "rain_proportion_analysis", 4).collect()
    assert [(r.position, r.city) for r in first] == [(1, "Atlanta"), (2, "Boston"), (3, "Chicago"), (4, "Dallas")]
    assert len(result_store.first_documents(spark, root, "rain_proportion_analysis", None).collect()) == 10
    assert result_store.scan(spark, root, "no_such_collection").count() == 0
    assert result_store.collection_names(spark, root) == [
        "rain_proportion_analysis", "traffic_distribution_analysis", "traffic_weather_analysis"]


def test_json_keeps_nulls_and_round_trips(spark, batch):
    rows = docs.documents_json(*batch).collect()
    assert len(rows) == 14
    city = [json.loads(r.json) for r in rows if r.analysis_type == "analyze_city" and r.city == "Miami"][0]
    assert city["traffic_type_analysis"]["Accident"]["no_weather"] == {"avg_severity": None, "count": 0}
    assert city["traffic_events"] == 1
    dist_doc = [json.loads(r.json) for r in rows if r.city is None][0]
    assert dist_doc["type_distribution"]["None"] == 1 and "city" not in dist_doc


def test_union_keeps_every_document(spark, batch):
    union = docs.union_documents(*batch, batch[0])
    assert union.count() == 15
    row = union.where(F.col("analysis_type") == "traffic_types_distribution").first()
    assert row.including_no_weather is None and row.traffic_events is None


def test_land_if_absent_never_touches_an_existing_landing(spark):
    target = tempfile.mkdtemp(prefix="land-") + "/lines"
    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, " b "), ("f", 3, "")], "file_name string, line_no int, line string")
    assert landing.land_if_absent(spark, lines, target) is True
    assert landing.land_if_absent(spark, lines.where("line_no = 1"), target) is False
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("f", 1, "a"), ("f", 2, " b "), ("f", 3, "")]


@pytest.mark.parametrize("name", ["part-00000.parquet", "note.txt", "_SUCCESS", "deep/er/.hidden"])
def test_files_of_any_origin_are_left_alone(spark, tmp_path, name):
    there = tmp_path / "lines" / name
    there.parent.mkdir(parents=True)
    there.write_bytes(b"made by another tool")
    assert landing.land_if_absent(spark, spark.range(100), str(tmp_path / "lines")) is False
    assert [p for p in (tmp_path / "lines").rglob("*") if p.is_file()] == [there]
    assert there.read_bytes() == b"made by another tool"


def test_a_stopped_landing_is_repeated(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    target = str(tmp_path / "new" / "lines")
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(landing, "publish_folder", stop)
        landing.land_if_absent(spark, spark.range(100), target)
    assert not (tmp_path / "new" / "lines").exists()
    (tmp_path / "new" / "lines").mkdir()  # an empty folder is no landing
    assert landing.land_if_absent(spark, spark.range(100), target) is True
    assert spark.read.parquet(target).count() == 100


def test_a_landing_that_comes_second_changes_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "lines")
    landing.land_if_absent(spark, spark.range(3), target)
    monkeypatch.setattr(landing, "holds_files", lambda *_: False)  # the other landing came in between
    with pytest.raises(Exception, match="non empty"):
        landing.land_if_absent(spark, spark.range(100), target)
    assert spark.read.parquet(target).count() == 3


def test_replaced_documents_are_deleted_and_current_ones_stay(spark, batch, tmp_path, monkeypatch):
    root = str(tmp_path / "r")
    result_store.store(docs.union_documents(*batch), root)
    result_store.store(docs.union_documents(batch[2].where(F.col("city") == "Miami")), root)
    result_store.store(docs.union_documents(batch[0]), root)
    current = _content(spark, root)
    read = result_store.read_store(spark, root)
    assert result_store.held_documents(spark, root).count() == 14 + 1 + 1

    # A stop after the first deletion loses no current document, and the next call goes on.
    remove = result_store.remove_own_folder
    removed = []

    def stops(session, path):
        if removed:
            raise KeyboardInterrupt
        remove(session, path)
        removed.append(path)

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(result_store, "remove_own_folder", stops)
        result_store.remove_replaced(spark, root)
    assert len(removed) == 1 and _content(spark, root) == current
    own, others = result_store.remove_replaced(spark, root)
    assert len(own) == 1 and others == []
    assert result_store.remove_replaced(spark, root) == ([], [])
    assert result_store.held_documents(spark, root).count() == len(current) == read.count()
    assert _content(spark, root) == current


def test_replaced_documents_of_other_runs_are_only_named(spark, batch, tmp_path, monkeypatch):
    root = str(tmp_path / "r")
    result_store.store(docs.union_documents(batch[0]), root)
    monkeypatch.setattr(result_store, "_WRITTEN", set())  # as in a new process
    result_store.store(docs.union_documents(batch[0]), root)
    own, others = result_store.remove_replaced(spark, root)
    assert own == [] and len(others) == 1 and others[0].endswith("version=1")
    assert result_store.held_documents(spark, root).count() == 2


def test_documents_by_weather_keep_their_content(spark, tmp_path):
    table = spark.createDataFrame([("Miami", "Accident", "Fog", 3, 2.5)], "city string, type string, condition string, events long, avg_severity double")
    result_store.store(docs.weather_condition_document(table, "2020-01-01T00:00:00"), str(tmp_path / "r"))
    stored = result_store.read_store(spark, str(tmp_path / "r")).first()
    assert stored.weather_conditions["Fog"]["Accident"].asDict() == {"events": 3, "avg_severity": 2.5}


def test_a_named_type_without_documents_is_emptied(spark, batch, tmp_path):
    root = str(tmp_path / "r")
    result_store.store(docs.union_documents(*batch), root)
    before = _content(spark, root)
    result_store.store(docs.union_documents(batch[2]).limit(0), root, replaces=["analyze_city"])
    assert _content(spark, root) == [row for row in before if row[1] != "analyze_city"]


def test_state_partitioned_round_trip_with_null_state(spark):
    target = tempfile.mkdtemp(prefix="bystate-") + "/weather"
    w = weather_df(spark)
    landing.write_weather_by_state(w, target)
    landing.write_weather_by_state(w, target)  # writing twice equals writing once
    back = landing.read_by_state(spark, target)
    want = sorted((tuple(r) for r in w.select("type", "severity", "start_time_utc", "end_time_utc", "city", "state").collect()), key=str)
    assert sorted((tuple(r) for r in back.collect()), key=str) == want
    tx = back.where(F.col("state") == "TX")
    assert "PartitionFilters: [isnotnull(state" in tx._jdf.queryExecution().executedPlan().toString()
    assert tx.count() == 7


def test_batch_job_rerun_leaves_the_same_documents(spark):
    root = tempfile.mkdtemp(prefix="run-")
    t, w = traffic_df(spark), weather_df(spark)
    first = batch_job.run(spark, t, w, root)
    content = _content(spark, f"{root}/results")
    assert len(content) == 14
    assert first.impact.count() == 28
    batch_job.run(spark, t, w, root)
    assert _content(spark, f"{root}/results") == content


def test_command_line_prints_documents(spark, batch, capsys):
    from downpour.__main__ import main

    root = tempfile.mkdtemp(prefix="store-") + "/results"
    result_store.store(docs.union_documents(*batch), root)
    assert main(["results", root, "rain_proportion_analysis", "--limit", "2"]) == 0
    out = capsys.readouterr().out
    shown = [json.loads(line) for line in out.splitlines() if line.startswith("{")]
    assert len(shown) == 2 and all("including_no_weather" in doc and "type_distribution" not in doc for doc in shown)
    assert main(["results", root, "missing"]) == 1


def test_command_line_runs_a_job(sf0001, capsys):
    from downpour.__main__ import main

    assert main(["run", "city_volumes", sf0001, "--rows", "3"]) == 0
    assert "traffic_events" in capsys.readouterr().out
