"""Replacing a table in one step, and merging deliveries into it."""

from __future__ import annotations

import pytest

from downpour.jobs.sources import merge_deliveries
from downpour.sources import versioned_table
from downpour.sources.versioned_table import read_state, replace_state


def test_a_stop_leaves_the_old_table(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    root = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_state(spark, root)
    replace_state(spark.range(5), root)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(versioned_table, "publish_folder", stop)
        replace_state(read_state(spark, root).where("id > 2"), root)
    assert read_state(spark, root).count() == 5
    replace_state(read_state(spark, root).where("id > 2"), root)
    assert read_state(spark, root).count() == 2


def test_merging_a_delivery_twice_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    replace_state(spark.createDataFrame([("a", 1), ("b", None)], "event_id string, severity int"), root)
    delivered = spark.createDataFrame([("f", 2, "b", 7), ("f", 3, "b", None), ("e", 9, "c", 4), ("e", 8, "c", 5)],
                                      "file_name string, line_no int, event_id string, severity int")
    for _ in range(2):
        rows = merge_deliveries(spark, root, delivered, ["severity"]).collect()
        assert sorted(map(tuple, rows)) == [("a", 1, "base"), ("b", None, "delivery"), ("c", 4, "delivery")]
