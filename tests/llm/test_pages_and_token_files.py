"""WARC archives, URL verdicts and token files over small made-up inputs."""

import hashlib
import random
import re

import numpy as np
import pytest

from downpour.llm.jobs import page_outcomes
from downpour.llm.token_files import count_tokens
from downpour.llm.url_reputation import judge_urls
from downpour.llm.web_archive import archive_pages, merge_runs

SCHEMA = "page_id long, url string, html string, host string, path string, archive string"


def _pages(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges_runs(count):
    rng = random.Random(count)
    runs = [sorted((rng.randrange(9), number, i) for i in range(rng.randrange(12))) for number in range(count)]
    assert list(merge_runs(runs)) == sorted(capture for run in runs for capture in run)


def test_pages_survive_the_archives_in_url_order(spark):
    long = "é" * 60
    rows = [(5, "http://b.org/x", long), (3, "http://a.org/y?q#f", long), (4, None, "short"), (2, "no scheme", "short"), (1, "http://b.org/\r\nz", None), (6, "", "")]
    found = archive_pages(_pages(spark, rows), "2020-01-01T00:00:00Z").collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    for page_id, _, html in rows:
        row = next(r for r in found if r.page_id == page_id)
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id == 5 else ("response", None))
    assert archive_pages(_pages(spark, [])).collect() == []


def test_the_longest_rule_or_else_the_host_decides(spark):
    rules = [("org/", "allow"), ("a.org/x", "block"), ("a.org/x/y", "allow")]
    outcomes = [("http://bad.net/1", False)] * 60 + [("http://good.net/1", True)] * 60 + [("http://good.net/1", None)]
    urls = {1: "http://A.org/x", 2: "http://sub.a.org/x/y?q", 3: "http://b.org", 4: "http://bad.net/z", 5: "http://good.net", 6: None, 7: "a.org/x", 8: "http://aa.org/x"}
    pages = _pages(spark, [(number, url, None) for number, url in urls.items()])
    found = judge_urls(pages, rules, spark.createDataFrame(outcomes, "url string, good boolean")).collect()
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found} == {
        1: ("a.org", "/x", "a.org/x", "block"), 2: ("sub.a.org", "/x/y", "a.org/x/y", "allow"), 3: ("b.org", "", None, "allow"),
        4: ("bad.net", "/z", None, "block"), 5: ("good.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("aa.org", "/x", "org/", "allow"),
    }


@pytest.mark.parametrize("others", [0, 40])
def test_one_bad_host_does_not_decide_for_others(spark, others):
    outcomes = [("http://bad.co.uk/1", False)] * 80 + [("http://10.0.0.7:80/", False)] * 30 + [(f"http://h{i}.net/", True) for i in range(others)]
    hosts = ["bad.co.uk", "www.bad.co.uk", "unrelated.co.uk", "fine.uk", "new.org", "10.0.0.7:80", "10.0.0.8"]
    found = judge_urls(_pages(spark, [(i, f"http://{host}/x", None) for i, host in enumerate(hosts)]), [], spark.createDataFrame(outcomes, "url string, good boolean"))
    assert {row.host for row in found.collect() if row.verdict == "block"} == {"bad.co.uk", "10.0.0.7:80"}


def test_many_bad_hosts_decide_for_a_new_one(spark):
    outcomes = [(f"http://farm{i}.spam.com/{page}", False) for i in range(60) for page in range(5)] + [(f"http://h{i}.fine.org/{page}", page != 0) for i in range(60) for page in range(5)]
    pages = _pages(spark, [(1, "http://new.spam.com/", None), (2, "http://new.fine.org/", None), (3, "http://other.com", None)])
    found = {row.page_id: row.verdict for row in judge_urls(pages, [], spark.createDataFrame(outcomes, "url string, good boolean")).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow"}


def test_documents_are_counted_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    expected = {}
    for number in range(5):
        tokens = rng.integers(0, 6, 40 * number)
        (tmp_path / f"{number}.tokens").write_bytes(tokens.astype("<u2").tobytes())
        parts = "".join(map(str, tokens)).split("5")
        lengths = [len(part) for part in parts[:-1]] + ([len(parts[-1])] if parts[-1] else [])
        expected |= {(number, place): length for place, length in enumerate(lengths)}
    rows = count_tokens(spark, str(tmp_path), 5, block_tokens=7).collect()
    assert {(int(row.path.rpartition("/")[2][0]), row.document): row.n_tokens for row in rows} == expected


def test_every_page_of_a_labelled_document_has_an_outcome(spark, sf001):
    labelled = {row.doc_id for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    urls = [row.url for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    expected = sorted(url for url in urls if int(re.search(r"://[^/]*/\w+/(\d+)", url)[1]) in labelled)
    assert any(url.endswith(".html") for url in expected) and any(url.endswith("/") for url in expected)
    assert sorted(row.url for row in page_outcomes(spark, sf001).collect()) == expected
