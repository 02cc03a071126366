"""Quality rules against plain Python over small made-up documents."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from downpour.llm.line_quality import judge_lines, without_lines

SCHEMA = "doc_id long, text string, source string, id string, host int, row int, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents():
    """Invented texts of three hosts: menus, copies, repetition, null, empty and very long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghé😀#|") for _ in range(rng.randint(1, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    menu = ["Home | News | 12 pages", "About\tus " + line(40)]
    copied = "\n".join(line(12) for _ in range(9))
    rows = [(None, "a"), ("", "a"), (" \n\v\n ", "a"), ("x " * 80, "a"), ("a b c " * 30, None), (line(40_000), "b")]
    for number in range(30):
        own = [line(rng.randint(0, 9)) for _ in range(rng.randint(1, 18))]
        rows.append(("\n".join([menu[0].replace("12", str(number)), *own, own[0], menu[1].upper()]), "a" if number % 3 else "b"))
    rows += [(copied, "c")] * 14 + [("\r\n".join([line(60), "last", "last"]), None)]
    return [(number, text, host, "clash", 1, 2, "clash") for number, (text, host) in enumerate(rows)]


def _key(host, line):
    return host, re.sub(r"[\x20\x09-\x0D]", "", re.sub("[0-9]", "0", line.lower()))


def _expected(rows, documents, share):
    having, hosts = collections.defaultdict(list), collections.Counter(row[2] for row in rows)
    for number, text, host, *_ in rows:
        for key in {_key(host, line) for line in (text or "").split("\n") if WORD.search(line)}:
            having[key].append(number)
    for number, text, host, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        common = [
            i for i, line in enumerate(text.split("\n"))
            if len(ids := having.get(_key(host, line), ())) > max(documents, share * hosts[host]) and min(ids) != number
        ]
        gone = sum(len(WORD.findall(text.split("\n")[i])) for i in common)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        left = len(words) - gone
        yield number, (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            gone, common, failed, not failed and left >= 50 and left >= 0.5 * len(words),
        )


@pytest.mark.parametrize("documents, share", [(10, 0.001), (5, 0.7)])
def test_figures_common_lines_and_verdicts(spark, documents, share):
    rows = _documents()
    expected = dict(_expected(rows, documents, share))
    found = judge_lines(spark.createDataFrame(rows, SCHEMA), common_documents=documents, common_share=share).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected
    assert len(found) == len(rows)
    assert any(common for *_, common, _, _ in expected.values())
    # One of the fourteen copies survives.
    assert [number for number in range(36, 50) if expected[number][-1]] == [36]


def test_repeated_rows_stay_and_an_empty_table_gives_an_empty_result(spark):
    rows = _documents()[6:9]
    assert judge_lines(spark.createDataFrame(rows + rows, SCHEMA)).count() == 6
    assert judge_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lines_are_removed_by_number(spark):
    text = spark.createDataFrame([("a\nb\n\nc", [0, 2])], "text string, numbers array<int>")
    assert text.select(without_lines(F.col("text"), F.col("numbers"))).first()[0] == "b\nc"
