"""Spelling variants against a comparison of all pairs of small made-up words."""

import itertools
import random
import re
from collections import Counter

import pytest

from downpour.llm import spelling
from downpour.llm.spelling import group_spellings, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _vocabulary(letters, lengths, count, seed):
    """Invented words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(count)}
    return {word: rng.choice([3, 3, 4, 6, 7, 12, 13, 50, 400]) for word in words}


def _expected(counts):
    near = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


@pytest.mark.parametrize("letters, lengths, count", [("ab", range(5, 9), 400), ("abcéÿ", range(5, 8), 1500), ("aø😀", range(1, 7), 500)])
def test_forms_and_roots_equal_those_of_all_pairs(spark, monkeypatch, letters, lengths, count):
    monkeypatch.setattr(spelling, "_WORDS", 40)
    counts = _vocabulary(letters, lengths, count, seed=len(letters))
    counts |= {"z" * 3000: 5, "z" * 2999: 20, "z" * 2999 + "y": 9}
    rows = [(word, n, "clash", "clash") for word, n in counts.items()]
    found = group_spellings(spark.createDataFrame(rows, "word string, n int, form string, half string")).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(counts))


def test_words_are_counted_in_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_COUNTED", 3)
    texts = [None, "", "Straße straße, STRAßE! Éclair éclair", "×÷×÷× ×÷×÷× ×÷×÷×", "word_sword sword's Sword", "日本éclair日本 éclair", "tiny tiny tiny", "q" * 90_000] + ["long " * 3 + "longer " * 50_000]
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda found: found[0].lower(), run) for run in runs)
    expected = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    found = word_counts(spark.createDataFrame([(text, "clash") for text in texts], "text string, word string"))
    assert {row.word: row.n for row in found.collect()} == expected
    assert {"straße", "sword", "éclair", "×÷×÷×"} <= expected.keys()


def test_odd_words_and_empty_tables(spark):
    rows = [(None, 3), ("", 4), ("alone", 5), ("words", None)]
    found = group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(row) for row in found] == [("alone", None, "alone", 5, 0, None)]
    assert group_spellings(word_counts(spark.createDataFrame([], "text string"))).collect() == []
