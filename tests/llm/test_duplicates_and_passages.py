"""Duplicate removal and repeated passages against plain Python over small made-up documents."""

import collections
import itertools
import random
import re

import pytest

from downpour.llm import components as linked
from downpour.llm import near_duplicates as near_copies
from downpour.llm.exact_duplicates import exact_duplicates
from downpour.llm.near_duplicates import near_duplicates
from downpour.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, n int, component string, words int"


def _texts():
    """Invented texts: copies, near copies, shared passages, white space only, null and long ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    texts = [None, None, "", " \t\n", "one", "ONE", "one two", "one  two", "one two", "x " * 90, "x " * 200]
    for edits in (0, 0, 1, 2, 5, 20, 60):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(6):
        own = [word() for _ in range(rng.randint(0, 60))]
        texts.append("\n".join([" ".join(own), " ".join(base[20:70]), " ".join(own[::-1])]))
    texts.append(" ".join(word() for _ in range(30_000)))
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(number, text, "clash", 1, "clash", 2) for number, text in _texts()], SCHEMA)


def _by_id(frame):
    rows = frame.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates_group_equal_texts(docs):
    groups = collections.defaultdict(list)
    for number, text in _texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(number)
    found = _by_id(exact_duplicates(docs))
    for members in groups.values():
        for number in members:
            row = found.pop(number)
            assert (row.keep_id, row.group_size, row.kept) == (min(members), len(members), number == min(members))
    assert not found


def _shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(sets):
    """The smallest number that links between similar sets reach, by comparing all pairs."""
    group = {number: number for number in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {number: low if now == high else now for number, now in group.items()}
    return group


def test_near_duplicates_are_components_of_similar_documents(docs):
    sets = {number: _shingles(text) for number, text in _texts()}
    group = _groups(sets)
    found = _by_id(near_duplicates(docs))
    assert {n: (r.n_shingles, r.component_id, r.kept) for n, r in found.items()} == {
        number: (len(sets[number]), group[number], group[number] == number) for number in sets
    }


def test_near_duplicates_among_many_pages_of_one_template(spark, monkeypatch):
    """Invented pages: all are 0.70 alike, and each has one partner that is just above 0.75."""
    monkeypatch.setattr("downpour.llm.near_duplicates.BLOCK", 100)
    template = [f"t{i}" for i in range(250)]
    texts = {
        number: " ".join([*template, *(f"p{number // 2}.{i}" for i in range(9)), *(f"o{number}.{i}" for i in range(41))])
        for number in range(600)
    }
    group = _groups({number: _shingles(text) for number, text in texts.items()})
    assert group == {number: number // 2 * 2 for number in texts}
    found = _by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {number: row.component_id for number, row in found.items()} == group


def test_splitting_a_large_family_loses_no_similar_pair(spark):
    """Invented pages of one template with own parts of any length, some of them taken from other pages."""
    rng = random.Random(3)
    template = [f"t{i}" for i in range(120)]
    pages = []
    for number in range(160):
        own = [f"o{number}.{i}" for i in range(rng.randint(10, 60))]
        if number % 3:
            other = rng.choice(pages)[120:]
            own[: len(other)] = other[: rng.randint(0, len(other))]
        pages.append(template + own)
    texts = {number: " ".join(words) for number, words in enumerate(pages)}
    sets = {number: _shingles(text) for number, text in texts.items()}
    similar = {
        (a, b) for a, b in itertools.combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    # As if the smallest page had been compared with all, which is what comes before the split.
    smallest = min(sets, key=lambda number: len(sets[number]))
    joined = {b if a == smallest else a for a, b in similar if smallest in (a, b)} | {smallest}
    rows = [(1, number, len(sets[number]), 0, True, -1 if number in joined else number) for number in sets]
    families = spark.createDataFrame(rows, "key long, id long, n long, central long, family boolean, component long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_copies, "BLOCK", 50)
        groups = near_copies._split(families, spark.createDataFrame(list(texts.items()), "id long, text string"), 5, 75)
        met = collections.defaultdict(set)
        for row in groups.collect():
            met[row.id].add(row.key)
    apart = {(a, b) for a, b in similar if not (a in joined and b in joined)}
    assert apart and all(met[a] & met[b] for a, b in apart)


def test_components_of_stars_need_no_pass_and_those_of_paths_are_found(spark, monkeypatch):
    passes = []
    stored = linked.stored
    monkeypatch.setattr(linked, "stored", lambda frame, name: passes.append(name) or stored(frame, name))
    find = lambda links: sorted(map(tuple, linked.components(spark.createDataFrame(links, "low long, high long")).collect()))
    assert find([(1, 5), (1, 7), (2, 3)]) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert find([]) == [] and not passes
    path = [8, 3, 9, 1, 12, 4, 10, 2]
    assert find([tuple(sorted(pair)) for pair in zip(path, path[1:])] + [(5, 6), (5, 6)]) == sorted(
        [(node, 1) for node in path] + [(5, 5), (6, 5)]
    )


def test_every_word_of_a_repeated_window_goes(docs):
    words = {number: (text or "").encode().split() for number, text in _texts()}
    times = collections.Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = _by_id(remove_repeated_passages(docs))
    for number, own in words.items():
        gone = {j for i in range(len(own) - 34) if times[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(word for i, word in enumerate(own) if i not in gone).decode()
        assert (found[number].n_words, found[number].n_removed, found[number].text) == (len(own), len(gone), kept)
    assert sum(row.n_removed for row in found.values()) > 300


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
