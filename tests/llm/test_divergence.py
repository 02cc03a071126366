"""Differences between sources against plain Python over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from downpour.llm import divergence
from downpour.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, place int, n int"


def _documents(sources):
    """Invented documents: rare and common terms, null and empty values, and one very long text."""
    rng = random.Random(sources)
    terms = ["".join(rng.choice("abcdEFé日😀") for _ in range(rng.randint(1, 4))) for _ in range(250)]
    rows = [(None, None, None), ("", "xx", "only"), ("12 34", "xx", "other"), (" ".join(rng.choices(terms, k=60_000)), "en", "s1"), ("word", None, "")]
    for number in range(420):
        lang = rng.choice(["en", "en", "fr", ""])
        few = rng.sample(terms, 20)
        text = rng.choice([" ", "-", "7\n"]).join(rng.choices(few, k=rng.randint(0, 60)))
        rows.append((text, lang, f"s{int(rng.random() ** 2 * sources)}"))
    return [(*row, "clash", 1, 2) for row in rows + rows[:20]]


def _expected(rows, least, top):
    groups, having, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = Counter(re.sub("[A-Z]", lambda one: one[0].lower(), term) for term in found)
        groups[lang or "", source or ""].update(terms)
        totals[lang or ""].update(terms)
        having[lang or ""].update(terms.keys())
    kept = {lang: [term for term, n in counts.items() if n >= least] for lang, counts in having.items()}

    def shares(counts, lang):
        total = sum(counts[term] for term in kept[lang])
        return {term: 1 + 1_000_000_000 * (counts[term] + 5) // (total + 5 * len(kept[lang])) for term in kept[lang]}

    share = {group: shares(counts, group[0]) for group, counts in groups.items()}
    for (lang, source), own in share.items():
        whole = shares(totals[lang], lang)
        parts = {
            "pair": [(other, sum(abs(own[t] - share[lang, other][t]) for t in own)) for one, other in groups if one == lang and other != source],
            "term": [(t, own[t] - whole[t]) for t in own if groups[lang, source][t] and own[t] > whole[t]],
        }
        for part, items in parts.items():
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            for rank, (item, value) in enumerate(items[: top if part == "term" else None], 1):
                yield lang, source, part, item, value, rank


@pytest.mark.parametrize("sources, least, block", [(5, 30, 256), (90, 8, 32), (40, 500, 256)])
def test_all_pairs_and_terms(spark, monkeypatch, sources, least, block):
    monkeypatch.setattr(divergence, "_SOURCES", block)
    monkeypatch.setattr(divergence, "_TERMS", 60)
    monkeypatch.setattr(divergence, "_COUNTED", 100)
    rows = _documents(sources)
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=least, top_terms=7).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, least, 7))


def test_an_empty_table_gives_an_empty_result(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
