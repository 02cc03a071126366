"""Decontamination, quality, licences and word pieces over small made-up documents."""

import os
import random
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from downpour.llm.decontamination import ItemIndex, benchmark_overlaps
from downpour.llm.jobs import tokenizer_file
from downpour.llm.lexicon import Lexicon, compile_lexicon
from downpour.llm.licenses import HEADERS, full_texts, scan_licenses
from downpour.llm.quality import classify_quality
from downpour.llm.word_pieces import WordPieces, decode_ids, encode_texts, frequent_words

SCHEMA = "doc_id long, text string, source string, lang string, path string, id string, ids int, label int"


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1, 2) for row in rows], SCHEMA)


def test_benchmark_items_are_found_with_few_edits_and_only_then(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(1, " ".join(word() for _ in range(40))), (2, " ".join(word() for _ in range(15))), (3, "tiny item"), (4, None), (5, "")]
    noise = lambda count: " ".join(word() for _ in range(count))
    edited = items[0][1].split()
    for place in (4, 13, 22, 31):
        edited[place] = "edited"
    far = [w if i % 2 else "other" for i, w in enumerate(items[0][1].split())]
    texts = {
        1: f"{noise(50)} {items[0][1].upper()} {noise(9)}", 2: f"{noise(7)} {' '.join(edited)}", 3: " ".join(far), 4: items[1][1],
        5: f"{noise(3)}\ntiny   item", 6: noise(5000), 7: None, 8: "", 9: "tiny", 10: f"{noise(401)} {items[1][1]} {noise(2)} {items[0][1]}",
    }
    docs = _frame(spark, [(number, text, None, None, None) for number, text in texts.items()])
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found.collect()) == [
        (1, 1, 0), (2, 1, 4), (4, 2, 0), (5, 3, 0), (10, 1, 0), (10, 2, 0),
    ]
    assert benchmark_overlaps(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).collect() == []


@pytest.mark.parametrize("size", range(5, 15))
def test_short_items_are_found_with_all_edits_allowed(size):
    rng = np.random.default_rng(size)
    items = [(number, rng.integers(1, 1 << 62, size, np.uint64)) for number in range(300)]
    index = ItemIndex(items, 0.2)
    texts = []
    for _, item in items:
        edited = item.copy()
        edited[rng.choice(size, size // 5, replace=False)] = rng.integers(1, 1 << 62, size // 5, np.uint64)
        texts.append(np.concatenate([rng.integers(1, 1 << 62, rng.integers(1, 9), np.uint64), edited, np.zeros(1, np.uint64)]))
    begins = np.cumsum([0, *map(len, texts)])
    starts = [np.arange(low, high - 1, 4) for low, high in zip(begins, begins[1:])]
    found = index.candidates(np.concatenate(texts), np.concatenate(starts), np.repeat(np.arange(300), [len(each) for each in starts]))
    assert {(number, number) for number in range(300)} <= {(text, number) for text, number, _ in found.tolist()}


def test_edits_of_items_equal_a_plain_comparison():
    rng = np.random.default_rng(5)
    items = [(number, rng.integers(1, 5, size).astype(np.uint64)) for number, size in enumerate((1, 4, 9, 30, 200))]
    words = np.concatenate([rng.integers(1, 5, 300).astype(np.uint64), items[3][1], items[4][1][10:]])
    numbers = np.repeat(np.arange(5), 12)
    lows = rng.integers(0, len(words) - 1, 60)
    lows[36:40], lows[48:52] = 297, 325
    highs = np.minimum(lows + rng.integers(1, 260, 60), len(words))
    index = ItemIndex(items, 0.5)

    def fewest(item, region):
        row = [0] * (len(region) + 1)
        for step, word in enumerate(item, 1):
            last, row = row, [step]
            for place, other in enumerate(region):
                row.append(min(last[place + 1] + 1, row[-1] + 1, last[place] + (word != other)))
        return min(row)

    expected = [
        min(fewest(items[n][1].tolist(), words[low:high].tolist()), len(items[n][1]) // 2 + 1)
        for n, low, high in zip(numbers, lows, highs)
    ]
    assert index.edits(numbers, words, lows, highs).tolist() == expected


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality = 1 and toxic = 0 as good")
    found = {row.doc_id: row.kept for row in classify_quality(docs, labels.where("doc_id % 4 != 0")).collect()}
    assert len(found) == docs.count()
    held_out = labels.where("doc_id % 4 = 0 and good is not null").collect()
    assert np.mean([found[row.doc_id] == row.good for row in held_out]) >= 0.85


def test_quality_without_labels_keeps_all(spark):
    docs = _frame(spark, [(1, None, None, "en", None), (2, "", "a", None, None), (3, "some words", "a", "en", None)])
    rows = classify_quality(docs, spark.createDataFrame([(9, None)], "doc_id long, good boolean")).collect()
    assert sorted((row.doc_id, row.kept) for row in rows) == [(1, True), (2, True), (3, True)]


def test_licences_are_own_or_of_the_nearest_directory(spark):
    rows = [
        (1, "code\nReleased under the MIT License.\nmore code of this file", None, None, "a/b/x.py"), (2, "plain words", None, None, "a/b/y.py"),
        (3, "Licensed under the Apache License, Version 2.0.", None, None, "a/LICENSE"), (4, "plain", None, None, "a/b/c/z.py"),
        (5, "All rights reserved.", None, None, "a/b/c/d/COPYING.txt"), (6, None, None, None, "a/b/c/d/e/f.py"), (7, "", None, None, None),
        (8, "the license of a version is under work", None, None, "other/q.py"),
    ]
    found = {row.doc_id: (row.license, row.license_directory) for row in scan_licenses(_frame(spark, rows)).collect()}
    assert found == {
        1: ("MIT", None), 2: ("Apache-2.0", "a"), 3: ("Apache-2.0", None), 4: ("Apache-2.0", "a"),
        5: ("proprietary", None), 6: ("proprietary", "a/b/c/d"), 7: (None, None), 8: (None, None),
    }


def test_only_licence_files_speak_for_others_and_only_known_identifiers_count(spark):
    mit = dict(full_texts())["MIT"]
    rows = [
        (1, "All rights reserved.", None, None, "a/y"), (2, "plain", None, None, "a/z"), (3, "plain", None, None, "a/b/w"),
        (4, "e.g. SPDX-License-Identifier: EXAMPLE", None, None, "c/x"), (5, "// SPDX-License-Identifier: EXAMPLE", None, None, "c/y"),
        (6, "# SPDX-License-Identifier: (MIT OR Zlib) WITH some-exception", None, None, "c/z"), (7, "we write SPDX-License-Identifier: MIT", None, None, "c/v"),
        (8, mit, None, None, "d/notes"), (9, "plain", None, None, "d/e/f"), (10, "SPDX-License-Identifier: Zlib", None, None, "g/LICENSE"), (11, "", None, None, "g/h"),
    ]
    found = {row.doc_id: (row.license, row.cosine is None) for row in scan_licenses(_frame(spark, rows)).collect()}
    assert found == {
        1: ("proprietary", False), 2: (None, True), 3: (None, True), 4: (None, True), 5: (None, True), 6: ("(MIT OR Zlib) WITH some-exception", True),
        7: (None, True), 8: ("MIT", False), 9: ("MIT", False), 10: ("Zlib", True), 11: ("Zlib", True),
    }


def test_full_texts_headers_and_identifiers_name_their_licence(spark):
    """Invented copyright lines and code around real licence texts."""
    code = "\n\nimport os\n\ndef main():\n    return os.name\n" * 9
    comment = lambda text: "/*\n" + "".join(f" * {line}\n" for line in textwrap.wrap(text, 70)) + " *\n * More about this file.\n */"
    cases = [(name, f"Copyright (c) 2020, Some One\nAll rights reserved.\n\n{text}") for name, text in full_texts()]
    cases += [(name, comment(text) + code) for name, text in HEADERS]
    cases += [
        ("MIT", "# SPDX-License-Identifier: MIT" + code), ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later" + code),
        ("MIT", "MIT License"), ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
    ]
    rows = [(number, text, None, None, f"{number}/file") for number, (_, text) in enumerate(cases)]
    rows += [(1000 + number, f"plain words of file {number}", None, None, "plain/file") for number in range(100)]
    found = {row.doc_id: row.license for row in scan_licenses(_frame(spark, rows)).collect()}
    assert [found[number] for number in range(len(cases))] == [name for name, _ in cases]
    assert {found[1000 + number] for number in range(100)} == {None}


TEXTS = [
    None, "", " \n ", "Hello, world's 12 naïve <|endoftext|>x ΟΔΟΣ İ", "日本語テキスト" * 40, "=*-=" * 100, "a" * 500,
    "I'll DON'T 'S we'RE", "👩‍👧 é ́a", "\x1ca\x1cb\x85c", "the cat sat on the mat " * 300,
]


def test_word_pieces_equal_the_tokenizers_library(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _frame(spark, [(number, text, None, None, None) for number, text in enumerate(TEXTS)])
    encoded = encode_texts(docs, tokenizer_file(), lexicon_words=5)
    for row in decode_ids(encoded, tokenizer_file()).collect():
        ids = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == plain.decode(ids, skip_special_tokens=False)


def test_lexicon_and_merges_agree():
    pieces = WordPieces(tokenizer_file())
    words = sorted({b"a", b"an", b"and", b"band", b"bands", b"sand", "é".encode(), b"z" * 90})
    lexicon = Lexicon(compile_lexicon(words, pieces.merge(words)))
    assert lexicon.find([*words, b"ban", b"sands", b""]) == [*pieces.merge(words), None, None, None]


@pytest.mark.parametrize("operator", [scan_licenses, lambda docs: encode_texts(docs, tokenizer_file())])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_frequent_words_stay_within_their_number(spark):
    """Made-up texts: word w<i> occurs 2**i times."""
    names = "abcdefgh"
    texts = [(" ".join("w" + name for i, name in enumerate(names) for _ in range(2**i)),), ("wx wy wz",), (None,)]
    docs = spark.createDataFrame(texts, "text string")
    for size, expected in [(0, ""), (3, "hgf"), (7, "hgfedcb"), (9, "hgfedcb"), (11, "hgfedcbaxyz"), (50, "hgfedcbaxyz")]:
        assert {row.word for row in frequent_words(docs, size).collect()} == {"w" + name for name in expected}
