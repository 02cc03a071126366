"""Licences of files: their own notices, else those of the nearest directory above.

An SPDX identifier says it outright. Otherwise a text is compared with licences by the cosine of
their sparse TF-IDF vectors: first the whole text and its blocks and paragraphs with full licence
texts and the usual file headers, then each line with short notices. A file that is named as a
licence file, or is made up mostly of a full licence text, also speaks for its directory and for
those below that have none of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.arrow import slices
from downpour.llm.storage import stored

# Short notices by which files declare common licences.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "proprietary": "All rights reserved.",
}
# The same by version, and the titles by which files name a licence.
_GNU = "{} General Public License, version {}"
MORE_NOTICES = [
    ("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    *(
        (f"{short}-{version if '.' in version else version + '.0'}", start + _GNU.format(name, version))
        for short, name, versions in (("GPL", "GNU", "123"), ("LGPL", "GNU Lesser", ("2.1", "3")), ("AGPL", "GNU Affero", "3"))
        for version in versions for start in ("", "Licensed under the ", "This work is licensed under the ")
    ),
]
_FREE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} General Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", _FREE.format("program", "GNU", "2")), ("GPL-3.0", _FREE.format("program", "GNU", "3")),
    ("LGPL-2.1", _FREE.format("library", "GNU Lesser", "2.1")), ("LGPL-3.0", _FREE.format("library", "GNU Lesser", "3")),
    ("AGPL-3.0", _FREE.format("program", "GNU Affero", "3")),
]
# Other SPDX identifiers that are accepted, besides those of the templates.
MORE_IDENTIFIERS = (
    "0BSD", "AFL-3.0", "AGPL-1.0", "Apache-1.1", "Artistic-1.0", "Artistic-2.0", "BSD-4-Clause", "BSL-1.0", "CC-BY-3.0", "CC-BY-SA-3.0",
    "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "CDDL-1.0", "CDDL-1.1", "CECILL-2.1", "ECL-2.0", "EPL-1.0", "EPL-2.0",
    "EUPL-1.1", "EUPL-1.2", "MIT-0", "MS-PL", "MS-RL", "NCSA", "OFL-1.1", "OSL-3.0", "PostgreSQL", "PSF-2.0", "Python-2.0", "Ruby",
    "Unlicense", "UPL-1.0", "Vim", "W3C", "WTFPL", "X11", "Zlib", "ZPL-2.1",
)
# The identifier begins its line, but for comment marks.
_SPDX = re.compile(r"(?m)^[^\w\n]*SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")
# Every full text and header has one of these words.
_CUE = re.compile(r"licen[cs]e|permission|redistribut", re.IGNORECASE)
# Blocks end at empty lines, paragraphs also at lines that hold only comment marks.
_BREAKS = (re.compile(r"\n[ \t\r]*\n"), re.compile(r"\n[^\w\n]*\n"))
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|copyright|unlicense)([-._].*)?$"
LEAST_COSINE = 0.7
# Share of a text's words that the full licence text in it has in a licence file.
NOTICE_SHARE = 0.5
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of common licences; the file names are the licences' names."""
    return [(file.stem, file.read_text(encoding="utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def term_counts(docs: DataFrame, terms: list[str]) -> dict[str, int]:
    """In how many of all documents each of the templates' terms occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(wanted.intersection(_terms(text.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    wanted = frozenset(terms)
    found = docs.select("text").mapInArrow(rows, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row.term: row.n for row in found.collect()}


class Notices:
    """Finds the template that a part of a text is most like."""

    def __init__(self, templates: Iterable[tuple[tuple[str, bool], str]], counts: Mapping[str, int], documents: int):
        templates = list(templates)
        self.weight = {term: float(np.log((1 + documents) / (1 + counts.get(term, 0)))) + 1 for _, text in templates for term in _terms(text)}
        self.unknown = float(np.log(1 + documents)) + 1
        self.vectors = [(name, self._vector(_terms(text))) for name, text in templates]

    def _vector(self, words: list[str]) -> dict[str, float]:
        vector = {term: times * self.weight.get(term, self.unknown) for term, times in Counter(words).items()}
        length = sum(value * value for value in vector.values()) ** 0.5
        return {term: value / length for term, value in vector.items()}

    def best(self, parts: Iterable[str]) -> tuple[float, tuple[str, bool] | None, int]:
        """The highest cosine of any part, its template, and how many words the part has."""
        best = (0.0, None, 0)
        for part in parts:
            words = _terms(part)
            if self.weight.keys().isdisjoint(words):
                continue
            vector = self._vector(words)
            # No cosine can be higher than the length of the part that templates have words for.
            if sum(value * value for term, value in vector.items() if term in self.weight) < LEAST_COSINE**2:
                continue
            for name, template in self.vectors:
                cosine = sum(value * template.get(term, 0.0) for term, value in vector.items())
                if cosine > best[0]:
                    best = (cosine, name, len(words))
        return best


def _stated(text: str, known: frozenset[str]) -> str | None:
    """The licence that an SPDX identifier names, if all its parts are known."""
    for stated in _SPDX.finditer(text):
        name = re.sub(r"(GPL-\d\.\d)(?:-only|-or-later|\+)", r"\1", stated[1])
        licences = re.sub(r"\s+WITH\s+\S+", "", name).replace("(", "").replace(")", "")
        if all(part in known for part in re.split(r"\s+(?:AND|OR)\s+", licences)):
            return name
    return None


def _notice(text: str, texts: Notices, lines: Notices) -> tuple[float, tuple[str, bool] | None, int]:
    """What a text is like: the widest part that is like a template decides."""
    if _CUE.search(text):
        for parts in ([text], *(filter(_CUE.search, breaks.split(text)) for breaks in _BREAKS)):
            found = texts.best(parts)
            if found[0] >= LEAST_COSINE:
                return found
    return lines.best(text.split("\n"))


def _declared(docs: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Each document's own licence, its cosine, and whether most of it is a full licence text."""
    short = [*templates.items(), *(MORE_NOTICES if templates is TEMPLATES else ())]
    long = [*full_texts(), *HEADERS] if templates is TEMPLATES else []
    counts, documents = term_counts(docs, sorted({term for _, text in short + long for term in _terms(text)})), docs.count()
    full = len(long) - len(HEADERS)
    texts = Notices([((name, place < full), text) for place, (name, text) in enumerate(long)], counts, documents)
    lines = Notices([((name, False), text) for name, text in short], counts, documents)
    known = frozenset([name for name, _ in short + [*full_texts(), *HEADERS]]).union(MORE_IDENTIFIERS) - {"proprietary"}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            licenses, cosines, whole = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                stated = _stated(text, known)
                cosine, found, words = (0.0, None, 0) if stated else _notice(text, texts, lines)
                name, full = found if cosine >= LEAST_COSINE else (stated, False)
                licenses.append(name)
                cosines.append(cosine if name and not stated else None)
                whole.append(full and words >= NOTICE_SHARE * len(_terms(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("path"), pa.array(licenses, pa.string()), pa.array(cosines, pa.float64()), pa.array(whole, pa.bool_())],
                ["id", "path", "license", "cosine", "whole"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, path string, license string, cosine double, whole boolean")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
) -> DataFrame:
    """One row per document: id, path, license, cosine and license_directory.

    A document has the licence that its SPDX identifier names, else that of the text, header or
    notice that it or a part of it is most like, from ``LEAST_COSINE`` on. ``templates`` other than
    the default are short notices that replace all of these but the identifiers. Otherwise it has that of the nearest directory above it with a licence
    file, which license_directory then names; of several such files the closest notice counts,
    then the last name in the alphabet. An identifier counts only if it is known; the cosine is
    null then. Without either, the licence is null. Null and empty texts
    have no notice, and a null path lies in no directory. Repeated rows stay; an empty table gives
    an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    files = stored(_declared(docs, templates), "notices").withColumn("directory", _directory(F.col("path")))
    named = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILES)
    speaking = (
        files.where("license is not null and directory is not null").where(named | F.col("whole"))
        .groupBy(F.col("directory").alias("above")).agg(F.max(F.struct(F.coalesce("cosine", F.lit(1.0)).alias("order"), "license", "cosine")).alias("best"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    inherited = (
        files.where("directory is not null").select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(speaking, "above").groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("nearest"))
    )
    own = F.col("license").isNotNull()
    return files.join(inherited, "directory", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("license", "nearest.best.license").alias("license"),
        F.when(own, F.col("cosine")).otherwise(F.col("nearest.best.cosine")).alias("cosine"),
        F.when(~own, F.col("nearest.above")).alias("license_directory"),
    )
