"""Spelling variants: words of a vocabulary that one edit takes to a more frequent word.

Two words that are one edit apart share the first or the last half of their letters. So each word
meets only words of about its length with such a half in common, in order of the letters that
remain. Words that begin alike are neighbours there, and the rows of the edit matrix for what they
share are computed once for all of them. A range of words is left out as soon as its shared
beginning is more than one edit away.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.arrow import slices
from downpour.llm.storage import stored

# Words need this many letters, and this many occurrences in all texts.
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
# How many times as frequent as a word its form must be.
TIMES_AS_FREQUENT = 2
# Different words whose counts a task holds before it passes them on.
_COUNTED = 1_000_000
# Words compared at once, so that memory stays small; a half that more words share comes whole.
_WORDS = 50_000
_QUERIES = 20_000
_FAR = np.int8(2)
# What becomes of each Latin-1 character: letters stay, A-Z as a-z, and all others separate words.
_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32 for byte in range(256)
)


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z as a-z; none for null."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each word occurs in all texts: columns word and n.

    Words are those of :func:`letter_runs` with at least ``LEAST_LETTERS`` letters and
    ``LEAST_OCCURRENCES`` occurrences. Null texts have none.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text"):
                counts.update(word for word in letter_runs(text.as_py()) if len(word) >= LEAST_LETTERS)
            if len(counts) > _COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(rows, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _halves() -> Column:
    """The groups in which a word meets others: a name, what remains of the word, and its part.

    Words of ``size`` letters look there for words of as many letters or one more.
    """
    length = F.length("word")

    def group(size: Column, from_end: bool) -> Column:
        first = F.floor(size / 2).cast("int")
        cut = length - (size - first) if from_end else first
        start, end = F.substring("word", F.lit(1), cut), F.substring("word", cut + 1, length)
        shared, rest = (end, F.reverse(start)) if from_end else (start, end)
        name = F.concat(F.lit("end " if from_end else "start "), size.cast("string"), F.lit(" "), shared)
        return F.struct(name.alias("half"), rest.alias("rest"), (length == size).alias("looks"))

    return F.array(*(group(size, from_end) for size in (length, length - 1) for from_end in (False, True)))


def one_edit_pairs(groups: np.ndarray, words: list[str], looks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose words are in one group and exactly one edit apart.

    ``groups`` has a number for each word, rising; within a group the words are distinct, not
    empty, and sorted. The first place of a pair is one where ``looks`` is true.
    """
    lengths = np.array([len(word) for word in words])
    letters = np.frombuffer(("".join(words) + "\0\0").encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.cumsum(lengths) - lengths
    # How many first letters each word shares with the one before; -1 where a group begins.
    shared = np.where(np.diff(groups, prepend=-1) != 0, -1, 0)
    same = np.flatnonzero(shared == 0)
    depth = 0
    while len(same):
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[letters[starts[same] + depth] == letters[starts[same - 1] + depth]]
        depth += 1
        shared[same] = depth

    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    queries = np.flatnonzero(looks)
    for first in range(0, len(queries), _QUERIES):
        query = queries[first : first + _QUERIES]
        ranges = np.flatnonzero(shared < 0)
        at = np.searchsorted(ranges, query, "right") - 1
        # The edits from a range's shared beginning to beginnings of the query that are one letter
        # shorter, as long, and one letter longer.
        shorter, equal, longer = (np.full(len(query), edits, np.int8) for edits in (2, 0, 1))
        deep = np.arange(len(words))
        depth = 0
        while len(query):
            deep = deep[lengths[deep] > depth]
            narrower = deep[shared[deep] <= depth]
            inside = np.searchsorted(ranges, narrower, "right") - 1
            low, high = np.searchsorted(inside, at, "left"), np.searchsorted(inside, at, "right")
            row = np.repeat(np.arange(len(query)), high - low)
            at = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[row]
            query, shorter, equal, longer = query[row], shorter[row], equal[row], longer[row]
            letter, own, left = letters[starts[narrower[at]] + depth], starts[query] + depth, lengths[query] - depth
            new_shorter = np.minimum(shorter + (letter != letters[own - 1]), equal + 1)
            new_equal = np.minimum(np.minimum(equal + (letter != letters[own]), longer + 1), new_shorter + 1)
            new_equal = np.where(left >= 1, new_equal, _FAR)
            new_longer = np.where(left >= 2, np.minimum(longer + (letter != letters[np.minimum(own + 1, len(letters) - 1)]), new_equal + 1), _FAR)
            depth += 1
            edits = np.select([left == 0, left == 1, left == 2], [new_shorter, new_equal, new_longer], 2)
            hit = (edits == 1) & (lengths[narrower[at]] == depth)
            found.append((query[hit], narrower[at[hit]]))
            near = np.minimum(np.minimum(new_shorter, new_equal), new_longer) <= 1
            query, at = query[near], at[near]
            shorter, equal, longer = (np.minimum(edits[near], _FAR).astype(np.int8) for edits in (new_shorter, new_equal, new_longer))
            ranges = narrower
    return tuple(np.concatenate(places) for places in zip(*found))


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The sorted rows in tables of about so many rows that end where a half ends."""
    held: list[pa.RecordBatch] = []
    enough = rows
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) < enough:
            continue
        table = pa.Table.from_batches(held)
        cut = pc.index(table["half"], table["half"][-1]).as_py()
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        enough = max(rows, 2 * (table.num_rows - cut))
    if held:
        yield pa.Table.from_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of distinct words one edit apart: word, near, and near_n, the n of near."""
    at_once = _WORDS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, at_once):
            groups = table["half"].combine_chunks().dictionary_encode().indices.to_numpy()
            looks = table["looks"].to_numpy()
            query, near = one_edit_pairs(groups, table["rest"].to_pylist(), looks)
            # A longer word doesn't look itself: it is told by the one that found it.
            told = ~looks[near]
            query, near = np.concatenate([query, near[told]]), np.concatenate([near, query[told]])
            chosen = table.select(["half", "word"]).take(query)
            others = table.select(["word", "n"]).take(near)
            pairs = pa.table([*chosen.columns, *others.columns], ["half", "word", "near", "near_n"])
            yield from pairs.to_batches(max_chunksize=10_000)

    met = (
        words.select("word", "n", F.inline(_halves())).where(F.length("rest") > 0)
        .repartition("half").sortWithinPartitions("half", "rest")
        .mapInArrow(rows, "half string, word string, near string, near_n long")
    )
    # Some pairs share both halves; they count where they share the first.
    half = F.floor(F.least(F.length("word"), F.length("near")) / 2).cast("int")
    start = [F.substring(name, F.lit(1), half) for name in ("word", "near")]
    return met.where(F.col("half").startswith("start") | (start[0] != start[1])).drop("half")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word by its form: columns word and root.

    Each pass doubles the steps taken. A form is at least twice as frequent as its word, so the
    passes are few.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per word: word, form, root (string), n, n_near and form_n (long).

    ``words`` has distinct words and their counts n, as :func:`word_counts` gives them. Two words
    are near when one inserted, deleted or replaced code point makes them equal. The form of a word
    is the most frequent near word, the first by code points among equals, if it is at least
    ``TIMES_AS_FREQUENT`` as frequent; else null. The root is where following the forms ends, and
    the word itself without a form. Rows with a null or empty word, or a null n, are left out. An
    empty table gives an empty result. Other columns are neither read nor returned.
    """
    words = stored(words.where("word != '' and n is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= TIMES_AS_FREQUENT * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    ), "forms")
    return (
        formed.join(_roots(formed.where("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
