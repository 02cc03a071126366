"""Removal of passages that occur more than once, by seed and extend.

A passage counts from ``passage_words`` words on. Every window of that many words is given to
one anchor: the run of ``anchor_words`` words in it with the smallest hash. Equal windows have
equal anchors at equal places, so only anchors that occur again can lie in a repeat: they are
the seeds. A seed extends both ways over all windows that belong to its anchor. Where all its
occurrences agree over that whole stretch, the stretch repeats as a whole; where they don't, at
the ends of a repeat, its windows are compared one by one. Stretches and windows that repeat
then merge into the maximal repeats of each document. No step forms pairs of documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from downpour.llm.arrow import slices, spread, utf8
from downpour.llm.storage import stored
from downpour.llm.words import ngrams, runs, word_hashes

PASSAGE_WORDS = 35
ANCHOR_WORDS = 10


def anchors(words: np.ndarray, passage_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text's windows, given the hashes of its words.

    Returns for each anchor its first window's start, its number of windows (which start at
    consecutive words), the anchor's hash and a hash of all words that its windows cover.
    """
    if len(words) < passage_words:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = ngrams(words, anchor_words)
    choices = np.lib.stride_tricks.sliding_window_view(grams, passage_words - anchor_words + 1)
    places = np.arange(len(choices)) + choices.argmin(axis=1)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    windows = np.diff(starts, append=len(places))
    before = (places[starts] - starts).astype(np.uint64)
    stretch = runs(words, starts, windows + passage_words - 1) + before
    return starts.astype(np.int32), windows.astype(np.int32), grams[places[starts]].view(np.int64), stretch.view(np.int64)


def _anchors(docs: DataFrame, passage_words: int, anchor_words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [anchors(word_hashes(utf8(text)), passage_words, anchor_words) for text in batch.column("text")]
            yield spread(batch.column("id"), parts, ["start", "windows", "anchor", "stretch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, start int, windows int, anchor long, stretch long")


def _windows(docs: DataFrame, passage_words: int) -> DataFrame:
    """The hash of each single window of the seeds that a document is given with."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            parts = []
            for text, seeds in zip(batch.column("text"), batch.column("seeds")):
                first, counts = (seeds.values.field(name).to_numpy() for name in ("start", "windows"))
                starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hashes = runs(word_hashes(utf8(text)), starts, passage_words)
                parts.append((starts.astype(np.int32), hashes.view(np.int64)))
            yield spread(batch.column("id"), parts, ["start", "window"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "seeds").mapInArrow(rows, f"id {kind}, start int, window long")


def _without(docs: DataFrame) -> DataFrame:
    """The texts without the words that their repeats cover."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, removed = [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                words = utf8(text).split()
                totals.append(len(words))
                if repeats.is_valid:
                    starts, lengths = (repeats.values.field(name).to_numpy() for name in ("start", "words"))
                    begun = np.bincount(starts, minlength=len(words) + 1)
                    ended = np.bincount(starts + lengths, minlength=len(words) + 1)
                    words = list(itertools.compress(words, (np.cumsum(begun - ended)[:-1] == 0).tolist()))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                removed.append(totals[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "text", "n_words", "n_removed"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "repeats").mapInArrow(rows, f"id {kind}, text string, n_words long, n_removed long")


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int = PASSAGE_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """One row per document: id, text (the words that stay, one space apart), n_words, n_removed.

    A word goes when it lies in a run of ``passage_words`` words that also starts anywhere else,
    in the same document or another; every occurrence goes. Words are compared as they are. Null
    and empty texts have no words. Ids are taken as unique; rows without one are left out. An
    empty table gives an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    found = stored(_anchors(docs, passage_words, anchor_words), "anchors")
    repeated = found.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("stretch") == F.max("stretch")).alias("whole")
    ).where("times > 1")
    seeds = stored(found.join(repeated, "anchor").select("id", "start", "windows", "whole"), "seeds")

    ends = seeds.where("not whole").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("seeds"))
    windows = _windows(docs.join(ends, "id"), passage_words)
    again = windows.groupBy("window").count().where("count > 1").select("window")
    repeats = (
        seeds.where("whole").select("id", "start", (F.col("windows") + passage_words - 1).alias("words"))
        .unionByName(windows.join(again, "window").select("id", "start", F.lit(passage_words).alias("words")))
        .groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("repeats"))
    )
    return _without(docs.join(repeats, "id", "left")).withColumnRenamed("id", id_column)
