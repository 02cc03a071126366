"""Quality rules for texts: signs, repetition, and lines that many documents of a host share.

One scan measures every text and hashes its lines. A line that more documents of a host have than
a limit allows is taken as part of the host's pages, such as a menu or a notice. It is removed from
all of them but the first, so that one of many copies of a text survives. Documents are rejected
when they break a rule on their own words, or when too little is left without such lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.joins import looked_up
from downpour.llm.storage import stored

# A line is common when more documents of its host have it than this number, and this share.
COMMON_DOCUMENTS = 10
COMMON_SHARE = 0.001
# Words that a document must have, also without common lines, and the share of them that must remain.
LEAST_WORDS = 50
LEAST_REMAINING = 0.5
# Highest percentage of words in runs of three words that the text has twice or more.
MOST_REPEATED_PERCENT = 50

_SPACES = "\t\n\v\f\r "
_SYMBOLS = "#*$%&|<>"
_DIGITS = "0123456789"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")


def _line_key(line: Column) -> Column:
    """Equal for lines that differ only in case, digits and white space."""
    return F.xxhash64("host", F.translate(F.lower(line), _DIGITS + _SPACES, "0" * len(_DIGITS)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``word_list`` by ``n_repeat_words``: words in a run of three that occurs again."""
    runs = F.transform(
        F.slice("word_list", F.lit(1), F.greatest(F.size("word_list") - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get("word_list", at + 1), F.get("word_list", at + 2)).alias("run"), at.alias("at")),
    )
    sorted_runs = docs.withColumn("runs", F.sort_array(runs)).drop("word_list")
    again = F.filter("runs", lambda one, place: (
        ((place > 0) & (F.get("runs", place - 1)["run"] == one["run"]))
        | F.coalesce(F.get("runs", place + 1)["run"] == one["run"], F.lit(False))
    ))
    places = sorted_runs.withColumn("places", F.sort_array(F.transform(again, lambda one: one["at"]))).drop("runs")
    # Runs that overlap the next one add only the words before it.
    added = F.transform("places", lambda at, place: F.least(F.lit(3), F.coalesce(F.get("places", place + 1) - at, F.lit(3))))
    return places.withColumn("n_repeat_words", F.aggregate(added, F.lit(0), lambda total, one: total + one)).drop("places")


def _measured(docs: DataFrame) -> DataFrame:
    """Figures of each text, and its lines with words: number from 0, key and count of words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACES) != "")
    described = F.transform(F.split(text, "\n"), lambda line, number: F.struct(
        number.alias("number"), _line_key(line).alias("key"), F.size(_words(line)).alias("words")
    ))
    return _repeated_words(docs.select(
        "id", "host",
        F.length(_without(text, _SPACES)).alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.filter(described, lambda line: line["words"] > 0).alias("lines"),
        _words(text).alias("word_list"),
    ).withColumn("n_words", F.size("word_list")))


def _common_lines(measured: DataFrame, documents: int, share: float) -> DataFrame:
    """The keys of common lines, and for each the lowest id of a document that has it."""
    keys = F.array_distinct(F.transform("lines", lambda line: line["key"]))
    counts = (
        measured.select("id", "host", F.explode(keys).alias("key"))
        .groupBy("host", "key").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
        .where(F.col("documents") > documents)
    )
    hosts = measured.groupBy("host").agg(F.count("*").alias("of"))
    return looked_up(counts, hosts, ["host"], "key").where(F.col("documents") > share * F.col("of")).select("key", "first")


def judge_lines(
    docs: DataFrame,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    common_documents: int = COMMON_DOCUMENTS,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """One row per document with its figures, its common lines and whether it stays.

    Columns (long unless noted): id, n_words, word_chars (characters in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in runs of three that the text has twice or more), n_common_words, common_lines (array
    of line numbers from 0, see :func:`without_lines`), base_failed and kept (both boolean).

    A null text counts as empty, and such documents fail. A null host is a host of its own. Each
    row counts as a document, so repeated rows count and stay. An empty table gives an empty
    result. Other columns are neither read nor returned.
    """
    measured = stored(_measured(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(host_column).alias("host"), F.coalesce(text_column, F.lit("")).alias("text")
    )).withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("row", "id", F.inline("lines"))
    removed = (
        looked_up(lines, stored(_common_lines(measured, common_documents, common_share), "common-lines"), ["key"], "row")
        .where(~F.col("id").eqNullSafe(F.col("first")))
        .groupBy("row").agg(F.sum("words").alias("n_common_words"), F.sort_array(F.collect_list("number")).alias("common_lines"))
    )
    remaining = F.col("n_words") - F.col("n_common_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(removed, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .select(
            F.col("id").alias(id_column),
            *(F.col(name).cast("long") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words")),
            F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines"),
            failed.alias("base_failed"),
            (~failed & (remaining >= LEAST_WORDS) & (remaining >= LEAST_REMAINING * F.col("n_words"))).alias("kept"),
        )
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers, counted from 0."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(numbers, number)), "\n")
