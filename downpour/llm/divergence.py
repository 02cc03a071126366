"""How far the sources of each language differ in the words they use.

Every source of a language has a smoothed share of each term. Two sources are as far apart as the
differences of these shares sum up to over all terms. The term counts form a matrix with one row
for each source, kept as quadtrees: a quadrant without any occurrence is not stored. Where two
sources both lack a term, their shares differ by the same amount each time, so that such quadrants
are priced by their size alone; only the others are walked through, for many pairs of sources at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from downpour.llm.arrow import slices
from downpour.llm.joins import looked_up
from downpour.llm.storage import stored

# Documents of a language that must have a term.
LEAST_DOCUMENTS = 30
# Terms reported for each source, those it uses more than its language does.
TOP_TERMS = 50
# Shares are whole numbers of this part; each count is raised by _ADDED.
_WHOLE = 1_000_000_000
_ADDED = 5
# Sources in a block of the matrix, terms in it on average, and the side of the smallest quadrants.
_SOURCES = 256
_TERMS = 512
_LEAF = 32
# Counts that a task holds before it passes them on.
_COUNTED = 1_000_000
# What becomes of each byte: letters and all bytes of other characters stay, A-Z as a-z.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences n of each term in each lang and source, and the documents that have it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in found.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(times), pa.string()), pa.array([source] * len(times), pa.string()),
                    pa.array([term.decode() for term in times], pa.string()), pa.array(times.values(), pa.int64()),
                    pa.array([documents[term] for term in times], pa.int64()),
                ], ["lang", "source", "term", "n", "documents"])
            found.clear()

        for batch in slices(batches):
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
                terms = Counter(text.as_py().translate(_TERM_BYTES).split())
                times, documents = found[lang.as_py(), source.as_py()]
                times.update(terms)
                documents.update(terms.keys())
            if sum(len(times) for times, _ in found.values()) > _COUNTED:
                yield from counted()
        yield from counted()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(rows, "lang string, source string, term string, n long, documents long")
    # The tasks have added up what they could; one shuffle by term serves this sum and those over sources.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, from 1; exact for counts of any size."""
    part = (F.lit(_WHOLE).cast("decimal(10,0)") * (count + _ADDED).cast("decimal(19,0)"))
    whole = (total + _ADDED * terms).cast("decimal(19,0)")
    return 1 + F.call_function("div", part, F.nullif(whole, F.lit(0).cast("decimal(19,0)")))


def quadtree(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, side: int):
    """The cells of a square matrix as nested quadrants; None for one without cells.

    ``side`` is a power of two. The smallest quadrants are arrays, in which places without a cell
    have the value of ``empty`` for their row.
    """
    if not len(rows):
        return None
    if side <= _LEAF:
        leaf = np.repeat(empty[:, None], side, axis=1)
        leaf[rows, columns] = values
        return leaf
    half = side // 2
    low, left = rows >= half, columns < half
    return [
        [quadtree(rows[part] - down * half, columns[part] - right * half, values[part], empty[down * half : (down + 1) * half], half)
         for right, part in enumerate((within & left, within & ~left))]
        for down, within in enumerate((~low, low))
    ]


def add_differences(first, second, sums: np.ndarray, first_empty: np.ndarray, second_empty: np.ndarray) -> None:
    """Add how much the rows of two quadtrees differ beyond what two empty rows would.

    ``sums`` has a place for each pair of rows. Quadrants that are empty in both trees add nothing.
    """
    if first is None and second is None:
        return
    if len(sums) <= _LEAF:
        one = first_empty[:, None] if first is None else first
        other = second_empty[:, None] if second is None else second
        differences = np.abs(one[:, None, :] - other[None, :, :]).sum(axis=2)
        sums += differences - _LEAF * np.abs(first_empty[:, None] - second_empty[None, :])
        return
    half = len(sums) // 2
    halves = slice(0, half), slice(half, None)
    none = [[None, None], [None, None]]
    for up, rows in zip(first or none, halves):
        for down, others in zip(second or none, halves):
            for one, other in zip(up, down):
                add_differences(one, other, sums[rows, others], first_empty[rows], second_empty[others])


def _block_differences(cells: pa.Table, sources: int) -> pa.Table:
    """What pairs of sources differ by in a block of so many sources, beyond two empty rows.

    Each source has a row without a term, which tells its share of terms that it lacks.
    """
    filled = cells["term"].is_valid().to_numpy()
    place, share = cells["place"].to_numpy(), cells["share"].to_numpy()
    columns = cells["term"].filter(filled).combine_chunks().dictionary_encode().indices.to_numpy()
    # Terms that many sources have come first, so that the empty cells lie together.
    columns = np.argsort(np.argsort(-np.bincount(columns), kind="stable"))[columns]
    side = max(_LEAF, 1 << int(max(columns.max(initial=0), place.max() % sources, sources - 1)).bit_length())
    trees = []
    for block in (cells["low"][0].as_py(), cells["high"][0].as_py()):
        own = place // sources == block
        row = place - block * sources
        empty, known = np.zeros(side, np.int64), np.zeros(side, bool)
        empty[row[own & ~filled]], known[row[own & ~filled]] = share[own & ~filled], True
        trees.append((quadtree(row[own & filled], columns[own[filled]], share[own & filled], empty, side), empty, known, block))
    (first, first_empty, first_known, low), (second, second_empty, second_known, high) = trees
    sums = np.zeros((side, side), np.int64)
    add_differences(first, second, sums, first_empty, second_empty)
    one, other = np.nonzero(np.where(first_known[:, None] & second_known, sums, 0))
    chosen = (one < other) | (low != high)
    one, other = one[chosen], other[chosen]
    return pa.table(
        [pa.array([cells["lang"][0].as_py()] * len(one), pa.string()), one + low * sources, other + high * sources, sums[one, other]],
        ["lang", "one", "other", "beyond"],
    )


def _pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum of differences for every ordered pair of sources of a language."""
    blocks = F.ceil(F.col("terms") / _TERMS).cast("int")
    markers = groups.where("terms > 0").select(
        "lang", "place", "sources", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"), F.col("empty_share").alias("share"),
    )
    filled = cells.select("lang", "place", "sources", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "share")
    size = _SOURCES
    own = F.floor(F.col("place") / size).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / size).cast("int")))
    beyond = (
        filled.unionByName(markers).withColumn("met", met)
        .select("lang", "block", F.least(own, "met").alias("low"), F.greatest(own, "met").alias("high"), "place", "term", "share")
        .groupBy("lang", "block", "low", "high").applyInArrow(lambda cells: _block_differences(cells, size), "lang string, one long, other long, beyond long")
        .groupBy("lang", "one", "other").agg(F.sum("beyond").alias("beyond"))
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("empty_share").alias("item_empty"))
    pairs = looked_up(groups, others, ["lang"], "source").where("place != item_place")
    return (
        pairs.withColumn("one", F.least("place", "item_place")).withColumn("other", F.greatest("place", "item_place"))
        .join(beyond, ["lang", "one", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.when(
            F.col("terms") > 0, F.col("terms") * F.abs(F.col("empty_share") - F.col("item_empty")) + F.coalesce("beyond", F.lit(0))
        ).otherwise(0).alias("value"))
    )


def source_divergence(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value (long), rank (int).

    Part ``pair`` has a row for every other source of the language, with the sum of differences
    between their shares of terms, in billionths. Part ``term`` has the ``top_terms`` terms that
    the source uses more than its language does, with the difference. Ranks go from the greatest
    value; equal values go by the item. Terms are runs of letters and non-ASCII characters, with
    A-Z as a-z, that at least ``least_documents`` documents of the language have.

    Null languages, sources and texts count as empty. A source without such terms still takes part
    in pairs. Repeated rows count as documents. An empty table gives an empty result. Other columns
    are neither read nor returned.
    """
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    docs = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in names.items()))
    whole = Window.partitionBy("lang", "term")
    cells = stored(
        _term_counts(docs)
        .select("lang", "source", "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("documents").over(whole).alias("having"))
        .where(F.col("having") >= least_documents).drop("having"),
        "kept-terms",
    )
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_size = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    groups = stored(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("place", F.row_number().over(by_size).cast("long") - 1)
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
        .withColumn("empty_share", _share(F.lit(0), F.col("total"), F.col("terms"))),
        "sources",
    )
    shares = stored(
        looked_up(cells, groups, ["lang", "source"], "term")
        .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
        .withColumn("lang_share", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))),
        "shares",
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own_terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    return (
        _pair_differences(shares, groups).withColumn("rank", F.row_number().over(ranked))
        .unionByName(own_terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
    )
