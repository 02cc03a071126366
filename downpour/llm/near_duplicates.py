"""Near duplicates by MinHash with tensored bands, confirmed on the full shingle sets.

Each distinct shingle set gets two small collections of ``bands`` sketches, of two MinHash
values each. A table key is a pair of one sketch from either collection, so that bands**2 keys
of four values come from 4 * bands MinHash values instead of 4 * bands**2. Two sets at the
threshold of 0.75 share no key with a chance of 2 * (1 - 0.75**2)**bands: 1 in 10,000 for 12
bands, and far less above the threshold.

Documents that share a key are candidates. Buckets of many members, as pages of one template
have, overlap almost wholly, so those that share members are taken as one family, in which each
member is one row, however many keys it shares. Families and small buckets are first compared with
two leads each: the document that shares the most keys, and the smallest. What leads join into one
component needs no further comparison. All members that are still apart are then compared pair by
pair, with the components found once more at the end: those of small buckets as rows, and those of
families in blocks, where one matrix product counts the common shingles of all pairs of two
blocks. So no pair that shares a key stays unchecked, unless links already join it.

Large families are split before that, without losing a pair. With a set's shingles in an order
that puts the template's last, two similar sets share one of their first few. So only members that
share such a shingle are compared, and the work does not grow with the square of a template's pages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from downpour.llm.components import components
from downpour.llm.storage import stored
from downpour.llm.words import mix, shingle_set

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 12
# Shingles whose MinHash values are computed at once.
_ROWS = 4096
# Members up to which a bucket's pairs are compared as rows; larger buckets make families.
SMALL_BUCKET = 16
# About how many members of a family are compared at once with as many others; larger families
# are split by their rare shingles.
BLOCK = 512
# About how many members of a family tell which shingles are common in it: those of a quarter of them.
# This sets only the order in which shingles are looked at, of which the most common count.
_SAMPLE = 256
_ORDERED = 1 << 14


def minhashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set that is not empty."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    least = [
        mix(shingles[i : i + 1])[0] * factors if len(shingles) == 1
        else (shingles[i : i + _ROWS, None] * factors).min(axis=0)
        for i in range(0, len(shingles), _ROWS)
    ]
    return np.min(least, axis=0)


def _sketches(docs: DataFrame, shingle_words: int, bands: int) -> DataFrame:
    """Size, identity and both collections of sketches of each document's shingle set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, checks, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                sums.append(int(shingles.sum()) if len(shingles) else 0)
                checks.append(int(mix(shingles + np.uint64(1)).sum()) if len(shingles) else 0)
                if len(shingles):
                    pairs = mix(minhashes(shingles, 4 * bands).reshape(-1, 2) * np.array([1, 3], np.uint64)).sum(axis=1)
                    sketches.append((mix(pairs) >> np.uint64(32)).astype(np.uint32).view(np.int32))
                else:
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(checks, np.uint64).view(np.int64)),
                    pa.array(sketches, pa.list_(pa.int32())),
                ],
                ["id", "n", "set_sum", "set_check", "sketches"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, n long, set_sum long, set_check long, sketches array<int>")


def _buckets(sets: DataFrame, bands: int) -> DataFrame:
    """Rows (key, id, n, members, first, central) of all table keys that several sets share.

    ``members`` counts the sets of a key, ``first`` is the smallest id among them, and
    ``central`` counts the other sets that one meets under its keys.

    A pair can only be shared where both its halves are, so halves that one set alone has are
    dropped before pairs are formed.
    """
    halves = sets.select("id", "n", F.posexplode("sketches").alias("slot", "value"))
    shared = halves.groupBy("slot", "value").count().where("count > 1").drop("count")
    lists = halves.join(shared, ["slot", "value"]).groupBy("id", "n").agg(
        F.collect_list(F.when(F.col("slot") < bands, F.struct("slot", "value"))).alias("left"),
        F.collect_list(F.when(F.col("slot") >= bands, F.struct("slot", "value"))).alias("right"),
    )
    keys = (
        lists.select("id", "n", "right", F.explode("left").alias("one"))
        .select("id", "n", "one", F.explode("right").alias("other"))
        .select(F.xxhash64("one", "other").alias("key"), "id", "n")
    )
    several = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("first")).where("members > 1")
    met = F.sum("members").over(Window.partitionBy("id"))
    return keys.join(several, "key").select("key", "id", "n", "members", "first", met.alias("central"))


def _groups(buckets: DataFrame) -> DataFrame:
    """Rows (key, id, n, central, family) of small buckets and of families of large ones.

    Small buckets that lie within one family are left out.
    """
    # A member is under many keys of its family, so it becomes one row before anything is joined.
    members = stored(buckets.where(F.col("members") > SMALL_BUCKET).groupBy("id").agg(
        F.first("n").alias("n"), F.first("central").alias("central"), F.collect_set("first").alias("firsts")
    ), "members")
    chained = members.select(F.array_min("firsts").alias("low"), F.explode(F.array_union("firsts", F.array("id"))).alias("high"))
    families = components(stored(chained.where("low < high").distinct(), "chained"))
    families = stored(families.withColumnRenamed("component", "root"), "families")
    placed = buckets.where(F.col("members") <= SMALL_BUCKET).join(families, "id", "left")
    across = (
        placed.groupBy("key")
        .agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("root").alias("rooted"), F.count("*").alias("all"))
        .where("rooted < all or a < b").select("key")
    )
    small = placed.join(across, "key").select("key", "id", "n", "central", F.lit(False).alias("family"))
    return small.unionByName(members.join(families, "id").select(F.xxhash64("root", F.lit("family")).alias("key"), "id", "n", "central", F.lit(True).alias("family")))


def _alike(percent: int) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _pair() -> list[Column]:
    return [F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")]


def _labelled(groups: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Members of groups that still hold several components."""
    if labels is None:
        return groups.withColumn("component", F.col("id"))
    members = groups.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return members.join(mixed.select("key"), "key")


def _with_lead(members: DataFrame, lead: Column, percent: int) -> DataFrame:
    """Each member with its group's lead, where their components differ."""
    leads = members.groupBy("key").agg(lead.alias("lead")).select(
        "key", F.col("lead.id").alias("other"), F.col("lead.n").alias("other_n"),
        F.col("lead.component").alias("other_component"),
    )
    return members.join(leads, "key").where("component != other_component").where(_alike(percent)).select(*_pair())


def _across(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of members from different components, in small buckets."""
    members = members.where("not family")
    others = members.select(
        "key", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component")
    )
    return (
        members.join(others, "key").where("id < other and component != other_component")
        .where(_alike(percent)).select(*_pair())
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = functools.lru_cache(maxsize=256)(lambda text: shingle_set(text, shingle_words))
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("low_text"), batch.column("high_text")):
                a, b = shingles(one.as_py()), shingles(other.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["low", "high"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["low"].dataType.simpleString()
    return (
        pairs.join(texts.select(F.col("id").alias("high"), F.col("text").alias("high_text")), "high")
        .join(texts.select(F.col("id").alias("low"), F.col("text").alias("low_text")), "low")
        .select("low", "high", "low_text", "high_text")
        .mapInArrow(rows, f"low {kind}, high {kind}")
    )


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        owners, values = np.repeat(np.arange(len(sets)), [len(each) for each in sets]), np.concatenate(sets)
        inside = np.isin(values, shared)
        places = np.searchsorted(shared, values[inside])
        order = np.argsort(places, kind="stable")
        sides.append((len(sets), owners[inside][order], places[order]))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), _ROWS):
        one, other = (np.zeros((size, min(_ROWS, len(shared) - first)), np.float32) for size, _, _ in sides)
        for table, (_, owners, places) in zip((one, other), sides):
            part = slice(*np.searchsorted(places, [first, first + _ROWS]))
            table[owners[part], places[part] - first] = 1
        counts += one @ other.T
    return counts.astype(np.int64)


def _spanning(alike: np.ndarray) -> list[tuple[int, int]]:
    """Few of the true cells, which join the same rows and columns as all of them do."""
    joined, cells = np.arange(alike.shape[1]), []
    for row in np.flatnonzero(alike.any(axis=1)).tolist():
        columns = np.flatnonzero(alike[row])
        groups, first = np.unique(joined[columns], return_index=True)
        cells += [(row, column) for column in columns[first].tolist()]
        joined[np.isin(joined, groups)] = groups[0]
    return cells


def _family_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between all members of a family that are similar enough and in different components.

    A component that fills blocks has its own, which need no comparison with each other.
    """

    def links(table: pa.Table) -> pa.Table:
        blocks = np.array(table.column("block"))
        labels = np.unique(np.array(table.column("component")), return_inverse=True)[1]
        ids = table.column("id").to_pylist()
        sets = [shingle_set(text.as_py(), shingle_words) for text in table.column("text")]
        sizes = np.array([len(each) for each in sets])
        left, right = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        common = _common([sets[i] for i in left], [sets[i] for i in right])
        alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        found = [sorted((ids[left[a]], ids[right[b]])) for a, b in _spanning(alike & (labels[left][:, None] != labels[right]))]
        return pa.table({name: pa.array([pair[i] for pair in found], table.schema.field("id").type) for i, name in enumerate(("low", "high"))})

    members = members.where("family").select("key", "id", "component")
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("size"))
    owner = F.when(F.col("size") >= BLOCK, F.col("component"))
    rest = sizes.groupBy("key").agg(F.sum(F.when(F.col("size") < BLOCK, F.col("size"))).alias("rest"))
    parts = sizes.join(rest, "key").select(
        "key", "component", owner.alias("owner"), F.ceil(F.when(owner.isNull(), F.col("rest")).otherwise(F.col("size")) / BLOCK).alias("parts")
    )
    block = F.xxhash64("key", F.col("owner").isNull(), "owner", F.pmod(F.xxhash64("id"), "parts"))
    placed = stored(members.join(parts, ["key", "component"]).select("key", "id", "component", "owner", block.alias("block")), "blocks")
    blocks = placed.select("key", "owner", "block").distinct()
    others = blocks.select("key", F.col("owner").alias("other_owner"), F.col("block").alias("other"))
    pairs = blocks.join(others, "key").where("block <= other and coalesce(owner != other_owner, true)")
    needed = pairs.select(F.xxhash64("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    kind = members.schema["id"].dataType.simpleString()
    return (
        placed.join(texts, "id").select("block", "id", "component", "text").join(needed, "block")
        .groupBy("pair").applyInArrow(links, f"low {kind}, high {kind}")
    )


def _common_shingles(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Rows (key, common): the shingles that many members of a family have, most common last."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    parts = members.groupBy("key").agg(F.ceil(F.count("*") / _SAMPLE).alias("parts"))
    sample = members.join(parts, "key").where(F.pmod(F.xxhash64("id"), "parts") == 0).select("key", "id")
    shingles = sample.join(texts, "id").select("key", "text").mapInArrow(rows, "key long, shingles array<long>")
    counts = shingles.select("key", F.explode("shingles").alias("shingle")).groupBy("key", "shingle").count()
    ordered = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    common = counts.where(F.col("count") >= _SAMPLE // 4).groupBy("key").agg(ordered.alias("common"))
    return common.select("key", F.slice("common.shingle", -F.least(F.size("common"), F.lit(_ORDERED)), F.lit(_ORDERED)).alias("common"))


def _first_shingles(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The members with ``shingles``: the first of their sets, the common ones of the family last.

    Two sets that are similar enough have one of these in common.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = []
            for text, common in zip(batch.column("text"), batch.column("common")):
                own = shingle_set(text.as_py(), shingle_words).view(np.int64)
                last = np.array([] if common.values is None else common.values, np.int64)
                ordered = np.concatenate([own[~np.isin(own, last)], last[np.isin(last, own)]])
                firsts.append(ordered[: len(own) * (100 - percent) // 100 + 1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(firsts, pa.list_(pa.int64()))], [*names, "shingles"]
            )

    names = ("key", "id", "n", "component")
    kind = members.schema["id"].dataType.simpleString()
    common = _common_shingles(members, texts, shingle_words)
    return (
        members.select(*names).join(common, "key", "left").join(texts, "id").select(*names, "common", "text")
        .mapInArrow(rows, f"key long, id {kind}, n long, component {kind}, shingles array<long>")
    )


def _split(families: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Smaller groups of the members of families, in which all similar pairs of them meet.

    The first shingle that two similar sets share leaves enough places behind it in both for all
    that they must have in common. Where it can't for any partner, a member is left out.
    """
    sizes = families.groupBy("key").count()
    small = families.join(sizes.where(F.col("count") <= BLOCK).select("key"), "key", "left_semi")
    large = families.join(sizes.where(F.col("count") > BLOCK).select("key"), "key", "left_semi")
    firsts = stored(_first_shingles(stored(large, "families"), texts, shingle_words, percent), "first-shingles")
    places = firsts.select("key", "id", "n", "component", F.posexplode("shingles").alias("place", "shingle"))
    met = places.groupBy("key", "shingle").agg(
        F.min("n").alias("least"), F.min("component").alias("a"), F.max("component").alias("b")
    ).where("a < b")
    enough = (100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + F.col("least"))
    rows = places.join(met, ["key", "shingle"]).where(enough).select(F.xxhash64("key", "shingle").alias("key"), "id", "n")
    rows = stored(rows, "shared-shingles")
    several = rows.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("first")).where("members > 1")
    buckets = stored(rows.join(several, "key").withColumn("central", F.col("members")), "buckets")
    return _groups(buckets).unionByName(small.select("key", "id", "n", "central", "family"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Two documents are linked when the Jaccard similarity of their shingle sets (see
    :func:`downpour.llm.words.shingle_set`) reaches the percentage; component_id is the smallest
    id that links reach, and that document is kept. Null and empty texts, and texts without
    words, have no shingles, are linked with nothing and stay. Ids are taken as unique and not
    null; an empty table gives an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(docs, shingle_words, bands), "sketches")
    sets = sketches.where("n > 0").groupBy("set_sum", "set_check", "n").agg(
        F.min("id").alias("id"), F.any_value("sketches").alias("sketches")
    )
    buckets = stored(_buckets(sets, bands), "buckets")
    texts = stored(docs.join(buckets.select("id").distinct(), "id", "left_semi"), "candidates")

    groups = stored(_groups(buckets), "groups")
    members = _labelled(groups, None)
    row = F.struct("id", "n", "component")
    leads = F.max_by(row, F.struct("central", "id")), F.min_by(row, F.struct("n", "id"))
    led = [_with_lead(members, lead, similarity_percent) for lead in leads]
    tested = stored(led[0].unionByName(led[1]).distinct(), "pairs")
    links = stored(_confirmed(tested, texts, shingle_words, similarity_percent), "links")
    labels = stored(components(links), "labels")

    apart = stored(_labelled(groups, labels), "apart")
    pairs, families = _across(apart, similarity_percent), apart.where("family")
    largest = families.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    if largest > BLOCK:
        parts = stored(_split(families, texts, shingle_words, similarity_percent), "parts")
        families = stored(_labelled(parts, labels), "apart")
        pairs = pairs.unionByName(_across(families, similarity_percent))
    pairs = stored(pairs.distinct().join(tested, ["low", "high"], "left_anti"), "pairs")
    links = links.unionByName(stored(_confirmed(pairs, texts, shingle_words, similarity_percent), "links"))
    if largest:
        links = links.unionByName(stored(_family_links(families, texts, shingle_words, similarity_percent), "links"))
    labels = stored(components(links), "labels")

    sets = sketches.where("n > 0").groupBy("set_sum", "set_check", "n").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    linked = sets.join(labels.withColumnRenamed("id", "first"), "first", "left").where("copies > 1 or component is not null")
    linked = linked.select("set_sum", "set_check", "n", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.drop("sketches").join(linked, ["set_sum", "set_check", "n"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
