"""The result store: documents kept as Parquet partitioned by collection, analysis type and
version.

Storing a batch replaces, for each analysis type in the batch, every stored document of
that type (whatever its city) and leaves other types alone. Each batch is appended as a new
version folder per type, written as a single file, so it appears in one file rename. Readers
find the newest version of each type by the names of the folders and open only that. A reader
therefore sees either all old or all new documents of a type, never a mix or none. The store is
never partitioned by city, so a batch for some cities cannot leave stale documents of others.

Replaced versions stay on disk until :func:`remove_replaced` deletes those that were written in
the same run. One writer at a time may store documents.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downpour.defaults import COLLECTIONS
from downpour.plans.documents import STORED_FIELDS, union_documents
from downpour.sources.files import folders, remove_own_folder

log = logging.getLogger(__name__)

STORE_SCHEMA = T.StructType([*STORED_FIELDS.fields, T.StructField("collection", T.StringType())])
_FILE_SCHEMA = T.StructType([
    *STORE_SCHEMA.fields, T.StructField("emptied", T.BooleanType()), T.StructField("version", T.LongType()),
])

# Version folders that this process has written.
_WRITTEN: set[str] = set()


def route(documents: DataFrame, collections=COLLECTIONS) -> DataFrame:
    """Add each document's ``collection``; empty results and unknown types are dropped."""
    mapping = F.create_map(*[F.lit(x) for pair in collections for x in pair])
    routed = documents.withColumn("collection", F.element_at(mapping, F.col("analysis_type")))
    return routed.where(F.col("collection").isNotNull())


def store(documents: DataFrame, root: str, collections=COLLECTIONS, replaces: Sequence[str] = ()) -> None:
    """Replace the stored documents of every analysis type present in ``documents``.

    Types named in ``replaces`` are replaced even where the batch has no document of them: an
    empty version is stored then. A batch gets the version after the highest stored one.
    """
    spark = documents.sparkSession
    batch = union_documents(documents, schema=STORED_FIELDS).withColumn("emptied", F.lit(False))
    empty = spark.createDataFrame([(name,) for name in replaces], "analysis_type string").withColumn("emptied", F.lit(True))
    routed = route(batch.unionByName(empty, allowMissingColumns=True), collections)
    versions = _versions(spark, root)
    version = 1 + max((newest for _, newest in versions), default=0)
    (
        routed.select(*[f.name for f in STORE_SCHEMA.fields], "emptied")
        .withColumn("version", F.lit(version).cast("long"))
        .repartition("collection", "analysis_type")
        .write.mode("append")
        .partitionBy("collection", "analysis_type", "version")
        .parquet(root)
    )
    _WRITTEN.update(path for (_, stored), path in _versions(spark, root).items() if stored == version)


def _versions(spark: SparkSession, root: str) -> dict[tuple[str, int], str]:
    """The folder of each analysis type and version that holds documents."""
    found = {}
    for path in folders(spark, f"{root.rstrip('/')}/collection=*/analysis_type=*/version=*"):
        names = dict(part.split("=", 1) for part in path.split("/")[-3:])
        found[names["analysis_type"], int(names["version"])] = path
    return found


def _newest(versions: dict[tuple[str, int], str]) -> dict[str, int]:
    return {name: max(version for one, version in versions if one == name) for name, _ in versions}


def _documents(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    stored = spark.read.schema(_FILE_SCHEMA).option("basePath", root).parquet(*paths)
    return stored.where(~F.col("emptied")).select(*[f.name for f in STORE_SCHEMA.fields])


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All current documents: the newest version of each analysis type (empty when nothing
    was stored yet)."""
    versions = _versions(spark, root)
    return _documents(spark, root, [versions[current] for current in _newest(versions).items()])


def held_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that the store's files hold, replaced ones included."""
    return _documents(spark, root, list(_versions(spark, root).values()))


def remove_replaced(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Delete the replaced versions that this process has stored itself.

    Returns the folders that were deleted, and those of replaced versions that other runs have
    written, which are left to whoever looks after the store. Current versions are never touched,
    so that a stop at any point loses none; a later call goes on where it stopped.
    """
    versions = _versions(spark, root)
    newest = _newest(versions)
    replaced = [path for (name, version), path in versions.items() if version < newest[name]]
    own = [path for path in replaced if path in _WRITTEN]
    for path in own:
        remove_own_folder(spark, path)
        _WRITTEN.discard(path)
    return own, [path for path in replaced if path not in own]


def collection_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the collections that hold documents, sorted (a handful of folder names)."""
    names = read_store(spark, root).select("collection").distinct().collect()
    return sorted(r.collection for r in names)


def scan(spark: SparkSession, root: str, collection: str) -> DataFrame:
    """Documents of one collection. An unknown name gives no rows and logs the names that exist."""
    docs = read_store(spark, root).where(F.col("collection") == collection)
    if collection not in collection_names(spark, root):
        log.warning("No collection %r; available collections: %s", collection, ", ".join(collection_names(spark, root)))
    return docs


def counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per collection, plus a row with a null collection holding the total."""
    return read_store(spark, root).rollup("collection").agg(F.count(F.lit(1)).alias("documents"))


def first_documents(spark: SparkSession, root: str, collection: str, n: int | None) -> DataFrame:
    """The first ``n`` documents of a collection by city (nulls first), then analysis type,
    numbered from 1; all of them when ``n`` is None or 0."""
    docs = scan(spark, root, collection)
    order = [F.col("city").asc_nulls_first(), F.col("analysis_type").asc()]
    if n:
        docs = docs.orderBy(*order).limit(n)
    numbered = docs.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", "city", "analysis_type")
