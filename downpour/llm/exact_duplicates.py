"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

One scan measures every text and hashes its beginning. Only texts that share both with another
text are hashed in full. Which those are is told to the second scan by a bitmap of fixed size,
so that no text is shuffled and nothing that grows with the table is broadcast; a text that
meets a foreign bit is only hashed for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.storage import stored

# Characters of a text that the prefix hash covers.
PREFIX_CHARS = 256
# Slices of the bitmap; each has 32,768 bits in 4 KB, so that the whole takes 4 MB at most.
BITMAP_SLICES = 1024
_SLICE_BITS = 32_768


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size (long) and kept.

    Texts are equal when they are after :func:`one_spaced`. Of equal texts the smallest id stays.
    Null and empty texts are equal to each other. Ids are taken as unique and not null; an empty
    table gives an empty result. Other columns of the input are neither read nor returned.
    """
    body = one_spaced(F.col(text_column))
    place = F.xxhash64(F.octet_length(body), F.substring(body, 1, PREFIX_CHARS)).bitwiseAND(BITMAP_SLICES * _SLICE_BITS - 1)
    measured = docs.select(F.col(id_column).alias("id"), body.alias("body"), place.alias("place"))
    slice_number = F.shiftright("place", _SLICE_BITS.bit_length() - 1).cast("int").alias("slice")
    bit = F.col("place").bitwiseAND(_SLICE_BITS - 1).cast("int")
    shared = (
        measured.groupBy("place").count().where("count > 1")
        .groupBy(slice_number).agg(F.bitmap_construct_agg(bit.cast("long")).alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("place", 3) + 1, F.lit(1))), 16, 10).cast("int")
    suspects = stored(
        measured.select("id", "body", slice_number, bit.alias("place")).join(F.broadcast(shared), "slice")
        .where(F.getbit(byte, F.col("place").bitwiseAND(7)) == 1)
        .select("id", F.unhex(F.sha2("body", 256)).alias("full_hash")),
        "suspects",
    )
    groups = (
        suspects.groupBy("full_hash")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    copies = suspects.join(groups, "full_hash").select("id", "keep_id", "group_size")
    return (
        docs.select(F.col(id_column).alias("id")).join(copies, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("keep_id", "id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
