"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Documents are split by the length of their text, then by its successive
bytes, until a group holds one document or its text has ended.  The members
of an ended group are equal byte by byte, so equality rests on no digest.
Every pass compares a longer run of bytes of the few documents still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_bytes: int = 64, growth: int = 16, most_bytes: int = 1 << 24) -> DataFrame:
    """Group documents whose texts are equal up to the case of A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    id of its group), ``group_size``, ``kept`` and the SHA-256 of the
    normalised text.  Null texts equal empty ones; rows that repeat an id and
    its text are kept or dropped together.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    text = F.encode(lower_ascii(F.col(text_col)), "UTF-8")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("rest")).select(
        "doc_id", F.lit(0).cast("long").alias("branch"), F.octet_length("rest").alias("left"),
        F.sha2("rest", 256).alias("text_sha256"), "rest")
    done, width = [], first_bytes
    while True:
        split = _split(rows, width)
        done.append(split.filter(~F.col("open")))
        rows = split.filter("open").select("doc_id", F.col("group").alias("branch"), "left", "text_sha256", "rest")
        if rows.isEmpty():
            break
        width = min(width * growth, most_bytes)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split every branch by its next ``width`` bytes and mark the documents that stay open."""
    rows = rows.withColumn("step", F.substring("rest", 1, width))
    keys = ["branch", "left", "step"]
    # Counted before the shuffle, so a branch with very many copies moves as one row per task.
    groups = rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Ids can be null or repeat, so a group has a number of its own.
    groups = groups.withColumn("group", F.monotonically_increasing_id())
    is_open = (F.col("group_size") > 1) & (F.col("left") > width)
    joined = rows.join(groups.hint("shuffle_hash"), keys)
    return saved(joined.select(
        "doc_id", "keep_id", "group_size", "group", "text_sha256", is_open.alias("open"),
        F.greatest(F.col("left") - width, F.lit(0)).alias("left"),
        F.when(is_open, F.expr(f"substring(rest, {width + 1})")).alias("rest")), "radix")
