"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group that no shard boundary may cut.
Groups that are large against a shard are packed one by one; the many small
ones first gather, by the hash of their text, in a fixed number of bundles of
similar size.  What is packed is therefore a short list whatever the number
of documents, and it is packed exactly.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


class CapacityTree:
    """Open bins ordered by remaining capacity in a balanced search tree (a treap)."""

    def __init__(self, seed: int = 0):
        self.root = None
        self.draw = random.Random(seed).random

    def _split(self, node, key):
        """Trees of the bins below ``key`` and of the others."""
        if node is None:
            return None, None
        at, weight, left, right = node
        if at < key:
            low, high = self._split(right, key)
            return (at, weight, left, low), high
        low, high = self._split(left, key)
        return low, (at, weight, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, room: int, bin_id: int) -> None:
        low, high = self._split(self.root, (room, bin_id))
        self.root = self._join(self._join(low, ((room, bin_id), self.draw(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        node = high
        while node is not None and node[2] is not None:
            node = node[2]
        if node is None:
            self.root = low
            return None
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._join(low, rest)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of every item, and the number of bins.  An item above ``capacity`` has a bin to itself."""
    tree, bins, where = CapacityTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[item])
        if found is None:
            found, bins = (max(capacity, sizes[item]), bins), bins + 1
        where[item] = found[1]
        tree.add(found[0] - sizes[item], found[1])
    return where, bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item, with the smallest capacity at which ``shards`` bins suffice.

    Items larger than an even share of what is left get a shard to themselves,
    so that one huge group does not loosen the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    where, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        where[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return where
    items, bins = [sizes[i] for i in rest], shards - alone
    low, high = max(max(items), -(-left // bins)), max(items) + -(-left // bins)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(items, middle)[1] <= bins:
            high = middle
        else:
            low = middle + 1
    for i, shard in zip(rest, best_fit_decreasing(items, high)[0]):
        where[i] = alone + shard
    return where


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                   bundles_per_shard: int = 200, large_share: float = 0.002, row_bytes: int = 8,
                   cells: int = 256) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text plus ``row_bytes``; null
    texts are empty.  Equal texts share a shard.  At most ``shards /
    large_share`` groups and ``shards * bundles_per_shard`` bundles reach the
    driver.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, which numbers the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")

    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * bundles_per_shard))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") > total / shards * large_share
    items = (groups.select(F.when(large, F.col("group")).alias("group"), F.when(~large, bundle).alias("bundle"), "bytes")
             .groupBy("group", "bundle").agg(F.sum("bytes").alias("bytes")).orderBy("group", "bundle").collect())
    where = pack_evenly([i["bytes"] for i in items], shards)
    schema = "key long, shard int"
    alone = spark.createDataFrame([(i["group"], s) for i, s in zip(items, where) if i["group"] is not None], schema)
    bundled = spark.createDataFrame([(i["bundle"], s) for i, s in zip(items, where) if i["group"] is None], schema)

    placed = (rows.withColumn("bundle", bundle)
              .join(F.broadcast(alone.toDF("group", "own")), "group", "left")
              .join(F.broadcast(bundled.toDF("bundle", "shared")), "bundle", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                      F.pmod(F.xxhash64("doc_id", "group"), F.lit(cells)).cast("int").alias("cell")))
    return _numbered(saved(placed, "placed"))


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard cell by cell, so that no task sorts a whole shard."""
    from pyspark.sql import Window

    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("at", within - 1).join(F.broadcast(starts), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot")))
