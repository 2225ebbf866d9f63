"""Near-duplicate texts by ProbMinHash over weighted word shingles.

The shingles of a document arrive by Poisson processes whose rates are their
weights.  Each arrival falls into one of the signature's registers, which
keeps the earliest.  Two documents agree in a register with the probability
Jaccard similarity of their weighted shingles.  Processes end once every
register is taken and no later arrival can matter.  A document that repeats
shingles has a second signature, in which all weigh the same: similarity is
that of the shingle sets, however often a passage repeats.

Registers are banded into buckets.  Every document is first compared, by its
whole shingle set, with the most central document of each of its buckets.
That joins most near copies.  Buckets whose other documents still belong to
several groups may be crowds of texts below the threshold, so these documents are
compared only where their rarest shingles meet: texts above the threshold always
share one of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import workers
from .components import connected_components
from .storage import saved

#: Texts of similarity 0.8 miss each other in every band about once in 14,000 times.
BANDS, ROWS = 24, 5
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}
workers.keeps("shingles", _powers)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64; those for very long texts are not kept."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = _powers.get(base)
        if powers is None or len(powers) < n:
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            powers = np.multiply.accumulate(steps)
            if n <= 1 << 20:
                _powers[base] = powers
        out.append(powers)
    return out[0], out[1]


def shingles(text: str | None, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` lower-cased words, and how often each occurs.

    A shorter text is one shingle; a text without words has none.
    """
    plain = " ".join((text or "").lower().split()).encode("utf-8", "replace")
    if not plain:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(plain, np.uint8)
    up, down = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(_mix((sums[ends] - sums[starts]) * down[starts]), return_counts=True)


def signature(items: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The item that arrives first in every register."""
    out, total = np.zeros(registers, np.uint64), float(weights.sum())
    reach = np.log(registers) + 5.0
    while True:
        latest = registers * reach / total
        mean = latest * float(weights.max())
        times, registered, who = [], [], []
        alive, at, k = np.arange(len(items)), np.zeros(len(items)), 0
        steps = int(min(mean + 3 * np.sqrt(mean) + 2, 4096))
        while len(alive):
            # The next arrivals of the items that still come before the end.
            draws = _mix(items[alive, None] + np.arange(k + 1, k + steps + 1, dtype=np.uint64) * np.uint64(_BASE))
            gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[alive, None]
            arrive = at[alive, None] + np.cumsum(gaps, axis=1)
            row, column = np.nonzero(arrive <= latest)
            times.append(arrive[row, column])
            registered.append(_mix(draws[row, column] + np.uint64(1)) % np.uint64(registers))
            who.append(items[alive[row]])
            at[alive] = arrive[:, -1]
            alive, k = alive[arrive[:, -1] <= latest], k + steps
        order = np.argsort(-np.concatenate(times), kind="stable")
        taken = np.concatenate(registered)[order].astype(np.int64)
        out[taken] = np.concatenate(who)[order]  # the earliest is written last
        if len(np.unique(taken)) == registers:
            return out
        reach *= 2


def band_keys(marks: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit bucket per band of a signature."""
    odd = np.arange(1, 2 * rows, 2, dtype=np.uint64) * np.uint64(_BASE)
    mixed = (_mix(marks.reshape(bands, rows)) * odd).sum(axis=1, dtype=np.uint64)
    return _mix(mixed + np.arange(bands, dtype=np.uint64)).view(np.int64)


def buckets(items: np.ndarray, counts: np.ndarray) -> list[int]:
    """The buckets of a document, by its weighted shingles and by its plain set of them."""
    weights = [np.ones(len(items))]
    if counts.max() > 1:  # otherwise both signatures are the same
        weights.append(1 + np.log(counts))
    return np.unique([band_keys(signature(items, w, BANDS * ROWS), BANDS, ROWS) for w in weights]).tolist()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Per document a digest of its words, its buckets and its sorted shingle hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workers.enter("shingles")
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, rows = batch.slice(i, 500), []
                for text in part.column(1).to_pylist():
                    items, counts = shingles(text, words)
                    digest = blake2b(" ".join((text or "").lower().split()).encode("utf-8", "replace"), digest_size=16).digest()
                    if len(items):
                        keys = buckets(items, counts)
                    else:
                        keys = []
                    rows.append((digest, keys, np.unique(items >> np.uint64(32)).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.list_(pa.int64()), pa.binary())))],
                    names=["doc_id", "digest", "buckets", "shingles"])

    return docs.mapInArrow(sign, "doc_id long, digest binary, buckets array<long>, shingles binary")


def _likely_in(rows: DataFrame, ids: DataFrame, bits: int = 25) -> DataFrame:
    """The ``rows`` whose ``doc`` is in ``ids``, and a few others.

    A bitmap of fixed size tells which hashes occur in ``ids``, so that most other rows need no shuffle.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(1 << bits))
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = ids.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), block == F.col("_block"))
            .filter(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_block", "_map"))


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of ``threshold`` or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(one.as_buffer(), "<u4"), np.frombuffer(other.as_buffer(), "<u4")
                small, large = sorted((len(one), len(other)))
                both = len(np.intersect1d(one, other, assume_unique=True)) if small >= threshold * large else 0
                keep.append(both >= threshold * (small + large - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = sets.select("doc", "shingles", F.octet_length("shingles").alias("size"))
    one, other = (sets.toDF(x, f"of_{x}", f"size_{x}") for x in "ab")
    return (pairs.join(one, "a").join(other, "b")
            .filter(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b"))
            .select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"))


def _rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of every document, enough for similar documents to share one.

    ``place`` is a shingle's place in its document, in an order from rare to
    common that all documents follow.  Shingles of one document alone come
    first and are left out.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                items = [np.frombuffer(x.as_buffer(), "<u4") for x in part.column(2)]
                sizes = np.array([len(x) for x in items])
                row = pa.array(np.repeat(np.arange(len(items)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(items).astype(np.int64)), pa.array(np.repeat(sizes, sizes)),
                     part.column(0).take(row), part.column(1).take(row)], names=["shingle", "size", "doc", "component"])

    every = sets.select("doc", "component", "shingles").mapInArrow(spread, "shingle long, size long, doc long, component long")
    often = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).filter("often > 1")
    own = Window.partitionBy("doc")
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("often", "shingle")) - 1
    return (every.join(often, "shingle").withColumn("place", place)
            .filter(F.col("place") <= (1 - threshold) * F.col("size") + 1e-6)
            .select("shingle", "place", "size", "doc", "component"))


def _meeting(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs of documents of different groups that can still be similar, given where a rare shingle stands in both."""
    # Pairs within the largest group of a shingle need no look, so only the others start one.
    largest = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max_by("component", "n").alias("largest"), F.count(F.lit(1)).alias("groups"))
               .filter("groups > 1").select("shingle", "largest"))
    others = rare.join(largest, "shingle").filter("component != largest").drop("largest")
    others = others.toDF(*[f"_{c}" for c in others.columns])
    common = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))  # shingles that both can share
    return (rare.join(others, (F.col("shingle") == F.col("_shingle")) & (F.col("component") != F.col("_component"))
                      & (common * (1 + threshold) >= threshold * (F.col("size") + F.col("_size")) - 1e-6))
            .select(F.least("doc", "_doc").alias("a"), F.greatest("doc", "_doc").alias("b")).distinct())


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Returns ``doc_id``, ``component_id`` (the smallest id of its group) and
    ``kept`` (true for that one), one row per row of ``docs``.  Case and white
    space do not count.  Null texts are empty, and texts without words form one
    group.  Rows that repeat an id share its group.
    """
    signed = saved(_signed(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col), words), "signatures")
    # Equal texts go through the comparison as one.
    equal = saved(signed.groupBy("digest").agg(F.min("doc_id").alias("doc")), "equal")
    members = signed.select("doc_id", "digest").join(equal, "digest").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    rows = (signed.select("doc_id", "digest", "buckets").join(equal, "digest").filter(F.col("doc_id") == F.col("doc"))
            .select("doc", F.explode("buckets").alias("bucket")).distinct())
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A document whose buckets are full is like many others.
    open_rows = saved(rows.join(sizes, "bucket").withColumn("weight", F.sum("n").over(Window.partitionBy("doc")))
                      .select("doc", "bucket", "weight"), "buckets")
    sets = saved(_likely_in(signed.select(F.col("doc_id").alias("doc"), "shingles"), open_rows), "shingles")
    centres = open_rows.groupBy("bucket").agg(F.max_by("doc", F.struct("weight", "doc")).alias("centre"))
    others = saved(open_rows.join(centres, "bucket").filter("doc != centre").select("doc", "bucket", "centre"), "others")
    pairs = others.select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    links = saved(_similar(pairs, sets, threshold), "links")

    groups = connected_components(links)
    # The centres have met all documents of their buckets, so only the others can still have links there.
    placed = (others.join(groups.select(F.col("id").alias("doc"), "component"), "doc", "left")
              .select("doc", "bucket", F.coalesce("component", "doc").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("bucket"))
    crowds = saved(sets.join(placed.join(mixed, "bucket").select("doc", "component").distinct(), "doc"), "crowds")
    rare = saved(_rare_shingles(crowds, threshold), "rare")
    edges = members.union(links).union(_similar(_meeting(rare, threshold), crowds, threshold))
    groups = connected_components(edges)
    return (signed.select("doc_id").join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
