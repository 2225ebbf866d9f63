"""Runs of words that repeat with a fixed period, found in tiles of a size that fits the period.

Periods are taken by octaves.  For each octave a document is cut into overlapping
tiles, each with a boundary in its middle.  A run of four periods or more crosses a boundary, and
the Z-function of the text before and after it tells for every period how far words agree with those one
period on.  What a tile sees of a run is a fragment.  Fragments are shuffled by document and period
and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

REPEATS, SHORTEST = 4, 6
#: Boundaries with more periods than this still open get the linear Z-function, which long repeats of few words need.
CROWDED = 32
#: How many pairs of words are compared at once.
BLOCK = 1 << 19


def z_function(items: list) -> list[int]:
    """For every place of ``items``, how many items from there on agree with those from the start on."""
    n, left, right = len(items), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _agreement(words: np.ndarray, one: np.ndarray, other: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``one`` and from ``other`` on agree in direction ``step``, up to ``most``."""
    length, live, width = np.zeros(len(one), np.int64), np.arange(len(one)), 2
    while len(live):
        ahead = step * (length[live, None] + np.arange(width))
        # Before the first and after the last document stand words that equal no other.
        same = words[np.clip(one[live, None] + ahead, 0, len(words) - 1)] == words[np.clip(other[live, None] + ahead, 0, len(words) - 1)]
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        length[live] += run
        live = live[(run == width) & (length[live] < most)]
        width = min(2 * width, most, max(2, BLOCK // max(len(live), 1)))
    return np.minimum(length, most)


def fragments(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the tiles of all documents see: periods, and the first and the end of the places whose word returns a period on.

    ``words`` holds the words of all documents as numbers.  Before, between and after them stand numbers that occur once.
    """
    out = []
    starts = np.cumsum(sizes + 1) - sizes
    tile = 2
    while len(sizes) and REPEATS * tile // 2 <= sizes.max():
        large = np.flatnonzero(sizes >= max(SHORTEST, REPEATS * tile // 2))
        counts = -(-sizes[large] // tile)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        boundaries = np.repeat(starts[large], counts) + places * tile
        periods = np.arange(tile // 2, tile)
        rows = max(1, BLOCK // len(periods))
        for i in range(0, len(boundaries), rows):
            part = boundaries[i:i + rows]
            at, period = np.nonzero(words[part, None] == words[np.minimum(part[:, None] + periods, len(words) - 1)])
            out.append(_tile_fragments(words, part[at], periods[period], tile))
        tile *= 2
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def _tile_fragments(words: np.ndarray, boundary: np.ndarray, period: np.ndarray, tile: int) -> tuple[np.ndarray, ...]:
    """The fragments at the given boundaries and periods that are long enough for a run."""
    needed, reach = np.maximum(SHORTEST, REPEATS * period) - period, max(3 * tile, SHORTEST)
    # A few words on, most chance agreements have ended.
    near = min(16, reach)
    after, before = _agreement(words, boundary, boundary + period, 1, near), _agreement(words, boundary - 1, boundary - 1 + period, -1, near)
    open_ends = (after == near) | (before == near) | (after + before >= needed)
    boundary, period, needed = boundary[open_ends], period[open_ends], needed[open_ends]
    if not len(boundary):
        return boundary, boundary, boundary
    crowds, of, sizes = np.unique(boundary, return_inverse=True, return_counts=True)
    after, before = np.zeros(len(boundary), np.int64), np.zeros(len(boundary), np.int64)
    few = sizes[of] <= CROWDED
    after[few] = _agreement(words, boundary[few], boundary[few] + period[few], 1, reach)
    before[few] = _agreement(words, boundary[few] - 1, boundary[few] - 1 + period[few], -1, reach)
    for crowd in np.flatnonzero(sizes > CROWDED):
        b, own = int(crowds[crowd]), np.flatnonzero(of == crowd)
        after[own] = np.array(z_function(words[b:b + reach + tile].tolist()))[period[own]]
        low = max(b - reach, 0)
        ahead = words[low:b + tile][::-1].tolist()
        back = z_function([*ahead[len(ahead) - (b - low):], None, *ahead])
        before[own] = np.array(back)[b - low + 1 + len(ahead) - (b - low) - period[own]]
    after, before = np.minimum(after, reach), np.minimum(before, reach)
    long = after + before >= needed
    return period[long], (boundary - before)[long], (boundary + after)[long]


def _seen(docs: DataFrame) -> DataFrame:
    """The words of every document, parted by one space, and the fragments that its tiles see."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                part = batch.slice(i, 250)
                texts = [(text or b"").split() for text in part.column(1).to_pylist()]
                sizes = np.array([len(t) for t in texts])
                numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
                words = -1 - np.arange(sizes.sum() + len(sizes) + 1)
                starts = np.cumsum(sizes + 1) - sizes
                inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                words[inside] = numbers
                period, first, end = fragments(words, sizes)
                doc = np.searchsorted(starts, first, side="right") - 1
                order = np.argsort(doc, kind="stable")
                found = pa.StructArray.from_arrays([pa.array(c[order]) for c in (period, first - starts[doc], end - starts[doc])],
                                                   names=["period", "first", "end"])
                offsets = np.searchsorted(doc[order], np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([b" ".join(t) for t in texts], pa.binary()), pa.ListArray.from_arrays(offsets, found)],
                                                 names=["doc_id", "words", "fragments"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(look, f"doc_id {id_type}, words binary, fragments array<struct<period:long,first:long,end:long>>")


def _stitched(seen: DataFrame) -> DataFrame:
    """The runs of every document, from its fragments."""
    own = Window.partitionBy("row", "period").orderBy("first", "end")
    apart = F.col("first") > F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (seen.select("row", F.inline("fragments")).distinct().withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0))))
    runs = pieces.groupBy("row", "period", "run").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    # A run also repeats with the multiples of its period.
    runs = runs.groupBy("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length")).agg(F.min("period").alias("period"))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of words that repeat four times or more, and the text without the repeats.

    Words are parted by spaces, tabs and line ends.  A run is a stretch with a smallest period of q words that has at least
    4 q and 6 words and that no neighbouring word extends.  Returns one row per row of ``docs``: ``doc_id``, ``runs``
    (structs of ``start``, ``period`` and ``length`` in words, in that order) and ``collapsed``, the words that no run
    holds after its first period, parted by one space.  Null texts have no words.  Ids can be null or repeat; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.encode(text_col, "UTF-8").alias("data"))
    seen = saved(_seen(texts).withColumn("row", F.monotonically_increasing_id()), "seen", "zstd")
    some = seen.filter(F.size("fragments") > 0)
    found = some.select("row", "doc_id", "words").join(_stitched(some), "row")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                # Counts how many runs start and end to repeat at each word.
                edges = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    edges[run["start"] + run["period"]] += 1
                    edges[run["start"] + run["length"]] -= 1
                kept.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(kept, pa.binary())], names=["doc_id", "runs", "collapsed"])

    id_type = seen.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start:long,period:long,length:long>>, collapsed binary"
    found = found.select("doc_id", "words", "runs").mapInArrow(collapse, schema)
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")
    rest = seen.filter(F.size("fragments") == 0).select("doc_id", none.alias("runs"), F.col("words").alias("collapsed"))
    return rest.unionByName(found).withColumn("collapsed", F.decode("collapsed", "UTF-8"))
