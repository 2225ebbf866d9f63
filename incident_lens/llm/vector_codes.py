"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search.  Every entry has a list of all
entries by their distance from it.  A search walks down the list of the best
entry so far and moves to the list of any better one.  It ends where an entry
is more than twice as far from the best one as the vector part is: by the
triangle inequality no later entry can be nearer.  All arithmetic is on integers, so
ties are exact; they go to the lower number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

#: Scaled components beyond this size are cut to it, which keeps squared distances within 64 bits.
LARGEST = 1 << 26


class Codebook:
    """Entries of one part position, each with its list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.array([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the squared distance of the nearest entry to every row of ``parts``."""
        n, size = len(parts), len(self.entries)
        best = np.zeros(n, np.int64)
        gap = ((parts - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((n, size), bool)
        seen[:, 0] = True
        at, live = np.zeros(n, np.int64), np.arange(n)
        while len(live):
            # Squared: twice the distance is four times its square.
            live = live[self.gaps[best[live], at[live]] <= 4 * gap[live]]
            entry = self.near[best[live], at[live]]
            at[live] += 1
            new = ~seen[live, entry]
            rows, entry = live[new], entry[new]
            seen[rows, entry] = True
            found = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < gap[rows]) | ((found == gap[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], gap[rows], at[rows] = entry[better], found[better], 0
            live = live[at[live] < size]
        return best, gap


def _vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """The usable vectors as integers."""
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.least(F.greatest(v.cast("double") * scale, F.lit(-LARGEST)), F.lit(LARGEST))).cast("int"))
    others = [F.col(f"`{c}`") for c in table.columns if c not in (id_col, vector_col)]
    return table.filter(x.isNotNull() & usable).select(F.col(id_col).alias("vec_id"), whole.alias("whole"), F.struct(F.lit(0), *others).alias("others"))


def _split(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as (part, row, component)."""
    flat = column.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as (part, entry, component), from the vectors with the smallest ids on.

    In each round every entry becomes the rounded-down mean of the parts nearest to it; an entry
    without any stays as it is.
    """
    first = vectors.select("vec_id", "whole").orderBy("vec_id", "whole").limit(entries).collect()
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    size = books.shape[2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            search = [Codebook(b) for b in books]
            sums = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for batch in batches:
                for i in range(0, batch.num_rows, 4000):
                    for part, (book, rows) in enumerate(zip(search, _split(batch.column(0).slice(i, 4000), parts))):
                        np.add.at(sums[part], book.nearest(rows)[0], np.column_stack([rows, np.ones(len(rows), np.int64)]))
            part, entry = np.nonzero(sums[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), *map(pa.array, sums[part, entry].T)],
                                             names=["part", "entry", *(f"s{i}" for i in range(size + 1))])

        names = [f"s{i}" for i in range(size + 1)]
        sums = (vectors.select("whole").mapInArrow(add_up, "part int, entry int, " + ", ".join(f"{c} long" for c in names))
                .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect())
        books = books.copy()
        for part, entry, *total, n in sums:
            books[part, entry] = np.array(total, np.int64) // n
    return books


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Components are multiplied by ``scale`` and rounded down.  The codes have
    ``vec_id``, ``codes`` (one entry number per part), ``error`` (squared distance from the
    entries) and ``others``, a struct with the table's other columns.  Left out are vectors that are null or
    empty, that hold a null or a non-finite component, or whose length differs from that of the first vector; that
    length must be a multiple of ``parts``.  Repeated ids are separate vectors.  With
    fewer than ``entries`` vectors the codebooks are smaller.
    """
    vectors = saved(_vectors(table, id_col, vector_col, scale).filter(F.size("whole") > 0), "vectors")
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, codes array<int>, error long, others {vectors.schema['others'].dataType.simpleString()}"
    first = vectors.orderBy("vec_id", "whole").select(F.size("whole")).first()
    if first is None:
        return table.sparkSession.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64)
    if first[0] % parts:
        raise ValueError(f"Vectors of {first[0]} components cannot be cut into {parts} equal parts.")
    vectors = vectors.filter(F.size("whole") == first[0])
    books = learn_codebooks(vectors, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        for batch in batches:
            for i in range(0, batch.num_rows, 4000):
                part = batch.slice(i, 4000)
                found = [book.nearest(rows) for book, rows in zip(search, _split(part.column(1), parts))]
                codes = np.column_stack([f[0] for f in found]).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sum(f[1] for f in found)), part.column(2)],
                                                 names=["vec_id", "codes", "error", "others"])

    return vectors.select("vec_id", "whole", "others").mapInArrow(encode, schema), books
