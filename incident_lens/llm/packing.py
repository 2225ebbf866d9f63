"""Packing documents into training windows by best fit, longest pieces first.

Every document is tokenised whole and ends with an end id.  Overlong ones are
first cut into full windows; what is left goes, longest first, into the open
window that it fills most tightly.  A segment tree over remaining capacities
finds that window.  Each task packs its own documents in pools of bounded
size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunked import ID_TYPE, blocks_of, library_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, window_id: int) -> None:
        if room:
            self.at[room].append(window_id)
            self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room for ``length``."""
        node, counts = length + self.leaves, self.counts
        while not counts[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()


def fit_windows(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """(window, offset) of each piece of at most ``window`` tokens, and the number of windows."""
    windows, used, where = OpenWindows(window), 0, [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take_tightest(lengths[i])
        if found is None:
            found, used = (window, used), used + 1
        where[i] = found[1], window - found[0]
        windows.add(found[0] - lengths[i], found[1])
    return where, used


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   pool_tokens: int = 6_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    Returns one row per piece: ``ids`` (little-endian unsigned 32-bit) are the
    document's tokens from ``start`` on, ``doc_tokens`` counts all of them with
    the end id, and the piece lies at ``offset`` of sequence ``sequence_id``.
    Null and empty texts are the end id alone.  ``tokenizer`` is a file of the
    tokenizers library that all workers can open.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end, width = end_id.to_bytes(4, "little"), ID_TYPE.itemsize

    def rows_of(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pieces), 2000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces[i:i + 2000]), schema)],
                                             schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        pool: list[tuple] = []
        held = 0

        def emptied() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            where, used = fit_windows([p[2] for p in pool], window)
            yield from rows_of([(*p, sequence + w, offset) for p, (w, offset) in zip(pool, where)])
            sequence, held = sequence + used, 0
            pool.clear()

        for batch in batches:
            names = batch.column(0).to_pylist()
            done = 0
            for block in blocks_of(batch.column(1)):
                full = []
                for name, ids in zip(names[done:], encoder.encode_block(block)):
                    ids += end
                    tokens = len(ids) // width
                    whole = tokens // window * window
                    for start in range(0, whole, window):
                        full.append((name, start, window, ids[start * width:(start + window) * width], tokens, sequence, 0))
                        sequence += 1
                    if whole < tokens:
                        pool.append((name, whole, tokens - whole, ids[whole * width:], tokens))
                        held += tokens - whole
                done += len(block)
                yield from rows_of(full)
                if held >= pool_tokens:
                    yield from emptied()
        yield from emptied()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)
