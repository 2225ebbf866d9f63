"""Token-id files: entropy-coded blocks of whole documents in ascending id order.

A set of token files is a folder with three Parquet tables.  ``blocks`` holds
the coded ids, about ``block_tokens`` to a block, with the document ids, their
token counts and the checkpoints for decoding; ``codebook`` holds the code
length of every id, from its count over all documents; ``files`` says how
many tokens lie before each file.  Any block decodes by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import join_path
from .chunked import ID_TYPE, blocks_of, library_encoder
from .huffman import Codebook, code_lengths
from .storage import new_folder

MOST_BITS = 20
BLOCKS = ("file int, first long, doc_ids array<long>, doc_tokens array<long>, n long, bits binary, checkpoints binary")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the ids of every whole text and ``end_id`` as little-endian unsigned integers.

    Two bytes an id if the end id and all others fit, else four; ``wide`` tells which.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("wide", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            done = 0
            for block in blocks_of(batch.column(1)):
                out, wide = [], []
                for ids in encoder.encode_block(block):
                    ids = np.frombuffer(ids + end, ID_TYPE)
                    wide.append(bool(ids.max() > 0xFFFF))
                    out.append(ids.tobytes() if wide[-1] else ids.astype("<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(block)), pa.array(out, pa.binary()), pa.array(wide)], schema=schema)
                done += len(block)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id long, ids binary, wide boolean")


def _ids(data: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(data, ID_TYPE if wide else "<u2")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs over all documents; every task sends one row per id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for data, wide in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(_ids(data, wide))
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_tokens: int = 1 << 18) -> None:
    """Tokenise all documents and write them to ``path`` in ascending order of ``id_col``.

    Null and empty texts hold the end id alone; null ids come first.  Only the
    counts of the vocabulary and of the files pass through the driver.
    """
    spark = docs.sparkSession
    staged = new_folder(spark, "tokens")
    tokenized(docs, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)
    counts = sorted(count_ids(tokens).collect())
    ids = np.array([r["id"] for r in counts], np.int64)
    lengths = code_lengths(np.array([r["n"] for r in counts], np.int64), MOST_BITS)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id long, bits int").coalesce(1) \
        .write.parquet(join_path(path, "codebook"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, file, first = Codebook(ids, lengths, MOST_BITS), TaskContext.get().partitionId(), 0
        names: list = []
        parts: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            nonlocal first, held
            bits, checkpoints = book.encode(np.concatenate(parts))
            row = (file, first, list(names), [len(p) for p in parts], held, bits, checkpoints)
            first, held = first + held, 0
            names.clear()
            parts.clear()
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for name, data, wide in zip(*(c.to_pylist() for c in batch.columns)):
                names.append(name)
                parts.append(_ids(data, wide))
                held += len(parts[-1])
                if held >= block_tokens:
                    yield block()
        if parts:
            yield block()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCKS)
     .write.option("compression", "none").parquet(join_path(path, "blocks")))
    sizes = spark.read.parquet(join_path(path, "blocks")).groupBy("file").agg(F.sum("n").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).coalesce(1) \
        .write.parquet(join_path(path, "files"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a set of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).
    """
    book = sorted(spark.read.parquet(join_path(path, "codebook")).collect())
    ids, lengths = np.array([r["id"] for r in book], np.int64), np.array([r["bits"] for r in book], np.uint8)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Codebook(ids, lengths, MOST_BITS)
        for batch in batches:
            for i in range(batch.num_rows):
                start, names, tokens, n, bits, checkpoints = (c[i].as_py() for c in batch.columns)
                data, ends = code.decode(bits, checkpoints, n).tobytes(), np.cumsum(tokens)
                starts = ends - tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + starts), pa.array(tokens, pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], schema=schema)

    blocks = spark.read.parquet(join_path(path, "blocks"))
    files = spark.read.parquet(join_path(path, "files"))
    return (blocks.join(F.broadcast(files), "file")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "doc_tokens", "n", "bits", "checkpoints")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))
