"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string the encoding of that prefix ends in exactly
one token.  Storing that token per prefix is enough to encode: a token may end
a prefix if the pair it forms with the last token of the shorter prefix is one
that BPE would leave as it is.  Appending bytes only extends the table, and an
edit recomputes it from the edit on until it agrees with the old one again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import workers
from .chunked import BYTE_LEVEL_PATTERN, ID_TYPE, ChunkedEncoder, blocks_of

_vocabularies: dict[str, "Vocabulary"] = {}
_encoders: dict[tuple[str, str], ChunkedEncoder] = {}
workers.keeps("bytes", _vocabularies, _encoders)


class Vocabulary:
    """Tokens by rank, and which neighbours BPE leaves apart."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64 token and its rank; opened once per Python worker."""
        if path not in _vocabularies:
            with open(path, "rb") as file:
                _vocabularies[path] = cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, file)})
        return _vocabularies[path]

    def split_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self.halves:
            text, found = self.tokens[token], None
            for cut in range(1, len(text)):
                left, right = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if left is not None and right is not None and max(left, right) < token and self.stay_apart(left, right, token):
                    found = left, right
                    break
            self.halves[token] = found
        return self.halves[token]

    def stay_apart(self, left: int, right: int, below: int | None = None) -> bool:
        """Whether no merge of rank under ``below`` joins bytes across the border of two tokens.

        The merges that made both tokens are undone from the latest on.  At each
        moment the border would have been closed had the pair on it ranked lower
        than every merge still to come.
        """
        if below is None:
            known = self.apart.get((left, right))
            if known is None:
                if len(self.apart) > 500_000:
                    self.apart.clear()
                known = self.apart[left, right] = self.stay_apart(left, right, len(self.tokens))
            return known
        tokens, ranks = self.tokens, self.ranks
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < below:
                return False
            of_left, of_right = self.split_of(left), self.split_of(right)
            if of_left is None and of_right is None:
                return True
            # Equal merges run from left to right, so the right one is undone first.
            if of_right is None or of_left is not None and left > right:
                below, left = left, of_left[1]
            else:
                below, right = right + 1, of_right[0]


class PrefixTable:
    """The encoding of a byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", []
        self.append(text)

    def _extend(self, end: int) -> None:
        """Find the token that ends the encoding of every further prefix of up to ``end`` bytes."""
        last, known, apart = self.last, self.vocabulary.apart, self.vocabulary.stay_apart
        done = len(last)
        lead = max(0, done - self.vocabulary.longest)
        last += [-1] * (end - done)
        # Tokens come by the byte on which they end, the longest first.
        for at, (token, length) in self.vocabulary.matcher.iter(self.text[lead:end].decode("latin-1")):
            at += lead
            if at < done or last[at] >= 0:
                continue
            before = at - length
            if before >= 0:
                fits = known.get((last[before], token))
                if fits is None:
                    fits = apart(last[before], token)
                if not fits:
                    continue
            last[at] = token

    def append(self, more: bytes) -> None:
        """Add bytes at the end."""
        self.text += more
        self._extend(len(self.text))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace the bytes from ``start`` to ``end``; returns how many prefixes were computed."""
        old, longest = self.last[end:], self.vocabulary.longest
        self.text, self.last = self.text[:start] + new + self.text[end:], self.last[:start]
        moved = start + len(new)
        self._extend(moved)
        while len(self.last) < len(self.text):
            at = len(self.last)
            self._extend(min(len(self.text), at + longest))
            # A last token depends on the bytes and last tokens one token's length back.
            if self.last[at:] == old[at - moved:len(self.last) - moved]:
                steps = len(self.last) - start
                self.last += old[len(self.last) - moved:]
                return steps
        return len(self.last) - start

    def ids(self) -> list[int]:
        """The encoding, read backwards from the last token."""
        out, end, tokens = [], len(self.text), self.vocabulary.tokens
        while end:
            out.append(self.last[end - 1])
            end -= len(tokens[out[-1]])
        return out[::-1]


def text_encoder(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> ChunkedEncoder:
    """Encodes texts, each match of the split ``pattern`` by itself; one per Python worker."""
    workers.enter("bytes")
    if (path, pattern) not in _encoders:
        vocabulary, find, known = Vocabulary.from_file(path), regex.compile(pattern).findall, {}

        def piece_ids(piece: str) -> bytes:
            ids = known.get(piece)
            if ids is None:
                if len(known) > 300_000:
                    known.clear()
                text = piece.encode("utf-8", "replace")
                whole = vocabulary.ranks.get(text)
                ids = array("I", [whole] if whole is not None else PrefixTable(vocabulary, text).ids()).tobytes()
                if len(piece) < 64:
                    known[piece] = ids
            return ids

        def encode(chunks: list[str]) -> list[bytes]:
            return [piece_ids(c) if c[1:].isalpha() and c[0] == " " else b"".join(map(piece_ids, find(c))) for c in chunks]

        _encoders[path, pattern] = ChunkedEncoder(encode)
    return _encoders[path, pattern]


def _id_lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // ID_TYPE.itemsize for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; null and empty texts have no ids.

    ``ranks`` is a file of base64 tokens with their ranks that all workers can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        for batch in batches:
            done = 0
            for block in blocks_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(block)), _id_lists(encoder.encode_block(block))], names=["doc_id", "ids"])
                done += len(block)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def _strings_of(ids: pa.ListArray, strings: pa.LargeBinaryArray) -> list[bytes]:
    """For every list of ids the strings at those places, one after the other."""
    taken = strings.take(ids.flatten())
    ends = np.frombuffer(taken.buffers()[1], np.int64)[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
    joined = memoryview(taken.buffers()[2] or b"")
    return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]


def decode_documents(encoded: DataFrame, ranks: str, digests: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes ``decoded`` from them.

    With ``digests`` the ids and bytes give way to ``n_tokens`` and the SHA-256
    of the decimal ids, joined by spaces, and of the bytes.
    """
    from hashlib import sha256

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary.from_file(ranks).tokens
        numbers = pa.array([b"%d " % i for i in range(len(tokens))], pa.large_binary())
        tokens = pa.array(tokens, pa.large_binary())
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                names, ids = (column.slice(i, 256) for column in batch.columns)
                decoded = _strings_of(ids, tokens)
                if not digests:
                    yield pa.RecordBatch.from_arrays([names, ids, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])
                    continue
                ids_hash = [sha256(x[:-1]).hexdigest() for x in _strings_of(ids, numbers)]
                yield pa.RecordBatch.from_arrays(
                    [names, ids.value_lengths().cast(pa.int64()), pa.array(ids_hash), pa.array([sha256(x).hexdigest() for x in decoded])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id long, {columns}")
