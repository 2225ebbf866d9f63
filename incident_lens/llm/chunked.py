"""Tokenising whole texts from remembered chunks.

A text is cut before every space that a visible character follows.  No split
pattern of the supported tokenizers lets a match cross such a cut, so the ids
of the text are the ids of its chunks, one after the other.  Words repeat, and
a repeated chunk costs one dictionary lookup.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from . import workers

ID_TYPE = np.dtype("<u4")
#: How byte-level tokenizers without a split pattern of their own cut a text into pieces.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r" (?=\S)")

_encoders: dict[str, ChunkedEncoder] = {}
workers.keeps("words", _encoders)


class ChunkedEncoder:
    """Ids of texts as bytes, from the ids of their chunks.

    ``encode_chunks`` gives the bytes of each of a list of strings.  A cheap
    ``prepare`` may change texts, before they are cut, to others of equal ids.  About
    ``max_chunks`` chunks and ``max_bytes`` bytes are remembered at most.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], prepare: Callable[[str], str] | None = None,
                 max_chunks: int = 600_000, max_bytes: int = 48 << 20):
        self.encode_chunks, self.prepare = encode_chunks, prepare
        self.max_chunks, self.max_bytes = max_chunks, max_bytes
        self.memory: dict[str, bytes | None] = {}
        self.held = 0

    def _learn(self, chunks: set[str]) -> None:
        memory = self.memory
        new = [c for c in chunks if c not in memory]
        # A space before white space is no cut; None sends such a text to the careful cut.
        whole = [c for c in new if not c[:1].isspace() and c]
        memory.update(dict.fromkeys(new))
        ids = self.encode_chunks([" " + c for c in whole])
        memory.update(zip(whole, ids))
        self.held += sum(map(len, whole)) + sum(map(len, ids))

    def encode_block(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; a null text has none."""
        if self.prepare is not None:
            texts = [self.prepare(text) if text else text for text in texts]
        cut = [text.split(" ") if text else [""] for text in texts]
        firsts = [c.pop(0) for c in cut]
        found = set().union(*cut)
        if len(self.memory) > self.max_chunks or self.held > self.max_bytes:
            # Most chunks never come again; those that are needed now are likely to.
            self.memory = {c: self.memory[c] for c in found if c in self.memory}
            self.held = sum(len(c) + len(ids or b"") for c, ids in self.memory.items())
        self._learn(found)
        get, out = self.memory.__getitem__, []
        for text, first, chunks in zip(texts, self.encode_chunks(firsts), cut):
            try:
                out.append(first + b"".join(map(get, chunks)))
            except TypeError:
                first, *chunks = _CUT.split(text)
                self._learn(set(chunks))
                out.append(self.encode_chunks([first])[0] + b"".join(map(get, chunks)))
        return out


def blocks_of(texts: pa.Array, chars: int = 2 << 20) -> Iterator[list[str | None]]:
    """Runs of texts of about ``chars`` characters, at least one text each; only few texts at a time become strings."""
    block, held = [], 0
    for i in range(0, len(texts), 100):
        for text in texts.slice(i, 100).to_pylist():
            block.append(text)
            held += len(text or "") + 64
            if held >= chars:
                yield block
                block, held = [], 0
    if block:
        yield block


def library_encoder(path: str) -> ChunkedEncoder:
    """The encoder of a byte-level BPE file of the ``tokenizers`` library, opened once per Python worker.

    No special tokens are added, and their strings in a text are ordinary text.
    """
    workers.enter("words")
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        plain = description["pre_tokenizer"]["type"] == "ByteLevel" and not description["normalizer"]
        # Encoding by ranks is so fast that remembering rare chunks is not worth the memory.
        _encoders[path] = (ChunkedEncoder(_rank_chunks(description["model"]["vocab"]), max_chunks=200_000) if plain
                           else ChunkedEncoder(*_library_chunks(path, description)))
    return _encoders[path]


def _rank_chunks(vocabulary: dict[str, int]) -> Callable[[list[str]], list[bytes]]:
    """Encode by the vocabulary's ranks.

    Without a normaliser a byte-level vocabulary gives the same ids in the
    ``tiktoken`` library, several times faster for short strings.
    """
    import tiktoken

    letters = {c: bytes([b]) for b, c in enumerate(_byte_letters())}
    ranks = {b"".join(map(letters.__getitem__, token)): rank for token, rank in vocabulary.items()
             if all(map(letters.__contains__, token))}
    encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda chunks: [array("I", encoding.encode_ordinary(c)).tobytes() for c in chunks]


def _byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte."""
    spare = iter(range(256, 512))
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def _library_chunks(path: str, description: dict) -> tuple[Callable[[list[str]], list[bytes]], Callable[[str], str]]:
    """Normalise and split as the file says, with short ways for plain words, then apply its BPE model.

    The second function puts Latin texts into lower case at once if the file's normaliser does just that to letters.
    """
    import regex
    from tokenizers import Tokenizer

    split = next((s["pattern"]["Regex"] for s in description["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"), None)
    find = regex.compile(split or BYTE_LEVEL_PATTERN).findall
    tokenizer = Tokenizer.from_file(path)
    tokenize = tokenizer.model.tokenize
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    latin = "".join(map(chr, range(0x21, 0x100))).replace("\x85", "").replace("\xa0", "")
    latin_normal = str.lower if normalize(latin) == latin.lower() else None
    written = dict(enumerate(_byte_letters()))
    start = 0 if find(" a") == [" a"] else 1  # whether a word's piece keeps the space before it
    known: dict[str, bytes] = {}

    def piece_ids(piece: str) -> bytes:
        ids = known.get(piece)
        if ids is None:
            if len(known) > 300_000:
                known.clear()
            word = piece if piece.isascii() and piece.isalpha() else piece.encode("utf-8", "replace").decode("latin-1").translate(written)
            ids = known[piece] = array("I", [t.id for t in tokenize(word)]).tobytes()
        return ids

    def encode(chunks: list[str]) -> list[bytes]:
        out = []
        for chunk in chunks:
            if latin_normal is None or not chunk.isascii() and max(chunk) > "\xff":
                chunk = normalize(chunk)
            else:
                chunk = latin_normal(chunk)
            if chunk[1:].isalpha() and chunk[0] == " ":
                out.append(piece_ids(chunk[start:]))
            elif chunk[1:-1].isalpha() and chunk[0] == " " and chunk[-1] in ".,":
                out.append(piece_ids(chunk[start:-1]) + piece_ids(chunk[-1]))
            else:
                out.append(b"".join(map(piece_ids, find(chunk))))
        return out

    def prepare(text: str) -> str:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        return text.lower()

    return encode, prepare if latin_normal else str
