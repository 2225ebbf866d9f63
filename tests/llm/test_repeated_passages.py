"""Repeated passages and suffix arrays against brute force on small made-up texts."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_lens.llm import suffix_array as suffix_arrays
from incident_lens.llm.repeated_passages import repeated_passages
from incident_lens.llm.suffix_array import common_prefixes, suffix_array
from incident_lens.session import workspace_root


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(0, 30), max_size=40),
                 st.lists(st.integers(0, 3), min_size=1, max_size=6).map(lambda part: part * 9)))
def test_suffixes_are_sorted(letters):
    text = np.array(letters, np.int32)
    array = suffix_array(text)
    assert array.tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
    lengths = common_prefixes(text, array) if letters else []
    for one, other in zip(array, array[1:]):
        same = [a == b for a, b in zip(letters[one:], letters[other:])] + [False]
        assert lengths[other] == same.index(False)


def test_suffixes_are_placed_in_large_blocks(monkeypatch):
    draw, blocks = random.Random(5), []
    text = np.frombuffer("".join(draw.choices("abcdefgh ", k=100_000)).encode(), np.uint8)
    ranks = suffix_arrays._ranks
    monkeypatch.setattr(suffix_arrays, "_ranks", lambda keys: blocks.append(len(keys)) or ranks(keys))
    suffix_array(text)
    assert len(blocks) < 1000


def removed_by_hand(rows: list[tuple], length: int) -> list[tuple]:
    first, out = {}, []
    texts = [(float("inf") if i is None else i, i, (t or "").encode()) for i, t in rows]
    for order, _, data in texts:
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            first[piece] = min(first.get(piece, float("inf")), order)
    for order, doc, data in texts:
        gone = np.zeros(len(data) + 2, bool)
        for at in range(len(data) - length + 1):
            if first[data[at:at + length]] < order:
                gone[at + 1:at + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        spans = [tuple(map(int, pair)) for pair in edges.reshape(-1, 2)]
        out.append((doc, len(data), spans, bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return out


@pytest.mark.parametrize("crowd", [30_000, 3])
def test_removes_what_earlier_documents_hold(spark, crowd):
    draw = random.Random(3)
    words = ["river", "stone", "über", "market", "日本", "lamp", "seven", "a", "winter", "ok"]
    passages = [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(4)]
        rows.append((doc, " ".join([parts[0], draw.choice(passages), parts[1], draw.choice(passages)[draw.randint(0, 9):], parts[2]])))
    rows += [(70, rows[0][1]), (71, "x" * 300), (72, "x" * 120), (None, rows[0][1]), (None, rows[0][1] + "!"), (73, None), (74, ""),
             (75, "short"), (76, rows[3][1]), (76, rows[3][1]), (77, "ab" * 49 + "\0"), (78, "\0" + "ab" * 40)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, mark int")
    got = [(r["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"]))
           for r in repeated_passages(table, crowd=crowd, shard_bytes=5_000).collect()]
    assert sorted(got, key=repr) == sorted(removed_by_hand(rows, 50), key=repr)


def test_large_intermediate_tables_are_freed(spark):
    text = "the same long passage of text, which is in every one of these documents "
    table = spark.createDataFrame([(i, f"{i} {text * 2}{i}") for i in range(20)], "doc_id long, text string")
    shared = Path(workspace_root(spark).removeprefix("file:")) / "llm"
    before = set(shared.glob("*"))
    assert repeated_passages(table).count() == 20
    assert {path.name.rsplit("-", 1)[0] for path in set(shared.glob("*")) - before} == {"shared-anchors", "cuts"}


def test_an_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
