"""Vector compression against a plain search through all entries, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from incident_lens.llm.vector_codes import Codebook, compress_vectors


def plain_search(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


@pytest.mark.parametrize("spread", [1, 3, 500])
def test_search_finds_the_nearest_entry(spread):
    draw = np.random.default_rng(spread)
    entries, parts = draw.integers(-spread, spread + 1, (60, 3)), draw.integers(-2 * spread, 2 * spread + 1, (500, 3))
    best, gap = Codebook(entries).nearest(parts)
    expected = plain_search(parts, entries)
    assert (best == expected[0]).all() and (gap == expected[1]).all()


def test_codes_equal_those_of_plain_rounds(spark):
    draw = np.random.default_rng(8)
    vectors = np.round(draw.normal(size=(400, 8)), 3).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i * 3 % 400, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [None] + [1.0] * 7, 1), (903, [float("inf")] * 8, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, codes int")
    codes, books = compress_vectors(table, entries=16)
    got = {r["vec_id"]: (r["codes"], r["error"]) for r in codes.collect()}

    whole = np.floor(np.array([v for _, v, _ in sorted(rows)]) * 1024).astype(np.int64).reshape(400, 4, 2)
    expected, errors = [], 0
    for part in range(4):
        own, book = whole[:, part], whole[:16, part].copy()
        for _ in range(4):
            best, _ = plain_search(own, book)
            for entry in set(best):
                book[entry] = own[best == entry].sum(axis=0) // (best == entry).sum()
        assert (books[part] == book).all()
        best, gap = plain_search(own, book)
        expected.append(best)
        errors = errors + gap
    assert got == {i: (list(map(int, c)), int(e)) for i, (c, e) in enumerate(zip(zip(*expected), errors))}


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    codes, books = compress_vectors(table)
    assert codes.count() == 0 and books.size == 0
