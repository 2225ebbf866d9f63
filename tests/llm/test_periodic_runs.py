"""Periodic runs against a plain search through all periods, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from incident_lens.llm.periodic_runs import periodic_runs, z_function


def runs_by_hand(words: list[str]) -> list[tuple]:
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1) if end == start else end
    return sorted((start, period, length) for (start, length), period in found.items())


def test_z_function():
    draw = random.Random(1)
    for _ in range(200):
        items = draw.choices("ab", k=draw.randint(1, 30))
        expected = [next((k for k in range(len(items) - i) if items[k] != items[i + k]), len(items) - i) for i in range(len(items))]
        assert z_function(items) == expected


def test_runs_equal_those_of_a_plain_search(spark):
    draw = random.Random(2)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a a a a a"), (5, "a a\ta\na a  a"), (None, "x y " * 9), (None, "x y " * 9), (6, "a" + " b" * 900),
            (7, " ".join(["a b a c"] * 300)), (8, "no break " * 8)]
    for doc in range(10, 200):
        words = []
        for _ in range(draw.randint(1, 5)):
            part = [draw.choice("abc" if doc % 2 else "abcdefghijklmnopqrstuvwxyz") for _ in range(draw.choice([1, 2, 3, 7, 20, 45]))]
            words += (part * draw.randint(1, 9))[draw.randint(0, 3):]
        rows.append((doc, " ".join(words)))
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int").repartition(3)
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(table).collect()]
    expected = []
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs, kept = runs_by_hand(words), np.ones(len(words), bool)
        for start, period, length in runs:
            kept[start + period:start + length] = False
        expected.append((doc, runs, " ".join(w for w, k in zip(words, kept) if k)))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
