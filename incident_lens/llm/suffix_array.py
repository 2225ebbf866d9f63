"""Suffix arrays by induced sorting, and their common prefixes, on NumPy arrays.

Suffixes are large or small: greater or less than the suffix after them.  A
leftmost small one follows a large one.  The leftmost small suffixes are sorted
first, by the names of the stretches between them; one sweep up and one down the
array then put every other suffix into its place.  A sweep handles as many
entries at once as cannot affect each other.  With many different names these
would be few, so the names are sorted by doubling instead.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of ``keys``, each one's rank among its equals, the distinct keys and their counts."""
    packed = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    packed.sort()
    order, ordered = packed & 0xFFFFFFFF, packed >> 32
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    return order, np.arange(len(keys)) - np.repeat(starts, counts), ordered[starts], counts


def _sweep(array: np.ndarray, text: np.ndarray, moves: np.ndarray, heads: np.ndarray) -> None:
    """Put the suffix before each entry behind the head of its letter, if ``moves`` says so, in the order of the entries."""
    at, step, n = 0, 1024, len(array)
    while at < n:
        block = array[at:at + step]
        held = np.flatnonzero(block > 0)
        before = block[held] - 1
        going = moves[before]
        held, before = held[going], before[going]
        end = min(at + step, n)
        if len(before):
            letters = text[before]
            reach = np.minimum.accumulate(heads[letters])
            # Entries from the first place that this block fills are not final yet.
            early = held[1:] + at >= reach[:-1]
            if early.any():
                keep = int(early.argmax()) + 1
                before, letters, end = before[:keep], letters[:keep], int(reach[keep - 1])
            end = min(end, int(reach[len(before) - 1]))
            order, rank, distinct, counts = _ranks(letters)
            array[heads[letters[order]] + rank] = before[order]
            heads[distinct] += counts
        step = min(max(2 * (end - at), 64), 1 << 17)
        at = end


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    n = len(text)
    array = np.full(n, -1, np.int32)
    if len(seeds):
        order, rank, distinct, counts = _ranks(text[seeds])
        array[np.repeat(ends[distinct] - counts, counts) + rank] = seeds[order]
    heads = starts.copy()
    array[heads[text[-1]]] = n - 1  # the end of the text comes before everything
    heads[text[-1]] += 1
    _sweep(array, text, ~small, heads)
    array[(array >= 0) & small[array]] = -1
    _sweep(array[::-1], text, small, n - ends)
    return array


def _names(text: np.ndarray, ordered: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Number the stretches between leftmost small suffixes; equal neighbours in ``ordered`` share a number."""
    following = np.empty(len(text), np.int32)
    following[marks] = np.append(marks[1:], len(text) - 1)
    size = following[ordered] - ordered
    same = size[1:] == size[:-1]
    last = marks[-1]  # only this stretch holds the end of the text
    same &= (ordered[1:] != last) & (ordered[:-1] != last)
    live, depth = np.flatnonzero(same), 0
    while len(live):
        equal = text[ordered[live] + depth] == text[ordered[live + 1] + depth]
        same[live[~equal]] = False
        live = live[equal]
        live = live[size[live] > depth]
        depth += 1
    return np.concatenate([[0], np.cumsum(~same)]).astype(np.int32)


def _doubled(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by twice as many letters in every round; only those that are still equal take part."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    new = np.concatenate([[True], text[order[1:]] != text[order[:-1]]])
    rank, moved, live, width = np.full(n + 1, -1), order, np.arange(n), 0
    while True:
        starts = np.flatnonzero(new[live])
        rank[moved] = np.repeat(live[starts], np.diff(np.append(starts, len(live))))
        live = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(live):
            return order
        width = max(1, 2 * width)
        moved = order[live]
        keys = (rank[moved] << 32) + rank[np.minimum(moved + width, n)] + 1
        by = np.argsort(keys)
        keys, moved = keys[by], moved[by]
        order[live] = moved
        new[live] = np.concatenate([[True], keys[1:] != keys[:-1]])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (integers from 0 on) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    text = text.astype(np.int32, copy=False)
    change = np.sign(np.diff(text)).astype(np.int8)
    where = np.where(change != 0, np.arange(n - 1), n - 1)
    where = np.minimum.accumulate(where[::-1])[::-1]
    small = np.append(np.append(change, -1)[where] > 0, False)
    marks = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    ends = np.cumsum(np.bincount(text))
    starts = np.concatenate([[0], ends[:-1]])
    if len(marks) > 1:
        array = _induce(text, small, marks, ends, starts)
        leftmost = np.zeros(n, bool)
        leftmost[marks] = True
        ordered = array[leftmost[array]]
        names = _names(text, ordered, marks)
        if names[-1] + 1 < len(marks):
            of = np.empty(n, np.int32)
            of[ordered] = names
            ordered = marks[_doubled(of[marks])]
        marks = ordered
    return _induce(text, small, marks, ends, starts)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For every position of ``text``, how long its suffix agrees with the one before it in ``array``."""
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[array[1:]] = array[:-1]
    # Where the letters to the left agree as well, the length follows from the position to the left.
    own = np.ones(n, bool)
    inner = np.flatnonzero((before[1:] > 0)) + 1
    own[inner] = text[inner - 1] != text[before[inner] - 1]
    start = np.flatnonzero(own)
    length = np.zeros(n, np.int32)
    live, depth = start[before[start] >= 0], 0
    while len(live):
        live = live[np.maximum(live, before[live]) + depth < n]
        live = live[text[live + depth] == text[before[live] + depth]]
        depth += 1
        length[live] = depth
    return length[start][np.cumsum(own) - 1] - (np.arange(n, dtype=np.int32) - start[np.cumsum(own) - 1])
