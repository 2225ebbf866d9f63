"""Hierarchical navigable small-world graphs over one shard of unit vectors.

Searches run for many queries side by side: each keeps a beam of its nearest
nodes so far and expands the best ones not yet expanded.
"""

from __future__ import annotations

import numpy as np

LINKS, SPREAD = 16, 4


def _best(ids: np.ndarray, near: np.ndarray, size: int, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``size`` nearest entries of every row, nearest first."""
    if near.shape[1] > size:
        top = np.argpartition(-near, size - 1, axis=1)[:, :size]
        ids, near, *more = (np.take_along_axis(x, top, 1) for x in (ids, near, *more))
    order = np.argsort(-near, axis=1, kind="stable")
    return tuple(np.take_along_axis(x, order, 1) for x in (ids, near, *more))


class SmallWorld:
    """A graph whose layer 0 holds all vectors and whose upper layers hold ever fewer of them."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48, seed: int = 3) -> SmallWorld:
        """Insert all vectors in batches, each no larger than half of what is there."""
        n, draw = len(vectors), np.random.default_rng(seed)
        level = np.minimum((-np.log(draw.random(n) + 1e-12) / np.log(LINKS)).astype(int), 6)
        order = np.argsort(-level, kind="stable")  # the upper layers come first
        graph = cls(vectors, [np.full((n, 2 * LINKS), -1, np.int32) for _ in range(level.max() + 1)], int(order[0]))
        done = 1
        while done < n:
            new = order[done:done + min(512, max(1, done // 2))]
            start = np.full((len(new), 1), graph.entry)
            for layer in range(len(graph.layers) - 1, -1, -1):
                found, near = graph._search(vectors[new], start, beam if layer <= level[new].max() else 1, layer)
                start = found[:, :4]
                here = level[new] >= layer
                if here.any():
                    graph._connect(new[here], found[here], near[here], layer)
            done += len(new)
        return graph

    def _search(self, queries: np.ndarray, start: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for every query (-1: none) and their cosines, nearest first."""
        rows, links = np.arange(len(queries))[:, None], self.layers[layer]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for -1
        seen[:, -1] = True
        seen[rows, start] = True
        ids = np.concatenate([start, np.full((len(queries), max(0, beam - start.shape[1])), -1)], axis=1)
        near = np.where(ids >= 0, np.einsum("qbd,qd->qb", self.vectors[ids], queries), -np.inf)
        opened = ids < 0
        while True:
            waiting = np.where(opened, -np.inf, near)
            pick = np.argpartition(-waiting, min(SPREAD, beam) - 1, axis=1)[:, :min(SPREAD, beam)]
            live = np.isfinite(np.take_along_axis(waiting, pick, 1))
            active = np.flatnonzero(live.any(axis=1))
            if not len(active):
                return _best(ids, near, beam)
            np.put_along_axis(opened, pick, True, 1)
            nodes = np.where(live, np.take_along_axis(ids, pick, 1), -1)[active]
            more = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[active[:, None], more]] = -1
            seen[active[:, None], more] = True
            cosine = np.where(more >= 0, np.einsum("qbd,qd->qb", self.vectors[more], queries[active]), -np.inf)
            joined = _best(np.concatenate([ids[active], more], axis=1), np.concatenate([near[active], cosine], axis=1), beam,
                           np.concatenate([opened[active], more < 0], axis=1))
            ids[active], near[active], opened[active] = joined

    def _choose(self, found: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
        """Neighbours that are nearer to the node than to each other, then the nearest of the rest."""
        vectors = self.vectors[found]
        between = np.einsum("qad,qbd->qab", vectors, vectors)
        chosen = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            blocked = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
            chosen[:, k] = ~blocked & (found[:, k] >= 0) & (chosen.sum(axis=1) < size)
        ids, near = _best(found, np.where(found < 0, -np.inf, near + 4.0 * chosen), size)
        return np.where(np.isfinite(near), ids, -1)

    def _connect(self, new: np.ndarray, found: np.ndarray, near: np.ndarray, layer: int) -> None:
        """Link new nodes with what they found and with each other, and the other way round."""
        links = self.layers[layer]
        own = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(own, -np.inf)
        among = np.broadcast_to(new, own.shape)
        few = min(LINKS, len(new))
        also, also_near = _best(among, own, few)
        found = np.concatenate([found, np.where(np.isfinite(also_near), also, -1)], axis=1)
        found, near = _best(found, np.concatenate([near, also_near], axis=1), 3 * LINKS)
        picked = self._choose(found, near, LINKS)
        links[new, :LINKS] = np.pad(picked, ((0, 0), (0, LINKS - picked.shape[1])), constant_values=-1)
        source, target = np.repeat(new, picked.shape[1]), picked.ravel()
        source, target = source[target >= 0], target[target >= 0]
        cosine = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-cosine, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        keep = place < 2 * LINKS
        back = np.full((len(nodes), 2 * LINKS), -1, np.int64)
        back[np.repeat(np.arange(len(nodes)), counts)[keep], place[keep]] = source[keep]
        both = np.sort(np.concatenate([links[nodes], back], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        near = np.where(both >= 0, np.einsum("nbd,nd->nb", self.vectors[both], self.vectors[nodes]), -np.inf)
        both, near = _best(both, near, 4 * LINKS)
        links[nodes] = self._choose(both, near, 2 * LINKS)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) with a cosine of ``least`` or more.

        A query whose whole beam lies that near is searched again with a wider one.
        """
        rows, nodes, left = [], [], np.arange(len(queries))
        while len(left):
            beam = min(beam, len(self.vectors))
            start = np.full((len(left), 1), self.entry)
            for layer in range(len(self.layers) - 1, 0, -1):
                start = self._search(queries[left], start, 4, layer)[0]
            ids, near = self._search(queries[left], start[:, :beam], beam, 0)
            full = (near[:, -1] >= least) & (beam < len(self.vectors))
            at, column = np.nonzero((near >= least) & ~full[:, None])
            rows.append(left[at])
            nodes.append(ids[at, column])
            left, beam = left[full], beam * 4
        return np.concatenate([np.empty(0, int), *rows]), np.concatenate([np.empty(0, int), *nodes])
