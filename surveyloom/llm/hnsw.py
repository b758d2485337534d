"""A hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time in numpy."""

from __future__ import annotations

import numpy as np

LINKS = 16          # links of a node in the upper layers; twice as many in the lowest
BUILD_BEAM = 48
BATCH = 1024
STEP = 4            # beam entries expanded at once


def _ranked(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class Graph:
    """The graph of ``vectors`` (n x d, unit length). Node ``n`` stands for "none" in all tables."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        n = len(vectors)
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        random = np.random.default_rng(seed)
        level = np.minimum(np.floor(-np.log(1 - random.random(n)) / np.log(LINKS)).astype(int), 8)
        order = np.lexsort((random.permutation(n), -level))  # upper layers first
        self.entry = int(order[0])
        self.layers = [np.full((n + 1, LINKS * (2 if k == 0 else 1)), n, np.int32) for k in range(level.max() + 1)]
        at = 0
        while at < n:
            batch = order[at:at + max(64, min(BATCH, at))]
            self._insert(batch, level, at)
            at += len(batch)

    def links(self) -> bytes:
        """What :meth:`restored` needs beside the vectors."""
        return np.concatenate([np.array([self.entry], np.int32), *(layer.ravel() for layer in self.layers)]).tobytes()

    @classmethod
    def restored(cls, vectors: np.ndarray, links: bytes) -> Graph:
        """A graph built before, from its vectors and :meth:`links`."""
        graph, tables = cls.__new__(cls), np.frombuffer(links, np.int32)
        graph.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        lowest = 1 + 2 * LINKS * len(graph.vectors)
        graph.entry = int(tables[0])
        graph.layers = [tables[1:lowest].reshape(-1, 2 * LINKS), *tables[lowest:].reshape(-1, len(graph.vectors), LINKS)]
        return graph

    def _insert(self, batch: np.ndarray, level: np.ndarray, known: int) -> None:
        n, own = len(level), self.vectors[batch]
        beside = own @ own.T
        np.fill_diagonal(beside, -2)
        start = np.full((len(batch), 1), self.entry)
        for k in range(len(self.layers) - 1, -1, -1):
            here = level[batch] >= k
            if known:
                near, scores = self._search(k, own, start, BUILD_BEAM if here.any() else STEP)
                start = near[:, :STEP]
            else:
                near, scores = np.full((len(batch), 1), n), np.full((len(batch), 1), -2, np.float32)
            if not here.any():
                continue
            # Vectors that arrive together see each other too.
            peers, close = _ranked(np.broadcast_to(batch[here], (here.sum(), here.sum())), beside[np.ix_(here, here)], LINKS)
            ids, scores = np.hstack([near[here], peers]), np.hstack([scores[here], close])
            ids = np.where(scores > -2, ids, n)
            ids[ids == batch[here][:, None]] = n
            self._connect(k, batch[here], ids, np.where(ids < n, scores, -2).astype(np.float32))

    def _spread(self, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours: first those not closer to a nearer choice than to the node, then the nearest of the others."""
        ids, scores = _ranked(ids, scores, ids.shape[1])
        near = self.vectors[ids]
        between = near @ near.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = ~((between[:, k, :k] >= scores[:, k, None]) & chosen[:, :k]).any(axis=1)
        out, kept = _ranked(ids, np.where(scores > -2, scores + 4 * chosen, -2), count)
        out[kept <= -2] = len(self.vectors) - 1
        return out

    def _connect(self, k: int, nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        none, table = len(self.vectors) - 1, self.layers[k]
        chosen = self._spread(ids, scores, LINKS)
        table[nodes, :chosen.shape[1]] = chosen
        to, back = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        to, back = to[to < none], back[to < none]
        score = np.einsum("ij,ij->i", self.vectors[to], self.vectors[back])
        order = np.lexsort((-score, to))
        to, back = to[order], back[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(to)), bool), to[1:] != to[:-1])))
        place = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        targets = to[first]
        fresh = np.full((len(targets), LINKS), none)
        kept = place < LINKS
        fresh[np.searchsorted(targets, to[kept]), place[kept]] = back[kept]
        fresh[(fresh[:, :, None] == table[targets][:, None, :]).any(axis=2)] = none
        both = np.sort(np.hstack([table[targets], fresh]), axis=1)  # "none" is last
        full = (both < none).sum(axis=1) > table.shape[1]
        table[targets[~full]] = both[~full, :table.shape[1]]
        for part in np.array_split(np.flatnonzero(full), max(1, -(-full.sum() // BATCH))):
            scores = (self.vectors[both[part]] @ self.vectors[targets[part]][:, :, None])[:, :, 0]
            table[targets[part]] = self._spread(both[part], np.where(both[part] < none, scores, -2), table.shape[1])

    def _search(self, k: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found in layer ``k`` for each query, best first, with their cosines."""
        none, table = len(self.vectors) - 1, self.layers[k]
        beam = max(beam, start.shape[1], STEP)
        ids, scores = np.full((len(queries), beam), none), np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros(ids.shape, bool)
        seen = np.zeros((len(queries), none + 1), bool)
        width = start.shape[1]
        ids[:, :width] = start
        scores[:, :width] = np.where(start < none, (self.vectors[start] @ queries[:, :, None])[:, :, 0], -2)
        open_[:, :width] = start < none
        seen[np.arange(len(queries))[:, None], start] = True
        seen[:, none] = True
        live = np.arange(len(queries))
        while len(live):
            waiting = np.where(open_[live], scores[live], -3)
            pick = np.argpartition(-waiting, STEP - 1, axis=1)[:, :STEP]
            real = np.take_along_axis(waiting, pick, 1) > -3
            live, pick, real = live[real.any(axis=1)], pick[real.any(axis=1)], real[real.any(axis=1)]
            if not len(live):
                break
            open_[live[:, None], pick] = False
            near = np.sort(table[np.where(real, ids[live[:, None], pick], none)].reshape(len(live), -1), axis=1)
            fresh = ~seen[live[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[live[:, None], near] = True
            row, column = np.nonzero(fresh)
            found = np.full(near.shape, -2, np.float32)
            found[row, column] = np.einsum("ij,ij->i", self.vectors[near[row, column]], queries[live[row]])
            all_ids, all_scores = np.hstack([ids[live], near]), np.hstack([scores[live], found])
            best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            ids[live], scores[live] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
            open_[live] = np.take_along_axis(np.hstack([open_[live], found > -2]), best, 1)
        return _ranked(ids, scores, beam)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` nearest nodes of each unit vector, best first, and their cosines (-2 for none)."""
        queries = queries.astype(np.float32)
        start = np.full((len(queries), 1), self.entry)
        for k in range(len(self.layers) - 1, 0, -1):
            start = self._search(k, queries, start, STEP)[0]
        return self._search(0, queries, start, beam)
