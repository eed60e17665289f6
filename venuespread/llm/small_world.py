"""A hierarchical navigable small-world graph over unit vectors, built and searched for many vectors at once."""

from __future__ import annotations

import numpy as np

LINKS = 12  # neighbours of a node on a level; twice as many on the lowest


class SmallWorld:
    """Each level links a tenth of the nodes below it; a search descends from the top and widens on the lowest.

    A vector whose similarity to a node is ``cover`` or more does not become a
    node: it hangs on that one, as ``node`` tells, so that dense regions stay small.
    """

    def __init__(self, vectors: np.ndarray, beam: int = 48, cover: float = np.inf):
        self.x = vectors.astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(0)
        self.level = np.minimum(4, np.floor(-np.log(rng.uniform(size=n)) / np.log(10)).astype(int)) if n else np.zeros(0, int)
        self.links = [np.full((n, LINKS * (2 if lv == 0 else 1)), -1, np.int32) for lv in range(1 + max(self.level, default=0))]
        # Nodes of high levels come first, so that every later one finds an entry; batches double in size.
        order, at = np.argsort(-self.level, kind="stable"), 1
        self.entry, self.node = int(order[0]) if n else -1, np.arange(n)
        while at < n:
            size = min(at, 256, n - at)
            self._insert(order[at : at + size], beam, cover)
            at += size

    def _insert(self, new: np.ndarray, beam: int, cover: float) -> None:
        near, levels = np.full((len(new), 1), self.entry), []
        for lv in range(len(self.links) - 1, -1, -1):
            found, sims = self._search(self.x[new], near, beam if (self.level[new] >= lv).any() else 1, lv)
            near = found[:, :1]
            levels.append((lv, found))
        # Nodes of one batch may be neighbours too.
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -np.inf)
        free = sims[:, 0] < cover
        self.node[new[~free]] = near[~free, 0]
        for i in np.flatnonzero(free & (np.tril(among) >= cover).any(1)):
            peers = np.flatnonzero(free[:i] & (among[i, :i] >= cover))
            if len(peers):
                free[i], self.node[new[i]] = False, new[peers[0]]
        for lv, found in levels:
            here = free & (self.level[new] >= lv)
            if here.any():
                rows, between = new[here], among[np.ix_(here, here)]
                peers = np.argsort(-between, 1)[:, :LINKS]
                ids = np.concatenate([found[here], np.where(np.isfinite(np.take_along_axis(between, peers, 1)), rows[peers], -1)], 1)
                chosen = self._diverse(rows, ids, self.links[lv].shape[1] // 2)
                self.links[lv][rows, : chosen.shape[1]] = chosen
                self._link_back(rows, chosen, lv)

    def _diverse(self, nodes: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
        """Of candidates, nearest first, keep those nearer to the node than to any kept one; fill up with the rest."""
        sims = np.where(ids >= 0, np.einsum("nd,ncd->nc", self.x[nodes], self.x[ids]), -np.inf)
        order = np.argsort(-sims, 1, kind="stable")
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        between = (x := self.x[ids]) @ x.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            near = np.where(kept, between[:, c], -np.inf).max(1, initial=-np.inf)
            kept[:, c] = (ids[:, c] >= 0) & (near < sims[:, c]) & (kept.sum(1) < most)
        repeat = np.zeros(ids.shape, bool)
        for c in range(1, ids.shape[1]):
            repeat[:, c] = (ids[:, :c] == ids[:, c : c + 1]).any(1)
        rank = np.where(ids < 0, 3, np.where(repeat, 2, np.where(kept, 0, 1)))
        pick = np.argsort(rank, 1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(rank, pick, 1) < 2, np.take_along_axis(ids, pick, 1), -1)

    def _link_back(self, rows: np.ndarray, chosen: np.ndarray, lv: int) -> None:
        source, target = np.repeat(rows, chosen.shape[1]), chosen.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(nodes), min(64, counts.max(initial=0))), -1)
        slot = np.arange(len(target)) - np.repeat(first, counts)
        fits = slot < wide.shape[1]  # further nodes of the batch still link to this one themselves
        wide[np.repeat(np.arange(len(nodes)), counts)[fits], slot[fits]] = source[fits]
        self.links[lv][nodes] = self._pad(self._diverse(nodes, np.concatenate([self.links[lv][nodes], wide], 1), self.links[lv].shape[1]), lv)

    def _pad(self, ids: np.ndarray, lv: int) -> np.ndarray:
        return np.pad(ids, ((0, 0), (0, self.links[lv].shape[1] - ids.shape[1])), constant_values=-1)

    def _search(self, q: np.ndarray, start: np.ndarray, beam: int, lv: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found for each query on a level, best first; -1 where there are fewer."""
        n, links = len(q), self.links[lv]
        ids, sims = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
        done, seen = np.zeros((n, beam), bool), np.zeros((n, len(self.x)), bool)
        ids[:, :1], sims[:, 0] = start, np.einsum("nd,nd->n", q, self.x[start[:, 0]])
        seen[np.arange(n), start[:, 0]] = True
        active = np.arange(n)
        while len(active):
            open_sims = np.where(done[active] | (ids[active] < 0), -np.inf, sims[active])
            best = open_sims.argmax(1)
            more = np.isfinite(open_sims[np.arange(len(active)), best])
            active, best = active[more], best[more]
            if not len(active):
                break
            done[active, best] = True
            around = links[ids[active, best]]
            fresh = (around >= 0) & ~seen[active[:, None], around]
            seen[np.repeat(active, fresh.sum(1)), around[fresh]] = True
            new = np.where(fresh, np.einsum("nd,nmd->nm", q[active], self.x[around]), -np.inf)
            all_sims = np.concatenate([sims[active], new], 1)
            top = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, around, -1)], 1), top, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros(new.shape, bool)], 1), top, 1)
            sims[active] = np.take_along_axis(all_sims, top, 1)
        order = np.argsort(-sims, 1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of about the ``beam`` most similar vectors of each query."""
        q = q.astype(np.float32)
        near = np.full((len(q), 1), self.entry)
        for lv in range(len(self.links) - 1, 0, -1):
            near = self._search(q, near, 1, lv)[0]
        return self._search(q, near, min(beam, len(self.x)), 0)
