"""Exact K loopless least-cost routes on a small directed graph.

This is the per-task kernel of the route search: Spark distributes station
pairs by origin and every task runs this code for its origins against a
read-only copy of the edge list (a metro network has hundreds of stations,
so the edge list is small whatever the number of taps).

Routes are ordered by (total cost, node list compared as integers), a total
order, so the result is the same on every run and every engine. The search
is Yen's algorithm (J. Y. Yen, "Finding the K Shortest Loopless Paths in a
Network", Management Science 17(11), 1971) with Lawler's rule that a new
route only needs spur searches from the node where it left its parent. Each
spur search is a reverse Dijkstra from the target over the graph without the
root's nodes, followed by a greedy forward walk that picks the smallest next
node among those on a least-cost path, which yields the lexicographically
smallest of the least-cost spur paths. Spur searches that cannot beat the
routes already waiting are cut off early, which does not change the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence

INF = float("inf")
# Distance entries kept per task across the cached distance maps.
CACHE_ENTRIES = 4_000_000


class Graph:
    """Directed graph with positive integer costs and sorted adjacency."""

    def __init__(self, src: Sequence[int], dst: Sequence[int], cost: Sequence[int],
                 is_transfer: Sequence[bool] | None = None):
        out: dict[int, list[tuple[int, int]]] = {}
        inc: dict[int, list[tuple[int, int]]] = {}
        kind: dict[tuple[int, int], bool] = {}
        best: dict[tuple[int, int], int] = {}
        for i, (u, v, w) in enumerate(zip(src, dst, cost)):
            u, v, w = int(u), int(v), int(w)
            if u == v:
                continue  # a loop is on no loopless route
            if w <= 0:
                raise ValueError(f"edge {u}->{v} has cost {w}; costs must be positive")
            if (u, v) in best and best[(u, v)] <= w:
                continue
            best[(u, v)] = w
            kind[(u, v)] = bool(is_transfer[i]) if is_transfer is not None else False
        for (u, v), w in best.items():
            out.setdefault(u, []).append((v, w))
            inc.setdefault(v, []).append((u, w))
        for lst in out.values():
            lst.sort()
        self.out = out
        self.inc = inc
        self.nodes = sorted(set(out) | set(inc))
        self.kind = kind
        self.cost = best
        self._to_target: dict[int, dict[int, int]] = {}
        self._from_source: dict[int, dict[int, int]] = {}
        # Each cached distance map holds one entry per node; keep the caches
        # to a few million entries in total whatever the network size.
        self._cache_maps = max(16, CACHE_ENTRIES // max(len(self.nodes), 1))

    def distances_to(self, target: int) -> dict[int, int]:
        """Least cost from every node to ``target`` (cached per target)."""
        d = self._to_target.get(target)
        if d is None:
            d = self._reverse(target, frozenset())
            if len(self._to_target) >= self._cache_maps:
                self._to_target.clear()
            self._to_target[target] = d
        return d

    def _reverse(self, target: int, banned: frozenset | set) -> dict[int, int]:
        settled: dict[int, int] = {}
        heap = [(0, target)]
        inc = self.inc
        while heap:
            d, u = heapq.heappop(heap)
            if u in settled:
                continue
            settled[u] = d
            for p, w in inc.get(u, ()):
                if p not in settled and p not in banned:
                    heapq.heappush(heap, (d + w, p))
        return settled

    def walk(self, start: int, target: int, dist: dict[int, int],
             banned: set | frozenset = frozenset()) -> list[int]:
        """Lexicographically smallest least-cost path from ``start`` given
        exact distances to ``target``."""
        path = [start]
        u = start
        out = self.out
        while u != target:
            du = dist[u]
            nxt = None
            for x, w in out[u]:  # sorted by node id: the first tight one wins
                if x in banned:
                    continue
                dx = dist.get(x)
                if dx is not None and w + dx == du:
                    nxt = x
                    break
            path.append(nxt)
            u = nxt
        return path

    def distances_from(self, source: int) -> dict[int, int]:
        """Least cost from ``source`` to every node (cached per source)."""
        d = self._from_source.get(source)
        if d is None:
            settled: dict[int, int] = {}
            heap = [(0, source)]
            out = self.out
            while heap:
                du, u = heapq.heappop(heap)
                if u in settled:
                    continue
                settled[u] = du
                for v, w in out.get(u, ()):
                    if v not in settled:
                        heapq.heappush(heap, (du + w, v))
            if len(self._from_source) >= self._cache_maps:
                self._from_source.clear()
            self._from_source[source] = d = settled
        return d

    def spur(self, spur: int, target: int, banned: set, banned_next: set,
             limit: float) -> tuple[int, list[int]] | None:
        """Least-cost, then lexicographically smallest, path from ``spur`` to
        ``target`` that avoids ``banned`` nodes (the root, spur included) and
        whose first hop is not in ``banned_next``. None when there is no such
        path or it would cost more than ``limit``.

        The search runs backwards from the target, directed towards the spur
        node by the unrestricted least cost from the spur (a consistent
        lower bound). It stops only when the smallest key exceeds the best
        cost found, so every node on a least-cost path is settled with its
        exact distance and the walk can pick the smallest next node.
        """
        first = {v: w for v, w in self.out.get(spur, ())
                 if v not in banned and v not in banned_next}
        if not first:
            return None
        h = self.distances_from(spur)
        settled: dict[int, int] = {}
        heap = [(h.get(target, 0), 0, target)]
        inc = self.inc
        best = INF
        while heap:
            f, d, u = heapq.heappop(heap)
            if u in settled:
                continue
            if f > best or f > limit:
                break
            settled[u] = d
            w0 = first.get(u)
            if w0 is not None and w0 + d < best:
                best = w0 + d
            for p, w in inc.get(u, ()):
                if p not in settled and p not in banned:
                    hp = h.get(p)
                    if hp is not None:
                        heapq.heappush(heap, (d + w + hp, d + w, p))
        if best == INF or best > limit:
            return None
        hop = None
        for v, w in self.out[spur]:
            if v in first and v in settled and w + settled[v] == best:
                hop = v
                break
        return int(best), [spur] + self.walk(hop, target, settled, banned)


def k_routes(g: Graph, origin: int, target: int, k: int) -> list[tuple[int, tuple[int, ...]]]:
    """Up to ``k`` loopless routes from ``origin`` to ``target`` in ascending
    (cost, node list) order, as (cost, nodes) pairs."""
    if origin == target:
        return []
    dist = g.distances_to(target)
    if origin not in dist:
        return []
    found: list[tuple[int, tuple[int, ...], int]] = [
        (dist[origin], tuple(g.walk(origin, target, dist)), 0)]
    waiting: list[tuple[int, tuple[int, ...], int]] = []
    seen = {found[0][1]}
    cost = g.cost
    while len(found) < k:
        _, path, dev = found[-1]
        prefix = [0]
        for a, b in zip(path, path[1:]):
            prefix.append(prefix[-1] + cost[(a, b)])
        for i in range(dev, len(path) - 1):
            need = k - len(found)
            bound = heapq.nsmallest(need, waiting)[-1][0] if len(waiting) >= need else INF
            root_cost = prefix[i]
            root = path[:i + 1]
            banned_next = {q[i + 1] for _, q, _ in found if len(q) > i + 1 and q[:i + 1] == root}
            banned = set(root)
            # Lower bound of any spur path: an allowed first hop plus the
            # unrestricted least cost from there to the target.
            lower = INF
            for v, w in g.out.get(path[i], ()):
                if v not in banned and v not in banned_next:
                    dv = dist.get(v)
                    if dv is not None and w + dv < lower:
                        lower = w + dv
            if lower == INF or root_cost + lower > bound:
                continue
            res = g.spur(path[i], target, banned, banned_next, bound - root_cost)
            if res is None:
                continue
            c, tail = res
            cand = root[:-1] + tuple(tail)
            if cand in seen:
                continue
            seen.add(cand)
            heapq.heappush(waiting, (root_cost + c, cand, i))
        if not waiting:
            break
        found.append(heapq.heappop(waiting))
    return [(c, p) for c, p, _ in found]


def routes_from(g: Graph, origin: int, targets: Iterable[int], k: int):
    """Rows (origin, destination, route_rank, raw_cost, nodes, transfers) for
    one origin and its targets."""
    kind = g.kind
    for t in sorted(set(int(x) for x in targets)):
        for rank, (c, nodes) in enumerate(k_routes(g, int(origin), t, k), start=1):
            flags = [kind[(a, b)] for a, b in zip(nodes, nodes[1:])]
            yield (int(origin), t, rank, int(c), list(nodes), flags)
