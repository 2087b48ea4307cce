"""Minimum-cost flow from shards with given sizes to shards with given capacities."""

from __future__ import annotations


def transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to keep or move, by (old shard, new shard), with the fewest bytes moved in all.

    A byte that stays where it is costs nothing, any other byte costs 1. Successive cheapest
    augmenting paths (Bellman-Ford) over a graph of one node for each shard and side; the work
    depends on the number of shards only. ``capacities`` must hold the sum of ``sizes``.
    """
    old, new = len(sizes), len(capacities)
    source, sink = old + new, old + new + 1
    edges: list[list[int]] = []  # from, to, room, cost; an edge's reverse follows it

    def edge(a: int, b: int, room: int, cost: int) -> None:
        edges.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for i, size in enumerate(sizes):
        edge(source, i, size, 0)
        for j in range(new):
            edge(i, old + j, size, int(i != j))
    for j, room in enumerate(capacities):
        edge(old + j, sink, room, 0)
    left = sum(sizes)
    while left > 0:
        cost, by = {source: 0}, {}
        changed = True
        while changed:
            changed = False
            for k, (a, b, room, price) in enumerate(edges):
                if room > 0 and a in cost and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], by[b], changed = cost[a] + price, k, True
        if sink not in cost:
            raise ValueError("the capacities cannot hold all bytes")
        path, node = [], sink
        while node != source:
            path.append(by[node])
            node = edges[by[node]][0]
        amount = min(left, *(edges[k][2] for k in path))
        for k in path:
            edges[k][2] -= amount
            edges[k ^ 1][2] += amount
        left -= amount
    return {(a, b - old): edges[k + 1][2] for k, (a, b, _, _) in enumerate(edges)
            if k % 2 == 0 and a < old and old <= b < source and edges[k + 1][2] > 0}
