"""Planning of data transfers between old and new shards as a minimum-cost flow problem."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

SOURCE = "source"
SINK = "sink"
NETWORK = "network"


@dataclass
class Arc:
    """A residual network arc. Pushing flow moves residual capacity (`room`) to its `reverse`."""

    tail: Hashable
    head: Hashable
    room: int
    cost: int
    reverse: "Arc | None" = None


def plan_transfers(
    shard_sizes: Sequence[int], capacities: Sequence[int]
) -> list[dict[int, int]]:
    """Return a {new shard: bytes} mapping for each old shard, minimising the bytes moved.

    A byte costs 0 if it stays in its shard and 1 if it crosses the network. Routing transfers via
    a single network node keeps the arc count linear in the number of shards, not quadratic.
    """
    total = sum(shard_sizes)
    if total > sum(capacities):
        raise ValueError(f"{total} bytes don't fit in a capacity of {sum(capacities)}")
    arcs = []
    for old_shard, size in enumerate(shard_sizes):
        arcs += [
            (SOURCE, ("old", old_shard), size, 0),
            (("old", old_shard), NETWORK, size, 1),
        ]
        arcs += [(("old", old_shard), ("new", old_shard), size, 0)]
    for new_shard, capacity in enumerate(capacities):
        arcs += [
            (NETWORK, ("new", new_shard), capacity, 0),
            (("new", new_shard), SINK, capacity, 0),
        ]
    flows = min_cost_flow(arcs)

    inflows = [
        flows[NETWORK, ("new", new_shard)] for new_shard in range(len(capacities))
    ]
    transfers, new_shard = [], 0
    for old_shard in range(len(shard_sizes)):
        retained_bytes = flows[("old", old_shard), ("new", old_shard)]
        outflow = flows[("old", old_shard), NETWORK]
        transfers.append({old_shard: retained_bytes} if retained_bytes else {})
        while outflow:
            while not inflows[new_shard]:
                new_shard += 1
            moved_bytes = transfers[old_shard][new_shard] = min(
                outflow, inflows[new_shard]
            )
            outflow, inflows[new_shard] = (
                outflow - moved_bytes,
                inflows[new_shard] - moved_bytes,
            )
    return transfers


def min_cost_flow(arcs: Iterable[tuple]) -> dict[tuple, int]:
    """Compute the min-cost max flow from SOURCE to SINK over (tail, head, capacity, cost) arcs.

    Each phase finds the shortest paths in the residual network and pushes a blocking flow on them.
    """
    forward_arcs = [Arc(*arc) for arc in arcs]
    adjacency = defaultdict(list)
    for arc in forward_arcs:
        arc.reverse = Arc(arc.head, arc.tail, 0, -arc.cost, arc)
        adjacency[arc.tail].append(arc)
        adjacency[arc.head].append(arc.reverse)
    while SINK in (distances := _shortest_distances(adjacency)):
        _push_blocking_flow(
            {
                node: [
                    arc
                    for arc in adjacency[node]
                    if arc.room and distances[arc.head] == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
        )
    return {(arc.tail, arc.head): arc.reverse.room for arc in forward_arcs}


def _shortest_distances(adjacency: dict) -> dict:
    """Return (cost, hops) from the source to each reachable node, using Bellman-Ford.

    Breaking ties by hop count keeps the shortest-path graph acyclic.
    """
    distances = {SOURCE: (0, 0)}
    queue = deque([SOURCE])
    in_queue = {SOURCE}
    while queue:
        node = queue.popleft()
        in_queue.remove(node)
        cost, hops = distances[node]
        for arc in adjacency[node]:
            new_distance = cost + arc.cost, hops + 1
            if arc.room and (
                arc.head not in distances or new_distance < distances[arc.head]
            ):
                distances[arc.head] = new_distance
                if arc.head not in in_queue:
                    in_queue.add(arc.head)
                    queue.append(arc.head)
    return distances


def _push_blocking_flow(level_graph: dict) -> None:
    """Augment flow in an acyclic network until no path remains, pruning dead-end arcs."""
    path = []
    while level_graph[SOURCE]:
        node = path[-1].head if path else SOURCE
        if node == SINK:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.reverse.room += bottleneck
            path = []
        elif not level_graph[node]:
            level_graph[path.pop().tail].pop()
        elif level_graph[node][-1].room:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
