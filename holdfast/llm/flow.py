"""Shard rebalancing from old sizes to new capacities, solved as a minimum-cost flow problem.

Bytes can stay in their shard at no cost, move within their zone, or cross zones at a higher cost. Transfers are routed
through one hub per zone and one cross-zone hub, so the network needs a few arcs per shard instead of one per pair.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

CROSS_ZONE_COST = 3

_SOURCE = ("source",)
_SINK = ("sink",)
_BACKBONE = ("backbone",)


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    n_bytes: int


@dataclass(eq=False, slots=True)
class _Arc:
    tail: tuple
    head: tuple
    capacity: float
    cost: int
    flow: int = 0
    reverse: "_Arc | None" = None


class _FlowNetwork:
    def __init__(self):
        self.arcs: dict[tuple, list[_Arc]] = defaultdict(list)

    def add(
        self, tail: tuple, head: tuple, capacity: float = math.inf, cost: int = 0
    ) -> None:
        forward = _Arc(tail, head, capacity, cost)
        forward.reverse = _Arc(head, tail, 0, -cost, reverse=forward)
        self.arcs[tail].append(forward)
        self.arcs[head].append(forward.reverse)

    def _distances(self) -> dict[tuple, tuple[int, int]]:
        """Return the minimum (cost, hop count) from the source to each reachable node in the residual network."""
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            for arc in self.arcs[queue.popleft()]:
                candidate = (
                    distances[arc.tail][0] + arc.cost,
                    distances[arc.tail][1] + 1,
                )
                if arc.flow < arc.capacity and candidate < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = candidate
                    queue.append(arc.head)
        return distances

    def paths(self, is_admissible: Callable[[_Arc], bool]) -> Iterator[list[_Arc]]:
        """Yield source-to-sink paths over admissible arcs, which must be acyclic, until the caller blocks them all."""
        remaining_arcs = {node: deque(arcs) for node, arcs in self.arcs.items()}
        path: list[_Arc] = []
        while path or remaining_arcs.get(_SOURCE):
            node = path[-1].head if path else _SOURCE
            if node == _SINK:
                yield path
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[path.pop().tail].popleft()
            elif is_admissible(remaining_arcs[node][0]):
                path.append(remaining_arcs[node][0])
            else:
                remaining_arcs[node].popleft()

    def saturate(self) -> None:
        """Augment flow along successive shortest paths, cheapest first, until no augmenting path remains."""

        def is_on_shortest_path(arc: _Arc) -> bool:
            cost, hops = distances[arc.tail]
            return arc.flow < arc.capacity and distances.get(arc.head) == (
                cost + arc.cost,
                hops + 1,
            )

        while _SINK in (distances := self._distances()):
            for path in self.paths(is_on_shortest_path):
                _augment_path(path, min(arc.capacity - arc.flow for arc in path))


def _augment_path(path: Sequence[_Arc], amount: int) -> None:
    for arc in path:
        arc.flow += amount
        arc.reverse.flow -= amount


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
    cross_zone_cost: int = CROSS_ZONE_COST,
) -> list[Transfer]:
    """Assign all bytes of the old shards to new shards at minimum cost. A self-transfer represents bytes left in place.

    Moving a byte costs 1 within a zone and `cross_zone_cost` between zones. Without zones, this minimises bytes moved.
    """
    if (
        sum(capacities) < sum(sizes.values())
        or min(capacities, default=0) < 0
        or cross_zone_cost < 1
    ):
        raise ValueError(
            "The capacities must hold all bytes, and crossing zones must cost at least 1"
        )
    zones, network = zones or {}, _FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add(_SOURCE, ("old", shard), size)
        network.add(("old", shard), ("new", shard))
        network.add(("old", shard), ("leaving", zones.get(shard)), cost=1)
    for shard, capacity in enumerate(capacities):
        network.add(("arriving", zones.get(shard)), ("new", shard))
        network.add(("new", shard), _SINK, capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("leaving", zone), ("arriving", zone))
        network.add(("leaving", zone), _BACKBONE, cost=cross_zone_cost - 1)
        network.add(_BACKBONE, ("arriving", zone))
    network.saturate()

    transfer_bytes: Counter[tuple[int, int]] = Counter()
    for path in network.paths(lambda arc: arc.flow > 0):
        amount = min(arc.flow for arc in path)
        transfer_bytes[path[0].head[1], path[-1].tail[1]] += amount
        _augment_path(path, -amount)
    return [
        Transfer(*shards, amount) for shards, amount in sorted(transfer_bytes.items())
    ]
