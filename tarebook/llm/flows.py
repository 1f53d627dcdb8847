"""Plan data transfers between shards as a minimum-cost flow. The graph has a few arcs per shard."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BETWEEN_SITES = "between sites"


class Transfer(NamedTuple):
    source: int
    target: int
    n_bytes: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers from the existing shards so that shard ``i`` ends up with at most ``capacities[i]`` bytes.

    The plan minimises the bytes moved. Data left in place costs nothing and is listed as a transfer to the
    same shard. If ``sites`` maps shards to racks or regions, cross-site traffic is also minimised.
    """
    total, sites = sum(sizes.values()), sites or {}
    if sum(capacities) < total or min(capacities, default=-1) < 0:
        raise ValueError(f"The capacities can't hold {total} bytes")
    network = _MinCostFlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.connect(_SOURCE, ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        network.connect(("old", shard), ("site", sites.get(shard)), size, cost=1)
    for shard, capacity in enumerate(capacities):
        network.connect(("site", sites.get(shard)), ("new", shard), capacity)
        network.connect(("new", shard), _SINK, capacity)
    for site in dict.fromkeys([None, *sites.values()]):
        network.connect(("site", site), _BETWEEN_SITES, total, cost=1)
        network.connect(_BETWEEN_SITES, ("site", site), total)
    network.fill()
    transfer_bytes = Counter()
    for path, amount in network.flow_paths():
        transfer_bytes[path[0].head[1], path[-2].head[1]] += amount
    return [
        Transfer(*shard_pair, amount)
        for shard_pair, amount in sorted(transfer_bytes.items())
    ]


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    is_reverse: bool
    reverse: "_Arc | None" = None


class _MinCostFlowNetwork:
    """A successive-shortest-path solver that augments all paths of the same length in one phase."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        arc = _Arc(head, capacity, cost, False)
        arc.reverse = _Arc(tail, 0, -cost, True, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)

    def fill(self) -> None:
        while _SINK in (distances := self._distances()):
            for path in self._paths(
                lambda arc: arc.room and distances[arc.head] == _after(distances, arc)
            ):
                _push(path, min(arc.room for arc in path))

    def flow_paths(self) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into paths, yielding each path with its amount."""
        for path in self._paths(lambda arc: not arc.is_reverse and arc.reverse.room):
            amount = min(arc.reverse.room for arc in path)
            _push(path, -amount)
            yield path, amount

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost of reaching each node, and the minimum hop count at that cost."""
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            for arc in self._arcs[queue.popleft()]:
                if arc.room and (
                    arc.head not in distances
                    or _after(distances, arc) < distances[arc.head]
                ):
                    distances[arc.head] = _after(distances, arc)
                    queue.append(arc.head)
        return distances

    def _paths(self, is_admissible: Callable[[_Arc], object]) -> Iterator[list[_Arc]]:
        """Yield source-to-sink paths until none remain. The caller must make an arc of each path inadmissible."""
        remaining_arcs = {node: arcs[::-1] for node, arcs in self._arcs.items()}
        path = []
        while path or remaining_arcs[_SOURCE]:
            node = path[-1].head if path else _SOURCE
            if node == _SINK:
                yield path
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[path.pop().reverse.head].pop()
            elif is_admissible(remaining_arcs[node][-1]):
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()


def _after(distances: dict[Hashable, tuple[int, int]], arc: _Arc) -> tuple[int, int]:
    cost, hops = distances[arc.reverse.head]
    return cost + arc.cost, hops + 1


def _push(path: list[_Arc], amount: int) -> None:
    for arc in path:
        arc.room -= amount
        arc.reverse.room += amount
