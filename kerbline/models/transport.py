"""Minimum-cost transportation solver for balancing vehicle surpluses across grid cells.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

import numpy as np
import pyarrow as pa


def cheapest_moves(cells: pa.Table) -> pa.Table:
    """Return the minimum-cost moves that balance ``cells``, using successive shortest paths.

    The input needs ``latitude``, ``longitude`` and a ``surplus`` column that sums to 0. The result
    has the ``source`` and ``target`` row indices and the number of ``vehicles``. Distances are
    computed one row at a time, so memory is linear in the number of cells.
    """
    surplus = cells["surplus"].to_numpy()
    sources = np.flatnonzero(surplus > 0)
    targets = np.flatnonzero(surplus < 0)
    lat = np.radians(cells["latitude"])
    lng = np.radians(cells["longitude"])
    unit_vectors = np.column_stack(
        (np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat))
    )
    solver = _TransportSolver(
        unit_vectors[sources], unit_vectors[targets], -surplus[targets]
    )
    for source, supply in enumerate(surplus[sources]):
        while supply:
            supply -= solver.send(source, supply)
    moves = [
        (sources[source], targets[target], vehicles)
        for target, inflows in enumerate(solver.received)
        for source, vehicles in inflows.items()
    ]
    columns = np.array(moves, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("source", "target", "vehicles"), columns)))


class _TransportSolver:
    """Incremental solver that maintains a minimum-cost flow for the vehicles assigned so far.

    Each target has a price (its node potential), such that a source only supplies the targets
    that minimize distance plus price.
    """

    def __init__(
        self, sources: np.ndarray, targets: np.ndarray, demand: np.ndarray
    ) -> None:
        self._sources = sources
        self._targets = targets
        self._missing = demand
        self._prices = np.zeros(len(targets))
        self.received: list[dict[int, int]] = [{} for _ in targets]

    def send(self, source: int, supply: int) -> int:
        """Push flow along the shortest augmenting path and return the number of vehicles sent."""
        path = self._cheapest_chain(source)
        _, _, last_target = path[0]
        residual_capacities = [
            self.received[old][sender] for sender, old, _ in path if old is not None
        ]
        flow = min(supply, self._missing[last_target], *residual_capacities)
        self._missing[last_target] -= flow
        for sender, old, new in path:
            self.received[new][sender] = self.received[new].get(sender, 0) + flow
            if old is not None and (remaining := self.received[old].pop(sender) - flow):
                self.received[old][sender] = remaining
        return flow

    def _cheapest_chain(self, source: int) -> list[tuple[int, int | None, int]]:
        """Find the shortest augmenting path to a target with unmet demand, using Dijkstra.

        Returns (sender, old target, new target) steps, from the final target back to ``source``.
        """
        costs = np.full(len(self._targets), np.inf)
        unvisited = np.ones(len(self._targets), bool)
        senders = np.zeros(len(self._targets), int)
        old_targets = {}
        target, frontier, path = None, [source], []
        while target is None or not self._missing[target]:
            for sender in set(frontier) - old_targets.keys():
                old_targets[sender], edge_costs = (
                    target,
                    self._arcs(sender) + self._prices,
                )
                new_costs = (
                    edge_costs
                    if target is None
                    else costs[target] + edge_costs - edge_costs[target]
                )
                is_cheaper = unvisited & (new_costs < costs)
                costs[is_cheaper], senders[is_cheaper] = new_costs[is_cheaper], sender
            target = np.flatnonzero(unvisited)[costs[unvisited].argmin()]
            unvisited[target], frontier = False, self.received[target]
        self._prices[~unvisited] += costs[target] - costs[~unvisited]
        while target is not None:
            path.append((senders[target], old_targets[senders[target]], target))
            target = path[-1][1]
        return path

    def _arcs(self, source: int) -> np.ndarray:
        chords = np.linalg.norm(self._targets - self._sources[source], axis=1)
        return 2 * np.arcsin(np.minimum(chords / 2, 1))
