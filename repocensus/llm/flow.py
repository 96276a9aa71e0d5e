"""Allocate a token quota to each source and decide which documents supply it.

Inputs are aggregated per source and per membership pattern, so they do not grow with the corpus.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    shares = dict.fromkeys(weights, 0.0)
    exact_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        share = min(remaining * exact_weights[source] / remaining_weight, caps[source])
        shares[source] = float(share)
        remaining -= share
        remaining_weight -= exact_weights[source]
    return shares


def route_tokens(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute the min-cost max-flow of tokens from patterns to their sources' quotas.

    Each pattern supplies tokens over parallel arcs, ``STEPS_PER_EPOCH`` per epoch, with increasing
    cost per token. This makes the cost of repetition convex, so shared documents go to the sources
    that have no less-repeated alternative.

    Uses the successive shortest path algorithm. Only supply arcs have a cost, so the shortest path
    always starts at the cheapest one that can still reach an unfilled quota, and the arcs can
    simply be saturated in order of cost.
    """
    network = _ResidualNetwork(quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.drain(pattern, _arc_capacity(sizes[pattern], step))
        ]
    return {
        pattern: {
            s: network.inflow[s][pattern]
            for s in pattern
            if pattern in network.inflow[s]
        }
        for pattern in sizes
    }


def _arc_capacity(size: int, step: int) -> int:
    return size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.open = defaultdict(int, quotas)
        self.inflow: dict[Source, dict[SourcePattern, int]] = defaultdict(dict)
        self.saturated: set[Source] = set()

    def drain(self, pattern: SourcePattern, tokens: int) -> bool:
        """Push up to ``tokens`` of flow from ``pattern`` and return whether all were routed."""
        while tokens:
            path = self._find_path(pattern)
            if path is None:
                return False
            start, reroutes, end = path
            amount = min(
                tokens,
                self.open[end],
                *(self.inflow[old][supplier] for old, supplier, _ in reroutes)
            )
            self._add(start, pattern, amount)
            for old, supplier, new in reroutes:
                self._add(old, supplier, -amount)
                self._add(new, supplier, amount)
            self.open[end] -= amount
            tokens -= amount
        return True

    def _find_path(self, pattern: SourcePattern):
        """Find an augmenting path from ``pattern`` using breadth-first search.

        Return the start source, the flows to reroute and the end source with unfilled quota, or
        ``None`` if there is no path.
        """
        predecessors = {
            source: None for source in pattern if source not in self.saturated
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if self.open[source]:
                start, reroutes = source, []
                while predecessors[start]:
                    reroutes.append((*predecessors[start], start))
                    start = predecessors[start][0]
                return start, reroutes, source
            for supplier in self.inflow[source]:
                for neighbour in supplier:
                    if (
                        neighbour not in predecessors
                        and neighbour not in self.saturated
                    ):
                        predecessors[neighbour] = (source, supplier)
                        queue.append(neighbour)
        self.saturated.update(predecessors)
        return None

    def _add(self, source: Source, pattern: SourcePattern, amount: int) -> None:
        flows = self.inflow[source]
        flows[pattern] = flows.get(pattern, 0) + amount
        if not flows[pattern]:
            del flows[pattern]
