"""Plan a data mix from aggregate counts: compute each source's target and allocate tokens to meet it.

A *pattern* is a set of sources. Its size is the token count of all documents that belong to exactly those sources.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 8


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute how many tokens each source samples from each pattern, using min-cost max-flow.

    A pattern's capacity grows in steps of an eighth of an epoch, and a token in the k-th step costs k. This cost is
    convex, so repeats are spread as evenly as the memberships allow. Only edges into the patterns have a cost, so
    successive shortest paths reduces to exhausting each step's augmenting paths before moving to the next step.
    Quotas that together exceed the capacity of their patterns are filled as far as possible.
    """
    flow: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
    demand = dict(quotas)
    used = dict.fromkeys(sizes, 0)
    pruned: set[Source] = set()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH
            while used[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, demand, pruned)
            ):
                reverse_edges = [
                    (source, other) for (_, source), (other, _) in zip(path, path[1:])
                ]
                path_end = path[-1][1]
                amount = min(
                    capacity - used[pattern],
                    demand[path_end],
                    *(flow[s][other] for s, other in reverse_edges),
                )
                for from_pattern, source in path:
                    flow[source][from_pattern] = (
                        flow[source].get(from_pattern, 0) + amount
                    )
                for source, other in reverse_edges:
                    flow[source][other] -= amount
                used[pattern] += amount
                demand[path_end] -= amount
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
    pruned: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of edges from ``start`` to a source with unmet demand, using breadth-first search.

    Each saturated source on the path returns flow to the next pattern. Sources with no such path can never gain one
    later, so they are added to ``pruned``.
    """
    paths = {source: [(start, source)] for source in start if source not in pruned}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if demand[source] > 0:
            return paths[source]
        for pattern, tokens in flow[source].items():
            for neighbor in pattern if tokens else ():
                if neighbor not in paths and neighbor not in pruned:
                    paths[neighbor] = [*paths[source], (pattern, neighbor)]
                    queue.append(neighbor)
    pruned.update(paths)
    return []
