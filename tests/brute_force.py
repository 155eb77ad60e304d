"""Single-machine reference implementations for testing the distributed graph algorithms."""

import itertools

import numpy as np


def connected_components(edges) -> list[list]:
    """Return the sorted nodes of each connected component."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(map(sorted, set(component_by_node.values())))


def page_rank(edges, damping=0.85) -> dict:
    """Compute each node's PageRank score by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    restart = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, restart
    )
    return dict(zip(nodes, scores, strict=True))


def shortest_paths(edges) -> list[tuple]:
    """Return (source, target, cost, hops) per connected pair, using Floyd-Warshall.

    Ties on cost are broken by fewest hops.
    """
    best = {(source, target): (cost, 1) for source, target, cost in edges}
    nodes = {node for pair in best for node in pair}
    for via in nodes:
        sources = [node for node in nodes if (node, via) in best]
        targets = [node for node in nodes if (via, node) in best]
        for source, target in itertools.product(sources, targets):
            candidate = tuple(
                map(sum, zip(best[source, via], best[via, target], strict=True))
            )
            best[source, target] = min(best.get((source, target), candidate), candidate)
    return sorted((*pair, *path) for pair, path in best.items() if pair[0] != pair[1])
