"""Minimum-cost binary labelling of a graph, using Dinic's maximum flow algorithm."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    If there are several minimum cuts, the one with the smallest source side is chosen.

    A positive terminal weight is the capacity from the source to a node, and a negative one is the
    capacity from the node to the sink. An edge (u, v, capacity) gives the cost of assigning
    different labels to its endpoints.
    """
    supply = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        levels = _compute_levels(supply, residual)
        if not any(supply[node] < 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        level_graph = {
            node: [
                n for n, cap in residual[node].items() if cap and levels[n] == level + 1
            ]
            for node, level in levels.items()
        }
        for node, level in levels.items():
            if level == 0:
                _push_flow(node, supply, residual, level_graph)


def _compute_levels(
    supply: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS level of every node reachable from the source in the residual graph."""
    levels = {node: 0 for node, remaining in enumerate(supply) if remaining > 0}
    queue = deque(levels)
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_flow(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's supply along the level graph until it is exhausted or all paths are blocked."""
    path = [start]
    while path and supply[start] > 0:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                supply[start], -supply[node], *(residual[u][v] for u, v in path_edges)
            )
            supply[start] -= flow
            supply[node] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            del path[1:]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
