"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal weight is the capacity from the source to a node, and a negative one gives
    the capacity from the node to the sink. Edges ``(u, v, capacity)`` are undirected. Ties are
    broken in favour of the cut with the fewest nodes on the source side.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # A node with no residual path to the sink never regains one, so later searches skip it.
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, parents = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
            else:
                _augment(start, end, parents, excess, residual)
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink, or ``None``, and the BFS tree."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, parents
                queue.append(neighbour)
    return None, parents


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
