"""Binary labelling of graph nodes by minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the minimum cut's source side, choosing the smallest such side on ties.

    A positive terminal capacity connects the source to a node; a negative one connects the node to
    the sink. An edge ``(u, v, capacity)`` costs its capacity if it crosses the cut.

    Flow is pushed along shortest augmenting paths. A node that cannot reach the sink never will
    again, so it is assigned to the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], source_side: list[bool]
) -> tuple[int | None, dict[int, int]]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
