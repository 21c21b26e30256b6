"""Array representation of the suffix subtree for one group of suffixes."""

import numpy as np


class Subtree:
    """A compacted trie of symbol rows, stored as sorted leaves and a longest common prefix array.

    ``leaves`` lists the row indices from left to right, and ``forks[i]`` is the string depth of the
    lowest common ancestor of leaves ``i`` and ``i + 1``. An internal node of depth ``d`` is thus a
    maximal run of leaves whose ``forks`` values are all at least ``d``. Symbols are positive; 0 is
    a terminator that matches nothing, including another 0.
    """

    def __init__(self, rows: np.ndarray):
        padded = np.zeros((len(rows), rows.shape[1] + 1), ">u4")
        padded[:, :-1] = rows
        self.leaves = np.argsort(
            padded.view(f"S{4 * padded.shape[1]}").ravel(), kind="stable"
        )
        sorted_rows = padded.view(np.uint32)[self.leaves]
        self.forks = (
            (sorted_rows[1:] != sorted_rows[:-1]) | (sorted_rows[1:] == 0)
        ).argmax(axis=1)

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of each row's highest node with a string depth of at least ``depth``.

        Two rows share an id if and only if they descend from the same such internal node, that is,
        their first ``depth`` symbols match.
        """
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.forks < depth)
        return node_ids
