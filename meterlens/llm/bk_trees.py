"""BK-trees of 64-bit fingerprints under the Hamming distance, built and searched level by level.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973).
"""

import numpy as np

from meterlens.llm.tasks import expand_ranges

# Edge key = parent * _STRIDE + distance. The stride exceeds the maximum distance with enough margin
# that the key ranges searched for different parents do not overlap.
_STRIDE = 256


class BKForest:
    """A forest with one BK-tree per shard; ``shards`` holds each fingerprint's integer shard id.

    A node has at most one child per distance, and every fingerprint in that child's subtree is at
    that distance from the node.
    """

    def __init__(self, shards: np.ndarray, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.shards, self.roots, tree_idx = np.unique(
            shards, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(shards)), self.roots)
        parents = self.roots[tree_idx[pending]]
        edges = [np.empty((2, 0), np.int64)]
        while len(pending):
            keys = parents * _STRIDE + _hamming_distances(
                fingerprints[pending], fingerprints[parents]
            )
            keys, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            children = pending[first_idx]
            edges.append(np.stack([keys, children]))
            pending = np.delete(pending, first_idx)
            parents = np.delete(children[edge_idx], first_idx)
        edges = np.concatenate(edges, axis=1)
        self.keys, self.children = np.ascontiguousarray(edges[:, np.argsort(edges[0])])

    def search(
        self, shards: np.ndarray, queries: np.ndarray, radius: int
    ) -> np.ndarray:
        """Find the fingerprints within ``radius`` of each query, searching only the query's shard.

        Returns a ``(2, n)`` array with queries in the first row and their matches in the second. By
        the triangle inequality, only edges within ``radius`` of the query-to-node distance can lead
        to a match. Every requested shard must exist in the forest.
        """
        nodes = self.roots[self.shards.searchsorted(shards)]
        matches = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distances = _hamming_distances(queries, self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            keys = nodes * _STRIDE + distances
            query_idx, edge_idx = expand_ranges(
                self.keys.searchsorted(keys - radius),
                self.keys.searchsorted(keys + radius + 1),
            )
            queries = queries[query_idx]
            nodes = self.children[edge_idx]
        return np.concatenate(matches, axis=1)


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
