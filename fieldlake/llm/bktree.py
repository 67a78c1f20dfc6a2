"""A BK-tree (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fieldlake.llm.arrays import lengths_to_offsets, ranges, mark_run_starts

# Entry d is a bitmask covering distances 1 to d.
_DISTANCE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


class BKTree(NamedTuple):
    """A BK-tree in breadth-first order, with each node's children contiguous, nearest first.

    Bit ``d - 1`` of a node's ``edges`` is set if it has a child at Hamming distance ``d``.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build the tree level by level from the distinct values of a non-empty array."""
        distinct = np.unique(fingerprints)
        values, pending = distinct[:1], distinct[1:]
        edges = np.zeros(len(distinct), np.uint64)
        parent = np.zeros(len(pending), np.intp)
        while len(pending):
            distance = np.bitwise_count(pending ^ values[parent])
            order = np.lexsort((distance, parent))
            pending = pending[order]
            parent = parent[order]
            distance = distance[order]
            # The first value per (parent, distance) becomes the child; the rest go in its subtree.
            is_child = mark_run_starts(parent, distance)
            np.bitwise_or.at(
                edges,
                parent[is_child],
                np.uint64(1) << distance[is_child] - np.uint64(1),
            )
            parent = (len(values) + np.cumsum(is_child) - 1)[~is_child]
            values = np.append(values, pending[is_child])
            pending = pending[~is_child]
        return cls(values, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of all pairs within ``radius``, one level at a time.

        By the triangle inequality, only edges within ``radius`` of a query's distance to the node
        can lead to a match.
        """
        first_child = lengths_to_offsets(np.bitwise_count(self.edges)) + 1
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.intp)
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.values[node_idx]
            ).astype(np.intp)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            edges = self.edges[node_idx]
            below_range = edges & _DISTANCE_MASKS.take(
                distance - radius - 1, mode="clip"
            )
            in_range = (edges ^ below_range) & _DISTANCE_MASKS.take(
                distance + radius, mode="clip"
            )
            child_counts = np.bitwise_count(in_range)
            query_idx = np.repeat(query_idx, child_counts)
            node_idx = ranges(
                first_child[node_idx] + np.bitwise_count(below_range), child_counts
            )
