"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) for a single shard.

Inserts and searches are batched so that every step is vectorized.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fieldlake.llm.arrays import lengths_to_offsets, index_within_run

NO_NODE = -1

_BATCH_SIZE = 256
# Top-k selection costs more than scoring new nodes, so amortize it over several expansions.
_EXPANSION_BATCH_SIZE = 4


class Hnsw:
    """An HNSW graph over unit vectors, using dot product similarity.

    Nodes are numbered by descending level, so layer ``i`` holds the first ``layer_sizes[i]`` nodes
    and node 0 is the entry point. ``neighbours`` is a flat adjacency array, bottom layer first,
    with ``2 * degree + 1`` slots per node in the bottom layer and ``degree`` in the upper layers.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: Sequence[int],
        degree: int,
        neighbours=None,
    ):
        self.vectors = vectors.astype(np.float32)
        self.layer_sizes = list(layer_sizes)
        self.degree = degree
        widths = [2 * degree + 1, *[degree] * (len(layer_sizes) - 1)]
        offsets = lengths_to_offsets(np.multiply(layer_sizes, widths))
        is_empty = neighbours is None
        self.neighbours = (
            np.full(offsets[-1], NO_NODE, np.int32) if is_empty else neighbours
        )
        self._layers = [
            self.neighbours[start:end].reshape(-1, width)
            for start, end, width in zip(offsets, offsets[1:], widths)
        ]

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        degree: int,
        ef_construction: int,
        rng: np.random.Generator,
    ) -> Hnsw:
        """Build an index from one or more vectors, which should be in random order."""
        levels = rng.geometric(1 - 1 / degree, len(vectors))
        layer_sizes = [int((levels > layer).sum()) for layer in range(levels.max())]
        graph = cls(vectors, layer_sizes, degree)
        num_inserted = 1
        for level, size in reversed(list(enumerate(layer_sizes))):
            while num_inserted < size:
                # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
                end = min(size, num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 8))
                graph._insert(np.arange(num_inserted, end), level, ef_construction)
                num_inserted = end
        # The last slot links all nodes in a ring, so pruning cannot disconnect the graph.
        graph._layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        bottom_layer = graph._layers[0]
        bottom_layer[(bottom_layer[:, :-1] == bottom_layer[:, -1:]).any(1), -1] = (
            NO_NODE
        )
        return graph

    def search(self, queries: np.ndarray, ef: int) -> np.ndarray:
        """Return the ``ef`` nearest nodes found per query, unordered and padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.intp)
            for layer in reversed(range(len(self._layers))):
                nodes, _ = self._search_layer(batch, nodes, layer, 1 if layer else ef)
            results.append(nodes)
        return np.concatenate(results)

    def _insert(self, new_nodes: np.ndarray, level: int, ef: int) -> None:
        """Link new nodes to a subset of their ``ef`` nearest existing nodes, up to layer ``level``.

        For a shard of a few thousand nodes, a brute-force matrix product beats a graph search.
        """
        scores = self.vectors[new_nodes] @ self.vectors[: new_nodes[0]].T
        k = min(ef, new_nodes[0])
        candidates = np.argpartition(scores, -k, axis=1)[:, -k:]
        selected = self._diverse(
            candidates, np.take_along_axis(scores, candidates, 1), self.degree
        )
        row, slot = np.nonzero(selected != NO_NODE)
        for layer in range(level + 1):
            self._layers[layer][new_nodes, : selected.shape[1]] = selected
            self._link_back(selected[row, slot], new_nodes[row], layer)

    def _link_back(self, targets: np.ndarray, sources: np.ndarray, layer: int) -> None:
        """Add reverse edges from targets to sources, pruning adjacency lists that overflow."""
        adjacency = self._layers[layer][:, : self.degree if layer else 2 * self.degree]
        max_degree = adjacency.shape[1]
        order = np.argsort(targets, kind="stable")
        unique_targets, row = np.unique(targets[order], return_inverse=True)
        position = index_within_run(row)
        merged = np.full(
            (len(unique_targets), max_degree + position.max() + 1), NO_NODE, np.intp
        )
        merged[:, :max_degree] = adjacency[unique_targets]
        merged[row, max_degree + position] = sources[order]
        merged = -np.sort(-merged, axis=1)
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows = overflow_rows[start : start + _BATCH_SIZE]
            scores = self._nearness(self.vectors[unique_targets[rows]], merged[rows])
            merged[rows, :max_degree] = self._diverse(merged[rows], scores, max_degree)
        adjacency[unique_targets] = merged[:, :max_degree]

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
        """Select up to ``limit`` neighbours, nearest first, using the HNSW diversity heuristic.

        A candidate is skipped if it is closer to a selected neighbour than to the base node.
        """
        order = np.argsort(-scores, axis=1)
        nodes, scores = (
            np.take_along_axis(array, order, 1) for array in (nodes, scores)
        )
        vectors = self.vectors[nodes]
        is_compatible = vectors @ vectors.transpose(0, 2, 1) <= scores[:, None, :]
        selected = nodes != NO_NODE
        for rank in range(nodes.shape[1] - 1):
            selected[:, rank + 1 :] &= (
                is_compatible[:, rank, rank + 1 :] | ~selected[:, rank, None]
            )
        top_indices = np.argsort(~selected, axis=1, kind="stable")[:, :limit]
        return np.take_along_axis(np.where(selected, nodes, NO_NODE), top_indices, 1)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer until each query's top ``ef`` nodes are all expanded."""
        adjacency = self._layers[layer]
        nodes = np.full((len(queries), ef), NO_NODE, np.intp)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._nearness(queries, nodes)
        frontier_scores = scores.copy()
        active = np.arange(len(queries))
        # NO_NODE (-1) indexes the extra last column.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[active[:, None], nodes] = True

        def expand_nearest() -> np.ndarray:
            slot = frontier_scores[active].argmax(1)
            frontier_scores[active, slot] = -np.inf
            neighbours = adjacency[nodes[active, slot]]
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            unvisited = np.where(visited.take(flat_indices), NO_NODE, neighbours)
            visited.put(flat_indices, True)
            return unvisited

        while len(active):
            new_nodes = np.hstack(
                [expand_nearest() for _ in range(min(_EXPANSION_BATCH_SIZE, ef))]
            )
            new_nodes = np.sort(new_nodes)[:, -(new_nodes != NO_NODE).sum(1).max() :]
            new_scores = self._nearness(queries[active], new_nodes)

            merged = np.hstack([scores[active], new_scores])
            top_k = np.argpartition(merged, -ef, axis=1)[:, -ef:]
            top_k += np.arange(len(active))[:, None] * merged.shape[1]
            scores[active] = merged.take(top_k)
            nodes[active] = np.hstack([nodes[active], new_nodes]).take(top_k)
            frontier_scores[active] = np.hstack(
                [frontier_scores[active], new_scores]
            ).take(top_k)
            active = active[frontier_scores[active].max(1) > -np.inf]
        return nodes, scores

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, np.float32(-np.inf), dot_products)
