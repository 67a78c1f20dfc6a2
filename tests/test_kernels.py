"""Property-based tests for the NumPy kernels."""

from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.functions.kernels import label_connected_components, search_within_radius

deterministic_settings = settings(derandomize=True, database=None, deadline=None)

# Integer coordinates often produce distance ties and points exactly on the radius boundary.
lattice_points = st.tuples(*[st.integers(-6, 6)] * 3)


def as_array(points):
    return np.array(points, dtype=float).reshape(-1, 3)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_label_is_minimum_reachable_node(edges):
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    adjacency = np.eye(20, dtype=bool)
    adjacency[left, right] = adjacency[right, left] = True
    expected = np.linalg.matrix_power(adjacency, 20).argmax(axis=1)
    assert label_connected_components(20, left, right).tolist() == expected.tolist()


@deterministic_settings
@given(
    st.lists(lattice_points, min_size=1),
    st.lists(lattice_points),
    st.sampled_from([1, 30]),
)
def test_radius_search_matches_brute_force(queries, points, batch_size):
    queries, points, weights = (
        as_array(queries),
        as_array(points),
        np.arange(len(points)) + 1,
    )
    with patch("fieldlake.functions.kernels._PAIRS_AT_ONCE", batch_size):
        inner_weights, query_idx, point_idx, is_counted = search_within_radius(
            queries, points, weights, 5, 1e-3
        )
    for i, query in enumerate(queries):
        distances, query_mask = np.linalg.norm(points - query, axis=1), query_idx == i
        boundary_idx = point_idx[query_mask & ~is_counted]
        assert inner_weights[i] + weights[boundary_idx] @ (
            distances[boundary_idx] <= 5
        ) == weights @ (distances <= 5)
        assert {n for n in distances.argsort()[:2] if distances[n] <= 5} <= set(
            point_idx[query_mask]
        )
