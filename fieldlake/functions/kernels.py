"""The NumPy steps that run inside tasks, each on a bounded share of the data."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_AT_ONCE = 20_000


def label_connected_components(
    nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For nodes numbered from 0, the lowest node that these edges connect each one with."""
    label = np.arange(nodes)
    while not np.array_equal(label[left], label[right]):
        ends = np.sort([label[left], label[right]], axis=0)
        np.minimum.at(label, ends[1], ends[0])
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def search_within_radius(
    probes: np.ndarray,
    spots: np.ndarray,
    weights: np.ndarray,
    radius: float,
    slack: float,
) -> tuple[np.ndarray, ...]:
    """Per probe, the weight that is surely within ``radius``; then the pairs left to measure.

    A pair is a probe, a spot and whether that spot is already counted. It is left if the spot lies
    on the circle's edge or may be one of the probe's two nearest. Probes are halved again and
    again, and each half inherits only the spots that its parent could not settle for all of them.
    """
    sure, pairs = np.zeros(len(probes), np.int64), []
    pending = [
        (np.arange(len(probes)), np.arange(len(spots)), np.zeros(len(spots), bool))
    ]
    while pending:
        group, open_spots, counted = pending.pop()
        is_small = len(group) == 1 or len(group) * len(open_spots) <= _PAIRS_AT_ONCE
        low = probes[group].min(axis=0)
        high = probes[group].max(axis=0)
        origins = probes[group] if is_small else (low + high)[None] / 2
        margin = slack if is_small else slack + np.linalg.norm(high - low) / 2

        gaps = np.sqrt(_pairwise_squared_distances(origins, spots[open_spots]))
        second = np.partition(gaps, 1)[:, 1:2] if len(open_spots) > 1 else np.inf
        inside = ~counted & (gaps < radius - margin)
        sure[group] += inside @ weights[open_spots]
        counted = counted | inside
        wanted = (gaps <= radius + margin) & (~counted | (gaps <= second + 2 * margin))
        if is_small:
            probe, spot = wanted.nonzero()
            pairs.append((group[probe], open_spots[spot], counted[wanted]))
        else:
            in_line = group[probes[group, (high - low).argmax()].argsort()]
            inherited = open_spots[wanted[0]], counted[wanted]
            pending += [(half, *inherited) for half in np.array_split(in_line, 2)]
    return sure, *map(np.concatenate, zip(*pairs))


def _pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(points.T, others.T))
