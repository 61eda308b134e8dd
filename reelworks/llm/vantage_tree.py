"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), for finding all pairs within a Hamming distance.

Each node partitions points at a radius around its vantage point. By the triangle inequality, a point inside the radius
has no neighbour beyond the radius plus the search distance. Points in that margin are replicated to the inner branch,
so every close pair is contained in one branch and no cross-branch comparison is needed.

Fingerprint distances concentrate around their mean, so a three-bit margin holds a quarter of all points. A pair within
d bits is within d // 2 on at least one half of the fingerprint. Using one tree per half therefore finds the same pairs
with much narrower margins. When its half no longer separates the points, a tree falls back to all 64 bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
HALF_MASKS = (ALL_BITS >> 32, ALL_BITS >> 32 << 32)

LEAF_SIZE = 256
# A split uses the best of N_CANDIDATES vantage points, evaluated on N_PROBES samples, and must cut the cost by 10%.
N_CANDIDATES = 16
N_PROBES = 256
MAX_SPLIT_COST_RATIO = 0.9
# Branch cost is a power of its size: quadratic for pair search, and much higher for shards, where the largest dominates.
PAIRS_POWER, SHARDS_POWER = 2, 6
# Maximum number of distances held in memory at once.
DISTANCES_PER_BLOCK = 1 << 20


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the maximum distance for a matching pair."""

    mask: int
    reach: int


class Split(NamedTuple):
    """An internal node of a vantage-point tree."""

    metric: HammingMetric
    vantage: int
    radius: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. Points in the margin belong to both."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.metric.mask)
        )
        return distances <= self.radius + self.metric.reach, distances > self.radius


def get_split_metrics(
    half: int, max_distance: int
) -> tuple[HammingMetric, HammingMetric]:
    """Return the metrics that the tree for one half of the fingerprint can split on."""
    return HammingMetric(HALF_MASKS[half], max_distance // 2), HammingMetric(
        ALL_BITS, max_distance
    )


def choose_split(
    points: np.ndarray,
    metrics: tuple[HammingMetric, ...],
    power: int,
    rng: np.random.Generator,
) -> Split | None:
    """Return the lowest-cost split, or ``None`` if no candidate reduces the cost enough."""
    probes = points if len(points) <= N_PROBES else rng.choice(points, N_PROBES)
    # Random vantage points from outside the data can split a tight cluster whose members are all equidistant.
    random_points = rng.integers(ALL_BITS, size=N_CANDIDATES // 2, dtype=np.uint64)
    candidates = np.concatenate([rng.choice(probes, N_CANDIDATES // 2), random_points])
    best_split = None
    best_cost = MAX_SPLIT_COST_RATIO * len(probes) ** power
    for metric in metrics:
        distances = np.bitwise_count(
            (candidates[:, None] ^ probes) & np.uint64(metric.mask)
        )
        bins = (distances + 65 * np.arange(N_CANDIDATES)[:, None]).ravel()
        cum_counts = (
            np.bincount(bins, minlength=65 * N_CANDIDATES)
            .reshape(N_CANDIDATES, 65)
            .cumsum(axis=1)
        )
        costs = (
            cum_counts[:, metric.reach :] ** power
            + (len(probes) - cum_counts[:, : 65 - metric.reach]) ** power
        )
        index, radius = np.unravel_index(costs.argmin(), costs.shape)
        if costs[index, radius] < best_cost:
            best_split = Split(metric, int(candidates[index]), int(radius))
            best_cost = costs[index, radius]
    return best_split


class ShardTree:
    """The top levels of a tree, built from a sample. Its leaves define overlapping shards of the full dataset."""

    def __init__(
        self,
        sample: np.ndarray,
        metrics: tuple[HammingMetric, ...],
        samples_per_shard: int,
    ):
        # Maps each internal node id to its split and inner child id. The outer child has the next id.
        self.nodes: dict[int, tuple[Split, int]] = {}
        rng = np.random.default_rng(0)
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > samples_per_shard and (
                split := choose_split(points, metrics, SHARDS_POWER, rng)
            ):
                child = 2 * len(self.nodes) + 1
                self.nodes[node] = split, child
                stack += [
                    (child + side, points[mask])
                    for side, mask in enumerate(split.branches(points))
                ]

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points to shards, yielding each shard id with its points."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if node not in self.nodes:
                yield node, points
            elif len(points):
                split, child = self.nodes[node]
                stack += [
                    (child + side, points[mask])
                    for side, mask in enumerate(split.branches(points))
                ]


def find_close_pairs(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs within ``max_distance``.

    Every such pair that is also within each metric's ``reach`` is included, possibly more than once.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) > LEAF_SIZE and (
            split := choose_split(values, metrics, PAIRS_POWER, rng)
        ):
            stack += [indices[mask] for mask in split.branches(values)]
            continue
        block_size = DISTANCES_PER_BLOCK // (len(indices) + 1) + 1
        for start in range(0, len(indices), block_size):
            is_close = (
                np.bitwise_count(
                    values[start : start + block_size, None] ^ values[start:]
                )
                <= max_distance
            )
            rows, cols = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            yield indices[start + rows[rows < cols]], indices[start + cols[rows < cols]]
