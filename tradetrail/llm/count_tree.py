"""Set similarity search using an R-tree over count vectors.

Each set's elements are hashed into buckets, and the per-bucket counts form a point. The sum of the
element-wise minimum of two points is an upper bound on the sets' intersection size. Using a
bounding box's upper corner gives the same bound for every set inside it (Zhang, Wu, Wang and Xing,
"A transformation-based framework for KNN set similarity search", 2020). Pairs that survive pruning
are verified exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tradetrail.llm.arrays import row_indices

_LEAF_SIZE = 16
_FAN_OUT = 4
_MIN_GROUPS, _MAX_GROUPS = 16, 4096


@dataclass(frozen=True)
class Box:
    """An R-tree node. The minimum set size is the only part of the lower corner that is needed."""

    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: tuple["Box", ...]


class CountTree:
    """A bulk-loaded R-tree over non-empty sets of sorted 64-bit hashes, given as a ragged array.

    With about one element per bucket, the overlap bound for unrelated sets is half their size.
    """

    def __init__(self, elements: np.ndarray, bounds: np.ndarray, percent: int):
        self._elements = elements
        self._bounds = bounds
        self._percent = percent
        self._sizes = np.diff(bounds)
        n_sets = len(self._sizes)
        n_buckets = min(max(len(elements) // n_sets, _MIN_GROUPS), _MAX_GROUPS)
        flat_indices = row_indices(bounds) * n_buckets + elements % n_buckets
        counts = np.bincount(flat_indices, minlength=n_sets * n_buckets).reshape(
            n_sets, n_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._root = self._build(np.arange(n_sets))

    def components(self, is_probe: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Edges are similar pairs that include at least one probe. Sets that are already connected
        are not compared, so a cluster of near-duplicates costs about one comparison per set.
        """
        labels = np.arange(len(self._sizes))
        for leaf, probes in self._search(self._root, np.flatnonzero(is_probe), labels):
            for member in leaf.members:
                is_unconnected = labels[probes] != labels[member]
                candidates = probes[
                    is_unconnected & ((probes < member) | ~is_probe[member])
                ]
                for probe in self._within_reach(
                    candidates, self._points[member], self._sizes[member]
                ):
                    low, high = sorted((labels[member], labels[probe]))
                    if low != high and self._linked(member, probe):
                        labels[labels == high] = low
        return labels

    def links(self, is_probe: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield each similar (probe, non-probe) pair with its intersection size."""
        labels = is_probe.astype(np.int64)
        for leaf, probes in self._search(self._root, np.flatnonzero(is_probe), labels):
            for member in leaf.members[~is_probe[leaf.members]]:
                for probe in self._within_reach(
                    probes, self._points[member], self._sizes[member]
                ):
                    if overlap := self._linked(probe, member):
                        yield probe, member, overlap

    def _build(self, members: np.ndarray) -> Box:
        """Build a subtree by splitting on the widest dimension. Set size counts as a dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > _LEAF_SIZE:
            widest = points[:, np.ptp(points, axis=0).argmax()]
            order = np.argsort(max(sizes, widest, key=np.ptp))
            children = tuple(map(self._build, np.array_split(members[order], _FAN_OUT)))
        return Box(members, points.max(axis=0), sizes.min(), children)

    def _search(
        self, box: Box, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[Box, np.ndarray]]:
        """Yield each leaf with the probes that may match a member with a different label."""
        member_labels = labels[box.members]
        if (member_labels == member_labels[0]).all():
            probes = probes[labels[probes] != member_labels[0]]
        probes = self._within_reach(probes, box.upper_corner, box.least_size)
        if not len(probes):
            return
        if not box.children:
            yield box, probes
        for child in box.children:
            yield from self._search(child, probes, labels)

    def _within_reach(
        self, probes: np.ndarray, counts: np.ndarray, size: int
    ) -> np.ndarray:
        max_overlaps = np.minimum(self._points[probes], counts).sum(
            axis=1, dtype=np.int64
        )
        return probes[
            self._suffices(
                max_overlaps, self._sizes[probes] + np.maximum(size, max_overlaps)
            )
        ]

    def _linked(self, left: int, right: int) -> int:
        """Return the intersection size if the two sets meet the Jaccard threshold, otherwise 0."""
        a, b = (
            self._elements[self._bounds[row] : self._bounds[row + 1]]
            for row in (left, right)
        )
        overlap = np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
        return overlap if self._suffices(overlap, len(a) + len(b)) else 0

    def _suffices(self, overlap: np.ndarray | int, total_size: np.ndarray | int):
        return 100 * overlap >= self._percent * (total_size - overlap)
