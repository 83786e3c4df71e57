"""Bin packing within one shard: best fit decreasing, then a local search that empties bins.

The search swaps items between two underfull bins whenever that increases the sum of their squared
loads. This shifts load from lighter bins to fuller ones until the lighter ones are empty (Fleszar
and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import cycle, product

import numpy as np

from tradetrail.llm.arrays import concat_ranges, run_bounds

MAX_PASSES = 400
MAX_STALLED_PASSES = 30

# Each pass randomly samples candidate items from each bin. A swap moves one or two of them, or
# exchanges one for one or two for one. Its mask row marks the items that leave each of the two bins.
_CANDIDATES_PER_BIN = 4
_SUBSET_MASKS = [
    mask for mask in product((0, 1), repeat=_CANDIDATES_PER_BIN) if sum(mask) <= 2
]
_SWAP_MASKS = np.array(
    [a + b for a, b in product(_SUBSET_MASKS, repeat=2) if sum(a + b) <= 3], bool
)
_SWAP_SIGNS = (_SWAP_MASKS * np.repeat([1.0, -1.0], _CANDIDATES_PER_BIN)).T


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit in, and return each item's bin."""
    bins, n_bins = np.empty(len(sizes), np.int64), 0
    residuals = []
    bins_by_residual = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
        bins[item] = bin_id
    return bins


def improve_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return a packing into the same number of bins or fewer, numbered consecutively from 0.

    Each pass pairs the underfull bins at random and applies every pair's best swap. After
    ``MAX_PASSES``, or ``MAX_STALLED_PASSES`` without a swap, an exhaustive search finds the
    remaining swaps. So the search ends only when the bin count reaches its lower bound, or when no
    two bins can be improved by swapping up to two items each.
    """
    rng, bins = np.random.default_rng(0), bins.copy()
    min_bins = -(-int(sizes.sum()) // capacity)
    items, n_stalled = np.arange(len(sizes)), 0
    for _ in range(MAX_PASSES):
        loads = np.bincount(bins, sizes)
        if np.count_nonzero(loads) <= min_bins or n_stalled == MAX_STALLED_PASSES:
            break
        items = rng.permutation(items[loads[bins[items]] < capacity])
        items = items[
            np.argsort(rng.permutation(len(loads))[bins[items]], kind="stable")
        ]
        n_stalled = (
            0
            if _swap_between_pairs(sizes, bins, capacity, loads, items)
            else n_stalled + 1
        )
    _swap_until_converged(sizes, bins, capacity, min_bins)
    return np.unique(bins, return_inverse=True)[1]


def _swap_between_pairs(
    sizes: np.ndarray,
    bins: np.ndarray,
    capacity: int,
    loads: np.ndarray,
    items: np.ndarray,
) -> bool:
    """Pair bins in ``items`` order, apply their best swaps in place and return whether any moved."""
    bounds = run_bounds(bins[items])
    n_pairs = (len(bounds) - 1) // 2
    slots = bounds[: 2 * n_pairs, None] + np.arange(_CANDIDATES_PER_BIN)
    is_valid = (slots < bounds[1 : 2 * n_pairs + 1, None]).reshape(
        n_pairs, 2 * _CANDIDATES_PER_BIN
    )
    candidates = items.take(slots, mode="clip").reshape(
        n_pairs, 2 * _CANDIDATES_PER_BIN
    )
    bin_a = bins[candidates[:, :1]]
    bin_b = bins[candidates[:, _CANDIDATES_PER_BIN : _CANDIDATES_PER_BIN + 1]]

    net_to_b = (sizes[candidates] * is_valid) @ _SWAP_SIGNS
    is_feasible = (net_to_b <= capacity - loads[bin_b]) & (
        net_to_b >= loads[bin_a] - capacity
    )
    gains = net_to_b * (loads[bin_b] - loads[bin_a] + net_to_b) * is_feasible
    # The first swap is a no-op, so argmax selects it unless another has a positive gain.
    move_mask = _SWAP_MASKS[gains.argmax(axis=1)] & is_valid
    bins[candidates[move_mask]] = np.repeat(
        np.hstack([bin_b, bin_a]), _CANDIDATES_PER_BIN, axis=1
    )[move_mask]
    return bool(move_mask.any())


def _swap_until_converged(
    sizes: np.ndarray, bins: np.ndarray, capacity: int, min_bins: int
) -> None:
    """Update ``bins`` in place until only ``min_bins`` remain or no swap improves the packing.

    A swap is an improvement if the bin with the larger base load (excluding the swapped items)
    receives the larger subset. Each step splits the bins into receivers and donors on one bit of
    the bin id, so a full cycle of steps covers every pair.
    """
    steps = list(product(range(int(bins.max(initial=0)).bit_length()), (0, 1)))
    n_stalled = 0
    for bit, bit_value in cycle(steps):
        loads = np.bincount(bins, sizes).astype(np.int64)
        if np.count_nonzero(loads) <= min_bins or n_stalled == len(steps):
            break
        if not n_stalled:
            bin_ids, subsets = _candidate_subsets(
                sizes, bins, np.flatnonzero(loads[bins] < capacity)
            )
            weights = np.append(sizes, 0)[subsets].sum(axis=0)
            base_loads = loads[bin_ids] - weights
        is_receiver = (bin_ids >> bit & 1) == bit_value
        receivers = np.flatnonzero(is_receiver)
        donors = np.flatnonzero(~is_receiver)

        best_by_weight = np.full(capacity + 1, capacity * len(bin_ids))
        np.minimum.at(
            best_by_weight, weights[donors], base_loads[donors] * len(bin_ids) + donors
        )
        best = _range_minima(
            best_by_weight, weights[receivers] + 1, capacity - base_loads[receivers] + 1
        )
        donor_loads, donors = np.divmod(best, len(bin_ids))
        gains = np.maximum(base_loads[receivers] - donor_loads, 0) * (
            weights[donors] - weights[receivers]
        )

        swaps, changed_bins = np.flatnonzero(gains), set()
        swaps = swaps[np.argsort(-gains[swaps], kind="stable")]
        swaps = swaps[np.sort(np.unique(bin_ids[donors[swaps]], return_index=True)[1])]
        for receiver, donor in zip(receivers[swaps], donors[swaps], strict=True):
            if changed_bins.isdisjoint((bin_ids[receiver], bin_ids[donor])):
                for subset, target_bin in (
                    (receiver, bin_ids[donor]),
                    (donor, bin_ids[receiver]),
                ):
                    bins[[item for item in subsets[:, subset] if item >= 0]] = (
                        target_bin
                    )
                    changed_bins.add(target_bin)
        n_stalled = 0 if changed_bins else n_stalled + 1


def _candidate_subsets(
    sizes: np.ndarray, bins: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate each bin's subsets of up to two ``items``, as bin ids and columns padded with -1."""
    items = items[np.lexsort((sizes[items], bins[items]))]
    size_bounds = run_bounds(bins[items], sizes[items])
    # Keep at most two items of each size per bin, since a third adds no distinct subset.
    items = items[concat_ranges(size_bounds[:-1], np.minimum(np.diff(size_bounds), 2))]
    bounds = run_bounds(bins[items])
    indices = np.arange(len(items))
    n_pairs = np.repeat(bounds[1:], np.diff(bounds)) - indices
    first = items.repeat(n_pairs)
    second = items[concat_ranges(indices, n_pairs)]
    nonempty = [first, np.where(first == second, -1, second)]
    empty = np.full((2, len(bounds) - 1), -1)
    return bins[np.append(first, items[bounds[:-1]])], np.hstack([nonempty, empty])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Every range must be non-empty."""
    table = [values]
    for level in range(len(values).bit_length() - 1):
        table.append(np.minimum(table[-1], np.roll(table[-1], -(2**level))))
    table = np.array(table)
    levels = np.frexp(stops - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, stops - 2**levels])
