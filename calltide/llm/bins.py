"""Bin packing for one bounded group of lengths: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the bin they fit most tightly."""
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        idx = bisect_left(open_bins, (length, 0))
        slack, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, n_bins)
        )
        bin_ids[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if slack > length:
            insort(open_bins, (slack - length, bin_id))
    return bin_ids


def min_bins_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = counts.cumsum()
    cum_volume = (counts * np.arange(capacity + 1)).cumsum()
    thresholds = np.arange(1, capacity // 2 + 1)
    n_dedicated_bins = len(lengths) - cum_counts[capacity - thresholds]
    n_shared_bins = -(
        (cum_volume[thresholds - 1] - cum_volume[capacity - thresholds]) // capacity
    )
    return int(
        (n_dedicated_bins + n_shared_bins).max(
            initial=len(lengths) - cum_counts[capacity // 2]
        )
    )


def refine_packing(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing with moves, one-for-one swaps and two-for-one swaps between underfull bins.

    Every step increases the sum of squared bin loads, which shifts load from lighter bins to heavier
    ones until the lighter bins are empty. The search stops when no improving step remains or the bin
    count reaches the lower bound. The remaining bins are renumbered from 0.
    """
    bin_ids, loads = bin_ids.copy(), np.bincount(bin_ids, lengths).astype(np.int64)
    n_excess_bins = np.count_nonzero(loads) - min_bins_lower_bound(lengths, capacity)
    changed = True
    while changed and n_excess_bins:
        changed = False
        underfull = np.flatnonzero((loads > 0) & (loads < capacity))
        items = np.flatnonzero(loads[bin_ids] < capacity)
        # Give each bin a zero-length dummy item that never leaves it, so a move can be treated as a swap.
        sizes = np.concatenate([lengths[items], np.zeros_like(underfull)])
        item_bins = np.concatenate([bin_ids[items], underfull])
        for current_bin in underfull[np.argsort(loads[underfull], kind="stable")]:
            while n_excess_bins and (
                swap := _find_best_swap(current_bin, sizes, item_bins, loads, capacity)
            ):
                outgoing, incoming = swap
                other_bin = item_bins[incoming]
                delta = sizes[outgoing].sum() - sizes[incoming]
                item_bins[outgoing[sizes[outgoing] > 0]] = other_bin
                if sizes[incoming]:
                    item_bins[incoming] = current_bin
                loads[[current_bin, other_bin]] += -delta, delta
                n_excess_bins -= int(loads[current_bin] == 0)
                changed = True
        bin_ids[items] = item_bins[: len(items)]
    return np.unique(bin_ids, return_inverse=True)[1]


def _find_best_swap(
    current_bin: int,
    sizes: np.ndarray,
    item_bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[np.ndarray, int] | None:
    """Return the best swap of two items in ``current_bin`` for one in another bin, or None if no swap improves.

    The gain is convex in the net length transferred, so for each item in another bin only the largest
    and smallest feasible pair sizes need to be evaluated.
    """
    if loads[current_bin] in (0, capacity):
        return None
    in_bin = item_bins == current_bin
    items = np.flatnonzero(in_bin)
    items = items[np.argsort(sizes[items], kind="stable")]
    items = items[np.concatenate([[True, True], sizes[items[2:]] != sizes[items[:-2]]])]
    pairs = items[np.argwhere(items[:, None] < items)]
    pair_sizes, pair_indices = np.unique(sizes[pairs].sum(axis=1), return_index=True)

    slacks = capacity - loads[item_bins]
    current_slack = capacity - loads[current_bin]
    largest = np.searchsorted(pair_sizes, sizes + slacks, "right") - 1
    smallest = np.searchsorted(pair_sizes, sizes - current_slack)
    candidates = np.stack([largest, smallest]).clip(0, len(pair_sizes) - 1)
    deltas = pair_sizes[candidates] - sizes
    gains = (
        deltas
        * (deltas + current_slack - slacks)
        * ((deltas <= slacks) & (-deltas <= current_slack) & ~in_bin)
    )
    side, incoming = divmod(int(gains.argmax()), len(sizes))
    return (
        (pairs[pair_indices[candidates[side, incoming]]], incoming)
        if gains[side, incoming] > 0
        else None
    )
