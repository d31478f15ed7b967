"""Best-fit decreasing bin packing within a task, and a lower bound on the optimal bin count."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_ORDERS = range(1, 21)
_CUTOFFS = 512


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity.

    Returns each item's bin ID and its offset in that bin. A bin ID is the index of its first item.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    remaining_capacities: list[int] = []
    bins_by_remaining: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(remaining_capacities, length)
        if best_fit_index == len(remaining_capacities):
            remaining, bin_id = capacity, item_index
        else:
            remaining = remaining_capacities[best_fit_index]
            bin_id = bins_by_remaining[remaining].pop()
            if not bins_by_remaining[remaining]:
                del bins_by_remaining[remaining], remaining_capacities[best_fit_index]
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - remaining
        if remaining - length not in bins_by_remaining:
            insort(remaining_capacities, remaining - length)
        bins_by_remaining.setdefault(remaining - length, []).append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items.

    A dual-feasible function transforms sizes so that items that fit in a bin together still do, so
    the transformed total gives a lower bound. This takes the maximum over two families from Fekete
    and Schepers, "New classes of fast lower bounds for bin packing problems" (2001), and their
    compositions. One maps sizes below a cutoff to 0 and their complements to the full capacity. The
    other rounds sizes down to multiples of 1 / (order + 1), then rescales to multiples of 1 / order.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    cutoffs = np.linspace(
        0, capacity // 2, min(capacity // 2, _CUTOFFS) + 1, dtype=int
    )[:, None]
    thresholded = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    bound = _ceil_div((thresholded @ counts).max(), capacity)
    for order in _ROUNDING_ORDERS:
        quotient, remainder = np.divmod(thresholded * (order + 1), capacity)
        rounded = np.where(remainder == 0, thresholded * order, quotient * capacity)
        bound = max(bound, _ceil_div((rounded @ counts).max(), capacity * order))
    return bound


def _ceil_div(total: int, divisor: int) -> int:
    return -(-int(total) // divisor)
