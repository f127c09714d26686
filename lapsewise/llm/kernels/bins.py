"""Best-fit decreasing bin packing with variable bin sizes, for one bounded group of items."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin id and offset within that bin, and each bin's capacity.

    ``lengths`` must be in descending order. Each item goes into the open bin where it leaves the
    least free space. If it fits none, a new bin is opened with the size that has the lowest cost
    per token when filled from the remaining items. That estimate may be optimistic, so each bin is
    finally resized to the cheapest capacity that holds its contents.
    """
    prefix_sums = list(accumulate(lengths, initial=0))

    def estimate_cost_per_token(item: int, capacity: int) -> float:
        filled, next_item = lengths[item], item + 1
        while (
            next_item := bisect_left(lengths, filled - capacity, next_item, key=neg)
        ) < len(lengths):
            stop = (
                bisect_right(prefix_sums, prefix_sums[next_item] + capacity - filled)
                - 1
            )
            filled = filled + prefix_sums[stop] - prefix_sums[next_item]
            next_item = stop
        return costs[capacity] / max(filled, 1)

    def get_feasible_capacities(num_tokens: int) -> list[int]:
        return sorted(capacity for capacity in costs if capacity >= num_tokens)

    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for item, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = min(
                get_feasible_capacities(length),
                key=lambda capacity: estimate_cost_per_token(item, capacity),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        insort(open_bins, (free_space - length, bin_id))
    return (
        bin_ids,
        offsets,
        [min(get_feasible_capacities(load), key=costs.get) for load in bin_loads],
    )
