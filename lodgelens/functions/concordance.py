"""Count concordant and discordant pairs within a single task without enumerating them."""

import numpy as np


def concordance(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return the concordant minus discordant pair count, using frequency ``weights`` and skipping NaNs."""
    is_valid = ~(np.isnan(x) | np.isnan(y))
    if not is_valid.any():
        return 0.0
    ranks = [np.unique(values[is_valid], return_inverse=True)[1] for values in (x, y)]
    coarse_ranks, fine_ranks = sorted(ranks, key=np.max)
    num_levels = int(coarse_ranks.max()) + 1
    cells, cell_idx = np.unique(
        fine_ranks * num_levels + coarse_ranks, return_inverse=True
    )
    counts = np.bincount(cell_idx, weights[is_valid])
    fine_ranks, coarse_ranks = np.divmod(cells, num_levels)

    ties = (
        np.square(np.bincount(fine_ranks, counts)).sum()
        + np.square(np.bincount(coarse_ranks, counts)).sum()
    )
    untied_pairs = (counts.sum() ** 2 - ties + np.square(counts).sum()) / 2
    return float(untied_pairs - 2 * _count_weighted_inversions(coarse_ranks, counts))


def _count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Return the total weight of inversions (pairs with the higher rank first), processing one bit at a time.

    An inverted pair shares a bit prefix, followed by a 1 in the earlier rank and a 0 in the later one. A stable
    partition on each bit keeps ranks with the same prefix contiguous and in their original order.
    """
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit) & 1 == 1
        set_weight_before = np.cumsum(weights * is_set) - weights * is_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        set_weight_before -= np.maximum.accumulate(set_weight_before * is_run_start)
        total += float((weights * set_weight_before)[~is_set].sum())
        order = np.argsort(is_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total
