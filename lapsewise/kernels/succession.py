"""Champion/challenger promotion over a sequence of training runs.

Each run has a score, and a threshold that later challengers must reach if this run is promoted.
"""

from bisect import bisect_right
from collections.abc import Sequence

NO_CHAMPION = -1


def resolve_champions(
    scores: Sequence[float], thresholds: Sequence[float], is_group_start: Sequence[bool]
) -> tuple[list[int], list[bool]]:
    """Return, for each run, the incumbent champion's index and whether the run was promoted."""
    champion_indices, promoted = [], []
    champion_idx = NO_CHAMPION
    for idx, (score, is_first) in enumerate(zip(scores, is_group_start)):
        champion_indices.append(NO_CHAMPION if is_first else champion_idx)
        promoted.append(is_first or score >= thresholds[champion_idx])
        if promoted[-1]:
            champion_idx = idx
    return champion_indices, promoted


def outcomes(
    scores: Sequence[float], thresholds: Sequence[float]
) -> list[tuple[float, int]]:
    """Build a ``(score, index)`` lookup of the final champion for any incoming champion.

    Entries are sorted by ascending score. The first to reach the incoming champion's threshold
    gives the final champion's index; if none does, the champion is unchanged.
    """
    # Scan in reverse with a monotonic stack of later runs' prefix maxima, negated and best first.
    score_stack, final_champions = [], []
    for idx in reversed(range(len(scores))):
        n_qualifying = bisect_right(score_stack, -thresholds[idx])
        final_idx = final_champions[n_qualifying - 1] if n_qualifying else idx
        while score_stack and score_stack[-1] >= -scores[idx]:
            score_stack.pop()
            final_champions.pop()
        if not final_champions or final_champions[-1] != final_idx:
            score_stack.append(-scores[idx])
            final_champions.append(final_idx)
    return [
        (-neg_score, final_idx)
        for neg_score, final_idx in zip(score_stack[::-1], final_champions[::-1])
    ]
