"""Banded alignment of two sequences (Ukkonen, "Algorithms for approximate string matching")."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_STRIDE = 64


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`.

    Elements must be non-negative integers. Each iteration allows one more edit and tracks the
    furthest row reached on each diagonal. The band is pruned to diagonals that can still reach the
    target with the remaining edits. Memory is linear, and runtime depends on the actual distance
    rather than on `max_edits`.
    """
    num_rows, num_cols = len(left), len(right)
    target_diagonal = num_cols - num_rows
    if abs(target_diagonal) > max_edits:
        return False
    if (
        np.count_nonzero(left[:num_cols] != right[:num_rows]) + abs(target_diagonal)
        <= max_edits
    ):
        return True

    left_windows = _lookahead_windows(left, -1)
    right_windows = _lookahead_windows(right, -2)
    diagonals = np.arange(-num_rows, num_cols + 1)
    last_row = np.minimum(num_rows, num_cols - diagonals)
    furthest_rows = np.full(len(diagonals) + 2, -2)
    furthest_rows[num_rows + 1] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = num_rows + max(-edits, target_diagonal - remaining_edits, -num_rows)
        high = num_rows + min(edits, target_diagonal + remaining_edits, num_cols) + 1
        frontier = (
            np.maximum(
                furthest_rows[low + 1 : high + 1], furthest_rows[low + 2 : high + 2]
            )
            + 1
        )
        frontier = np.minimum(
            np.maximum(frontier, furthest_rows[low:high]), last_row[low:high]
        )
        _extend_diagonals(left_windows, right_windows, frontier, diagonals[low:high])
        furthest_rows[low + 1 : high + 1] = frontier
        if furthest_rows[num_rows + target_diagonal + 1] == num_rows:
            return True
    return False


def _lookahead_windows(sequence: np.ndarray, pad_value: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([sequence, np.full(_STRIDE, pad_value)]), _STRIDE
    )


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, frontier: np.ndarray, diagonals: np.ndarray
) -> None:
    active = (left[frontier, 0] == right[frontier + diagonals, 0]).nonzero()[0]
    while len(active):
        matches = left[frontier[active]] == right[frontier[active] + diagonals[active]]
        all_match = matches.all(1)
        frontier[active] += matches.argmin(1) + _STRIDE * all_match
        active = active[all_match]
