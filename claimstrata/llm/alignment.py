"""Sequence alignment on arrays of hashes, used to verify a candidate pair."""

from __future__ import annotations

import numpy as np

# Local alignment score for a matching word. A substitution, insertion or deletion costs 1.
MATCH_SCORE = 2


def smith_waterman(pattern: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and the end offset in `passage` of the first alignment with that score."""
    columns = np.arange(len(passage) + 1, dtype=np.int32)
    row = np.zeros_like(columns)
    best_scores = np.zeros_like(columns)
    for word in pattern:
        row[1:] = (
            np.maximum(row[:-1] + (MATCH_SCORE + 1) * (passage == word), row[1:]) - 1
        )
        # A running maximum vectorizes each cell's dependency on its left neighbor.
        row = np.maximum.accumulate(np.maximum(row, 0) + columns) - columns
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def banded_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance, or None if it exceeds `max_distance`.

    Based on Ukkonen, "Algorithms for approximate string matching" (1985): for each edit count, only the furthest
    point reached on each diagonal of the band is kept. This makes even long near-duplicates cheap to compare.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    unreached = -2
    origin = max_distance + 1
    furthest = np.full(2 * origin + 1, unreached)
    furthest[origin] = -1
    diagonals = np.arange(-origin, origin + 1)
    row_limits = np.minimum(len(left), len(right) - diagonals)
    for edits in range(max_distance + 1):
        # Only visit diagonals that are reachable with this many edits and can reach the target with the remaining ones.
        low = origin + max(-edits, target_diagonal - (max_distance - edits), -len(left))
        high = (
            origin
            + min(edits, target_diagonal + (max_distance - edits), len(right))
            + 1
        )
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), row_limits[low:high]
        )
        active_indices = (rows < row_limits[low:high]).nonzero()[0]
        active_rows = rows[active_indices]
        for i in active_indices[
            left[active_rows]
            == right[active_rows + diagonals[low:high][active_indices]]
        ]:
            rows[i] += _common_prefix_length(
                left[rows[i] :], right[rows[i] + diagonals[low + i] :]
            )
        furthest[low:high] = rows
        if furthest[origin + target_diagonal] == len(left):
            return edits
    return None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length, start = min(len(left), len(right)), 0
    while start < length:
        end = min(length, 2 * start + 256)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + first_mismatch
        start = end
    return length
