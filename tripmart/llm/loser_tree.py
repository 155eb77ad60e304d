"""Merge sorted, front-coded runs of strings without decoding them.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous
string in its run, plus the remaining suffix. The loser tree stores each loser's LCP with the string
that beat it (Bingmann, Eberle and Sanders, 2017). Of two strings that follow the same winner, the
one with the longer LCP sorts first. Bytes are compared only on a tie, starting after the known
common prefix, so the bytes omitted by front coding are never needed.
"""

import numpy as np

from tripmart.llm.arrays import sizes_to_offsets

_EXHAUSTED = -1


def merge_sorted_runs(
    run_sizes: np.ndarray, lcps: np.ndarray, lengths: np.ndarray, suffixes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string indices in sorted order and each string's LCP with its predecessor.

    The input runs are concatenated. ``lcps`` is 0 for the first string of a run, ``lengths`` holds
    the full string lengths, and ``suffixes`` holds the bytes after each common prefix.
    """
    num_strings = len(lengths)
    suffix_offsets = sizes_to_offsets(lengths - lcps)
    base_offsets = (suffix_offsets[:-1] - lcps).tolist()
    ends = suffix_offsets[1:].tolist()

    run_sizes = run_sizes[run_sizes > 0]
    run_offsets = sizes_to_offsets(run_sizes)
    num_leaves = len(run_sizes)
    next_lcps = np.roll(lcps.astype(np.int64), -1)
    next_lcps[run_offsets[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()
    leaf_parents = np.repeat(
        np.arange(num_leaves, 2 * num_leaves) // 2, run_sizes
    ).tolist()

    def compare(left: int, right: int, known_lcp: int) -> tuple[int, int, int]:
        """Return (smaller index, larger index, LCP), skipping ``known_lcp`` equal bytes."""
        left_pos = base_offsets[left] + known_lcp
        right_pos = base_offsets[right] + known_lcp
        left_end, right_end = ends[left], ends[right]
        while (
            left_pos < left_end
            and right_pos < right_end
            and suffixes[left_pos] == suffixes[right_pos]
        ):
            left_pos += 1
            right_pos += 1
        if left_pos == left_end or (
            right_pos < right_end and suffixes[left_pos] < suffixes[right_pos]
        ):
            return left, right, left_pos - base_offsets[left]
        return right, left, left_pos - base_offsets[left]

    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves
    winners = [0] * num_leaves + run_offsets[:-1].tolist()
    for node in range(num_leaves - 1, 0, -1):
        result = compare(winners[2 * node], winners[2 * node + 1], 0)
        winners[node], losers[node], loser_lcps[node] = result

    order, merged_lcps = [], []
    winner, lcp = winners[1] if num_strings else 0, 0
    for _ in range(num_strings):
        order.append(winner)
        merged_lcps.append(lcp)
        node = leaf_parents[winner]
        lcp = next_lcps[winner]
        winner += 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], lcp = lcp, loser_lcp
            elif loser_lcp == lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = compare(
                    winner, losers[node], lcp
                )
            node >>= 1
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
