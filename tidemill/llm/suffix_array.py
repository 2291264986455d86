"""Suffix arrays over integer sequences, built by prefix doubling. Runs on executors."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    The last symbol must be a unique sentinel. Each pass sorts only the suffixes that are still
    tied; in natural-language text, very few remain after the third pass.
    """
    n = len(symbols)
    order, tied_indices = np.arange(n), np.arange(n)
    rank = np.zeros(n, np.int32)
    keys = symbols
    ranks = []
    while tied_indices.size:
        sort_indices = np.argsort(keys)
        suffixes = order[tied_indices][sort_indices]
        keys = keys[sort_indices]
        order[tied_indices] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * n + rank[suffixes + (1 << len(ranks))]
        ranks.append(rank)

    # Suffixes with equal `ranks[level]` share 2**level symbols, so each level gives one LCP bit.
    indices = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[indices]
    right = order[indices + 1]
    lengths = np.zeros(len(indices), np.int64)
    for level in reversed(range(len(ranks))):
        lengths += (ranks[level][left + lengths] == ranks[level][right + lengths]) * (
            1 << level
        )
    lcp = np.zeros(n, np.int64)
    lcp[indices] = lengths
    return order, lcp


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of repeated spans not contained in a longer repeat.

    A suffix shares its deepest LCP interval with a neighbour in sorted order, so the larger of its
    two adjacent LCP values is the length of the longest repeat starting at that position.
    """
    order, lcp = suffix_array(symbols)
    max_lcp = np.zeros(len(symbols), np.int64)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero((max_lcp >= min_length) & (max_lcp >= np.roll(max_lcp, 1)))
    return starts, max_lcp[starts]
