"""Suffix array construction and repeated substring detection over token streams."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, prefix_length: float = np.inf) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Each iteration sorts only the suffixes that are still tied, by the rank of the suffix after their common prefix.
    Suffixes that share their first ``prefix_length`` tokens are adjacent, in unspecified order.
    """
    size = len(tokens)
    order = np.arange(size)
    tied = np.arange(size)
    keys = tokens
    depth = 1
    ranks = np.zeros(size + 1, np.int64)
    while len(tied) and depth < 2 * prefix_length:
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        order[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied + 1, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + depth, size)]
        )
        depth *= 2
    return order


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask over ``size`` tokens, marking those within any half-open span ``[start, end)``."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


class RepeatedSubstrings:
    """An index of substrings that occur more than once, where the candidate at position i has ``lengths[i]`` tokens.

    Positions with equal substrings must have equal lengths, which makes them adjacent in the suffix array.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        max_length = int(lengths.max(initial=0))
        order = build_suffix_array(tokens, max_length)
        padded = np.pad(
            tokens, (0, max_length), constant_values=tokens.max(initial=0) + 1
        )
        matches = np.arange(1, len(order))
        # Adjacent suffixes usually share a prefix, so comparing from the last token finds mismatches sooner.
        for depth in reversed(range(max_length)):
            current = order[matches]
            previous = order[matches - 1]
            matches = matches[
                (padded[current + depth] == padded[previous + depth])
                | (depth >= lengths[current])
            ]
        matches_previous = np.zeros(len(order) + 1, bool)
        matches_previous[matches] = True
        repeat_indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        self._size = len(tokens)
        self._groups = np.cumsum(~matches_previous[repeat_indices]) - 1
        self.starts = order[repeat_indices]
        self._ends = self.starts + lengths[self.starts]

    def spread(self, owners: np.ndarray) -> np.ndarray:
        """Count the distinct owners of the substring at each position in ``starts``, ignoring negative owners."""
        owners = owners[self.starts]
        base = owners.max(initial=0) + 1
        pairs = np.unique((self._groups * base + owners)[owners >= 0])
        return np.bincount(pairs // base, minlength=len(self._groups))[self._groups]

    def cover(self, selected: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens covered by the substrings at the selected ``starts``."""
        return cover(self.starts[selected], self._ends[selected], self._size)
