"""A suffix array over one shard of word ids, with vectorised multi-pattern search."""

import numpy as np

from fareweather.llm.texts import mark_run_starts

# In a shard, marks the end of a text or a word absent from all patterns. Matches never cross it.
SENTINEL = 0
# Pattern terminator. Sorts before every value in a shard.
END = -1

_FIRST_STRIDE, _LAST_STRIDE = 2, 32


class SuffixArray:
    """The suffixes of a ``SENTINEL``-terminated shard, sorted up to their first ``SENTINEL``.

    Patterns are passed as ``starts`` offsets into an ``END``-terminated array of positive word ids.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.suffixes = _sort_suffixes(words)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one shard position of each pattern's longest matching prefix."""
        if not len(self.suffixes):
            return np.zeros_like(starts), np.zeros_like(starts)
        limits = np.full(len(starts), len(patterns))
        rank, left_lcp, right_lcp = self._bisect(
            patterns, starts, limits, past_equal=False
        )
        best_rank = np.clip(rank - (left_lcp > right_lcp), 0, len(self.suffixes) - 1)
        return np.maximum(left_lcp, right_lcp), self.suffixes[best_rank]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix rank and match count for patterns truncated to ``lengths``."""
        first_rank = self._bisect(patterns, starts, lengths, past_equal=False)[0]
        return (
            first_rank,
            self._bisect(patterns, starts, lengths, past_equal=True)[0] - first_rank,
        )

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion rank and its LCP lengths with the adjacent suffixes.

        The binary search skips the longest common prefix (LCP) of the pattern and both bounds.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        left_lcp = np.zeros_like(starts)
        right_lcp = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.suffixes[middle]
            pattern_starts = starts[active]
            limit = limits[active]
            known_lcp = np.minimum(left_lcp[active], right_lcp[active])
            lcp = self._common_prefix(
                suffix_starts, patterns, pattern_starts, known_lcp, limit
            )
            is_less = self.words[suffix_starts + lcp] < patterns[pattern_starts + lcp]
            go_right = np.where(lcp == limit, past_equal, is_less)
            low[active[go_right]], left_lcp[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], right_lcp[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, left_lcp, right_lcp

    def _common_prefix(
        self,
        suffix_starts: np.ndarray,
        patterns: np.ndarray,
        pattern_starts: np.ndarray,
        lcp: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Extend known common prefix lengths in doubling strides, capped at ``limits``."""
        active = np.flatnonzero(
            self.words[suffix_starts + lcp] == patterns[pattern_starts + lcp]
        )
        stride = _FIRST_STRIDE
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            suffix_words = self.words.take(
                suffix_starts[active, None] + offsets, mode="clip"
            )
            is_equal = suffix_words == patterns.take(
                pattern_starts[active, None] + offsets, mode="clip"
            )
            match_lengths = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
            lcp[active] += match_lengths
            active = active[(match_lengths == stride) & (lcp[active] < limits[active])]
            stride = min(2 * stride, _LAST_STRIDE)
        return np.minimum(lcp, limits)


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort by prefix doubling, where each pass re-sorts only the suffixes that are still tied.

    Each ``SENTINEL`` gets a unique rank below all words, so it breaks any remaining tie.
    """
    is_sentinel = words == SENTINEL
    num_sentinels = np.count_nonzero(is_sentinel)
    ranks = np.cumsum(is_sentinel) - 1
    suffixes = np.flatnonzero(~is_sentinel)
    tied = np.arange(len(suffixes))
    keys = words[suffixes]
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = positions = suffixes[tied[order]]
        is_run_start = mark_run_starts(keys[order])
        ranks[positions] = num_sentinels + np.maximum.accumulate(tied * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * len(words) + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes
