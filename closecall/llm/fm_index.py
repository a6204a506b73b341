"""An FM-index (Ferragina and Manzini, 2000) that each task builds over its own shard.

All methods are vectorized to run many searches at once.
"""

import numpy as np


class WaveletTree:
    """An integer sequence stored as one bit vector per bit level, with support for rank queries.

    Each level's nodes are stored contiguously without pointers (Claude and Navarro, 2012). A *span* is
    a (start, end) column of a 2 x n array.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones = np.bitwise_count(words).astype(np.int32)
            self._levels.append(
                (
                    shift,
                    words,
                    np.cumsum(ones, dtype=np.int32) - ones,
                    len(bits) - ones.sum(),
                )
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def leaf_positions(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its number of occurrences before the given position."""
        for shift, words, ones_before, n_zeros in self._levels:
            ones = _rank(words, ones_before, positions)
            positions = _descend(positions - ones, n_zeros + ones, values >> shift & 1)
        return positions

    def minimum(self, spans: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty span."""
        min_values = np.zeros(spans.shape[1], np.int64)
        for _, words, ones_before, n_zeros in self._levels:
            ones = _rank(words, ones_before, spans)
            zeros = spans - ones
            only_ones = (zeros[0] == zeros[1]).astype(np.int64)
            min_values += min_values + only_ones
            spans = _descend(zeros, n_zeros + ones, only_ones)
        return min_values


class FmIndex:
    """Backward search over zero-terminated passages of positive symbols, each tagged with an owner rank.

    Stores the Burrows-Wheeler transform and the owner rank of each suffix as wavelet trees. The text
    and its suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, owner_ranks: np.ndarray) -> None:
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._owners = WaveletTree(owner_ranks[suffix_array])
        counts = np.bincount(symbols)
        leaf_offsets = self._preceding.leaf_positions(
            np.zeros_like(counts), np.arange(len(counts))
        )
        self._leaf_to_suffix = np.cumsum(counts) - counts - leaf_offsets

    def earlier_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        query_ranks: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Find matches covering every ``min_length`` window of a query that a lower-ranked owner also has.

        Returns an array with the rows (query index, start, end). Each query is a range of ``symbols``,
        scanned backwards. A match is extended to the left while it occurs in a passage whose owner rank
        is below the query's; its length is the matching statistic of that end position. The search then
        resumes from the next end position whose window the match does not cover.
        """
        full_span = np.array([[0], [self._size]])
        state = np.stack([np.arange(len(starts)), starts, ends, ends, query_ranks])
        spans = np.repeat(full_span, len(starts), axis=1)
        matches = [np.empty((3, 0), np.int64)]
        while (is_active := state[2] - state[1] >= min_length).any():
            state = state.compress(is_active, axis=1)
            spans = spans.compress(is_active, axis=1)
            query_index, start, end, pos, query_rank = state
            prev_symbols = symbols[pos - 1].astype(np.int64)
            spans = (
                self._preceding.leaf_positions(spans, prev_symbols)
                + self._leaf_to_suffix[prev_symbols]
            )
            extended = (
                (pos > start)
                & (spans[0] < spans[1])
                & (self._owners.minimum(spans) < query_rank)
            )
            pos -= extended
            matches.append(
                np.stack([query_index, pos, end]).compress(
                    ~extended & (end - pos >= min_length), axis=1
                )
            )
            end[:] = np.where(extended, end, np.minimum(end, pos + min_length) - 1)
            pos[:] = np.where(extended, pos, end)
            spans = np.where(extended, spans, full_span)
        return np.hstack(matches)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    keys, prefix_length = symbols.astype(np.int64), 1
    while len(slots):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = suffix_array[slots][order]
        suffix_array[slots] = tied_suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied_suffixes] = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def _rank(
    words: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_index = positions >> 6
    low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
    return (
        ones_before.take(word_index)
        + np.bitwise_count(words.take(word_index) & low_bits_mask)
    ).astype(np.int64)


def _descend(left: np.ndarray, right: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Select ``right`` where the bit is set, else ``left``. Branchless selection is faster on unpredictable bits."""
    return left + (right - left) * bits
