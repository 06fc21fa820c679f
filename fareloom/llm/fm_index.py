"""An FM-index over an integer sequence, with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet tree is laid out
level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from fareloom.llm import ragged


class BitVector:
    """A packed bit vector that stores cumulative popcounts per 64-bit block for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = ragged.lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & mask
        )


class WaveletTree:
    """A wavelet matrix that stores a sequence as one bit vector per symbol bit.

    Each level stably partitions zeros before ones, least significant bit first, so the sequence is sorted after the
    last level. Traversing the levels from a position using a symbol's bits therefore gives the number of smaller
    symbols in the whole sequence plus the rank of that symbol at the position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the number of smaller symbols in the sequence.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else (symbols >> bit) & 1
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """An FM-index over positive integer symbols.

    Stores the Burrows-Wheeler transform and a suffix array sampled every `sample_rate` text positions.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._length = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count for each pattern `symbols[start:start + length]`.

        Uses backward search. Every symbol in a pattern must occur in the indexed sequence.
        """
        bounds = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._length)]
        )
        remaining = lengths.copy()
        active = np.flatnonzero(remaining)
        while len(active):
            remaining[active] -= 1
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], symbols[starts[active] + remaining[active]]
            )
            active = active[
                (remaining[active] > 0) & (bounds[0, active] < bounds[1, active])
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by applying the LF mapping until a sampled row is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel.

    Uses prefix doubling, sorting only the suffixes that are still tied in each iteration.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        group_starts = ragged.find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[sorted_suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
