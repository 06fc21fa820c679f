"""A reusable hash index for exact byte string lookups. Arrow's built-in lookup rebuilds its table on every call."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLOTS_PER_TOKEN = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_BLOCK_SIZE = 2**14


@dataclass(frozen=True)
class SpellingIndex:
    """A hash table from token to index, with an overflow list for collisions.

    Each slot holds the index of the first token that hashes to it, and `displaced` holds the indices of the rest.
    `spellings` ends with a null sentinel that empty slots point to.
    """

    spellings: pa.Array
    slots: np.ndarray
    displaced: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> "SpellingIndex":
        """Build an index of distinct, non-null tokens. Lookups are fastest when the most frequent tokens come first."""
        bits = (_SLOTS_PER_TOKEN * len(tokens) - 1).bit_length()
        indices = np.arange(len(tokens), dtype=np.int32)
        hashes = _hash_tokens(tokens, bits)
        slots = np.full(2**bits, len(tokens), np.int32)
        np.minimum.at(slots, hashes, indices)
        with_sentinel = pa.concat_arrays([tokens, pa.nulls(1, tokens.type)])
        return cls(with_sentinel, slots, np.flatnonzero(slots.take(hashes) != indices))

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return the index of each token. Unknown tokens map to the number of indexed tokens."""
        missing_index = len(self.spellings) - 1
        indices = self.slots.take(
            _hash_tokens(tokens, len(self.slots).bit_length() - 1)
        ).astype(np.int64)
        is_collision = pc.not_equal(self.spellings.take(indices), tokens).fill_null(
            False
        )
        collisions = np.flatnonzero(is_collision.to_numpy(zero_copy_only=False))
        matches = (
            pc.index_in(tokens.take(collisions), self.spellings.take(self.displaced))
            .fill_null(-1)
            .to_numpy()
        )
        indices[collisions] = np.append(self.displaced, missing_index)[matches]
        return indices


def _hash_tokens(tokens: pa.Array, bits: int) -> np.ndarray:
    """Hash each token by its length, first eight bytes and last eight bytes."""
    tokens = tokens.cast(pa.large_binary())
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int64)[tokens.offset :][: len(tokens) + 1]
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    hashes = np.empty(len(tokens), np.int64)
    for block_start in range(0, len(tokens), _BLOCK_SIZE):
        starts = offsets[:-1][block_start:][:_BLOCK_SIZE]
        ends = offsets[1:][block_start:][:_BLOCK_SIZE]
        lengths = ends - starts
        masks = _PREFIX_MASKS.take(np.minimum(lengths, 8))
        state = lengths.view(np.uint64)
        for positions in (starts, np.maximum(starts, ends - 8)):
            state ^= state >> np.uint64(32)
            state += uint64_windows[positions] & masks
            state *= _HASH_MULTIPLIER
        hashes[block_start : block_start + _BLOCK_SIZE] = state >> np.uint64(64 - bits)
    return hashes
