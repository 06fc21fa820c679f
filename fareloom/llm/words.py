"""Vectorized word tokenization and shingling for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.llm import ragged

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Increment and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different bijection."""
    mixed = (
        values
        + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * _SPLITMIX_INCREMENT
    )
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`; text t starts at byte `text_starts[t]`, word `offsets[t]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    separators: bytes

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize texts on the separator bytes. Null texts are treated as empty."""
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = separators[:1].join([b"", *encoded_texts, b""])
        word_mask = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            ragged.lengths_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        )
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            separators,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def letters(self) -> bytes:
        """Return all words concatenated without separators, with ASCII letters lowercased."""
        return self.data.translate(bytes(range(256)).lower(), self.separators)

    def spellings(self) -> pa.Array:
        """Return the ASCII-lowercased words as an Arrow binary array."""
        return to_binary_array(
            self.letters(), ragged.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word, computed over 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_indices = ragged.concat_ranges(0, block_counts)
        block_starts = np.repeat(self.starts, block_counts) + 8 * block_indices
        excess_bytes = np.maximum(
            block_starts + 8 - np.repeat(self.ends, block_counts), 0
        ).astype(np.uint64)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=1
        )
        mixed = mix64(
            uint64_view[block_starts] << (excess_bytes << np.uint64(3)), block_indices
        )
        return mix64(
            ragged.sums(
                mixed.view(np.int64), ragged.lengths_to_offsets(block_counts)
            ).view(np.uint64),
            lengths,
        )

    def shingles(
        self, size: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all `size`-word shingles in text order, and the shingle count per text.

        With `whole_if_short`, a text with at least one word but fewer than `size` yields a single shingle.
        """
        # Zero-pad each text so that shingles never span two texts and short texts fill a whole shingle.
        padded_offsets = ragged.lengths_to_offsets(self.counts + size)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        window_size = 1
        while window_size < size:
            step = min(window_size, size - window_size)
            padded = mix64(padded[:-step]) + padded[step:]
            window_size += step
        counts = np.maximum(self.counts - size + 1, (self.counts > 0) & whole_if_short)
        return padded[ragged.concat_ranges(padded_offsets[:-1], counts)], counts


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_indices(
    keys: pa.Array, vocabulary: pa.Array, default: int = -1
) -> np.ndarray:
    """Return the index of each key in `vocabulary`, or `default` if absent. Neither array may contain duplicates.

    The lookup runs in reverse because `keys` is expected to be much smaller, so its hash table is cheaper to build.
    """
    key_indices = pc.index_in(vocabulary, keys).fill_null(-1).to_numpy()
    indices = np.full(len(keys), default)
    indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return indices


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values, their frequencies, and the distinct count per text."""
    values = values.copy()
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    run_starts = ragged.find_run_starts(values, ragged.owners(counts))
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.diff(np.searchsorted(run_starts, offsets)),
    )
