"""MinHash signatures, plus candidate generation and verification within one tile of a posting list."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fareloom.llm import ragged
from fareloom.llm.words import Words, to_binary_array, distinct_per_text, mix64

COORDINATE_MASK = 0xFF
FIRST_MAIN_BLOCK = -1


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts are near-duplicates if the Jaccard similarity of their word shingles reaches `percent`.

    A signature has `coordinates` min-hashes. The match threshold is chosen so that a pair at exactly that similarity
    has a false negative probability of at most `miss_chance`; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(
                f"{self} needs a word per shingle, 1 to 100 percent and 1 to 256 coordinates"
            )

    def least_matches(self) -> int:
        """Return the minimum number of matching coordinates for a pair to qualify for exact comparison."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        )
        return max(
            1, int(np.searchsorted(binomial_cdf, self.miss_chance, side="right"))
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the size of each set."""
        shingles, counts = Words.of(texts).shingles(
            self.shingle_words, whole_if_short=True
        )
        shingles, _, sizes = distinct_per_text(mix64(shingles).view(np.int64), counts)
        return shingles, sizes

    def sketches(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute each text's `n_shingles`, a 128-bit `digest` of its shingle set, and its MinHash `signature`.

        Each signature entry packs a coordinate and its value into one integer: the minimum hash, with the
        coordinate index in its low bits.
        """
        shingles, sizes = self.shingle_sets(texts)
        shingles, offsets = shingles.view(np.uint64), ragged.lengths_to_offsets(sizes)
        digests = np.column_stack(
            [
                ragged.sums(mix64(shingles, seed).view(np.int64), offsets)
                for seed in (0, 1)
            ]
        )
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.zeros((len(texts), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(mix64(coordinates) | np.uint64(1)):
            min_hashes[sizes > 0, coordinate] = np.minimum.reduceat(
                shingles * multiplier, offsets[:-1][sizes > 0]
            )
        return {
            "n_shingles": sizes,
            "digest": to_binary_array(
                digests.tobytes(), 16 * np.arange(len(texts) + 1)
            ).cast(pa.binary()),
            "signature": ragged.to_rows(
                (min_hashes & ~np.uint64(COORDINATE_MASK) | coordinates).view(np.int64)
            ),
        }


def find_tile_candidates(
    tile: pa.Table, config: MinHashConfig, min_matches: int
) -> pa.Table:
    """Return the tile's nodes that are in a candidate pair, each with a `slot` and a `partners` bitmap of slots.

    The `high` block is compared with the `low` block, and also with itself when `low` is `FIRST_MAIN_BLOCK`. A pair is
    a candidate if its nodes differ in `side`, pass the size filter, and match in at least `min_matches` coordinates,
    none of which is in `earlier`. A pair that shares several posting lists is therefore only emitted by the first.
    """
    signatures = ragged.to_matrix(tile["signature"], config.coordinates)
    blocks, sides, sizes = (
        tile[name].to_numpy() for name in ("block", "side", "n_shingles")
    )
    earlier, offsets = ragged.from_lists(tile["earlier"])
    low_block = tile["low"][0].as_py()
    is_target = blocks == low_block
    pairs = np.zeros((len(tile), len(tile)), bool)
    for row in np.flatnonzero(~is_target):
        size_mask = 100 * np.minimum(sizes, sizes[row]) >= config.percent * np.maximum(
            sizes, sizes[row]
        )
        targets = np.flatnonzero(is_target & (sides != sides[row]) & size_mask)
        matches = signatures[targets] == signatures[row]
        qualifies = np.einsum("ij->i", matches, dtype=np.int16) >= min_matches
        pairs[row, targets[qualifies]] = ~matches[qualifies][
            :, earlier[offsets[row] : offsets[row + 1]]
        ].any(axis=1)
        is_target[row] = low_block == FIRST_MAIN_BLOCK

    candidate_rows = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    bitmaps = [
        np.packbits(pairs[row, candidate_rows]).tobytes() for row in candidate_rows
    ]
    candidates = tile.select(["list", "low", "high", "node", "component"]).take(
        candidate_rows
    )
    candidates = candidates.append_column(
        "slot", pa.array(np.arange(len(candidate_rows)))
    )
    return candidates.append_column("partners", pa.array(bitmaps, pa.binary()))


def verify_tile_candidates(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity, and return the edges (`node`, `other`).

    Pairs that are already in the same component are skipped, so there are fewer edges than nodes.
    """
    tile = tile.sort_by("slot")
    shingles, offsets = ragged.from_lists(tile["shingles"])
    sizes = np.diff(offsets)
    components = tile["component"].to_numpy().copy()
    edges = []
    for row, bitmap in enumerate(tile["partners"].to_pylist()):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        pending = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        batch_size = 1
        while len(pending := pending[components[pending] != components[row]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_shingles = shingles[
                ragged.concat_ranges(offsets[batch], sizes[batch])
            ]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, batch_shingles), mode="clip"
                )
                == batch_shingles
            )
            n_shared = ragged.sums(is_shared, ragged.lengths_to_offsets(sizes[batch]))
            for other in batch[
                100 * n_shared
                >= config.percent * (len(row_shingles) + sizes[batch] - n_shared)
            ]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    edges.append((row, other))
    endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
