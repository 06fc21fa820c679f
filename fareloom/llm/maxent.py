"""A hashed maximum-entropy model of the next word, evaluated and trained in sparse NumPy batches.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models" (2011).

The model is a hierarchical softmax. Words are grouped into leaves, and leaves into classes. One softmax predicts the
class, and a second the leaf within it. Below each leaf, a variable-depth tree of softmaxes predicts the word.
Each context feature is hashed, together with the softmax ID, to a row of weights. A softmax therefore reads one short
row per feature and adds these rows to the log unigram priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np

from fareloom.llm import ragged

BRANCHES = 32
N_LEAVES = BRANCHES**2

# (Tokens field, lags) for each feature: word bigram, word trigram, leaf bigram and leaf skip bigram.
FEATURES = (("words", (1,)), ("words", (1, 2)), ("leaves", (1,)), ("leaves", (2,)))

_BATCH_TOKENS = 4096
# Rows are processed in blocks that fit in the CPU cache. The block size does not affect results.
_BLOCK_ROWS = 1024
_LEARNING_RATE = 0.5
_PRIOR_VISITS = 100
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_PROBABILITY = 1e-20
_MAX_WEIGHT = 12
_PAIRS = BRANCHES // 2
_PAIR_COLUMNS = np.tile(np.arange(_PAIRS), _BLOCK_ROWS)
_BLOCK_ROW_INDICES = np.arange(_BLOCK_ROWS, dtype=np.int16)
_ROW_STARTS = BRANCHES * np.arange(_BATCH_TOKENS)
_ONES = np.ones(BRANCHES, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))


@dataclass(frozen=True)
class Tokens:
    """Concatenated tokenized texts: the word ID and leaf ID of each token, and the token count of each text."""

    words: np.ndarray
    leaves: np.ndarray
    counts: np.ndarray

    def feature_hashes(self) -> np.ndarray:
        """Return context hashes of shape (features, tokens). Context before the start of a text is zero-padded."""
        text_starts = ragged.lengths_to_offsets(self.counts)[:-1]
        hashes = np.zeros((len(FEATURES), len(self.words)), np.uint32)
        for row, (field, lags) in zip(hashes, FEATURES):
            for lag in lags:
                lagged_ids = np.roll(getattr(self, field).astype(np.uint32) + 1, lag)
                lagged_ids[
                    ragged.concat_ranges(text_starts, np.minimum(self.counts, lag))
                ] = 0
                row *= _NGRAM_MULTIPLIER
                row += lagged_ids
        return hashes


@dataclass(frozen=True)
class WordTrees:
    """The softmax trees below the leaves. Branch b of softmax s is slot `BRANCHES * s + b`; -1 is the leaf itself.

    Each word and each softmax occupies one slot. `priors` holds the prior probabilities of each softmax's branches.
    """

    word_slots: np.ndarray
    softmax_slots: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, leaves: np.ndarray, frequencies: np.ndarray) -> "WordTrees":
        """Build each leaf's tree in heap layout, with the most frequent words closest to the root."""
        leaf_sizes = np.bincount(leaves)
        n_softmaxes = (leaf_sizes + BRANCHES - 3) // (BRANCHES - 1)
        slot_offsets = BRANCHES * ragged.lengths_to_offsets(n_softmaxes)[:-1]

        def compute_slots(
            start_positions: np.ndarray | int, counts: np.ndarray
        ) -> np.ndarray:
            positions = ragged.concat_ranges(start_positions, counts)
            return np.where(
                positions > 0, slot_offsets.repeat(counts) + positions - 1, -1
            )

        word_slots = np.empty(len(leaves), np.int32)
        softmax_slots = compute_slots(0, n_softmaxes)
        word_slots[np.lexsort((-frequencies, leaves))] = compute_slots(
            n_softmaxes, leaf_sizes
        )
        totals = np.zeros((len(softmax_slots), BRANCHES))
        slots = word_slots
        while len(frequencies := frequencies[slots >= 0]):
            np.add.at(totals.ravel(), slots[slots >= 0], frequencies)
            slots = softmax_slots[slots[slots >= 0] // BRANCHES]
        priors = totals / totals.sum(axis=1, keepdims=True)
        return cls(word_slots, softmax_slots, priors.astype(np.float32))

    def choices(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk from the words up to their leaves, yielding (token indices, softmax IDs, branches) for each level."""
        token_indices = np.arange(len(words))
        slots = self.word_slots.take(words).astype(np.int64)
        while len(active := np.flatnonzero(slots >= 0)):
            token_indices = token_indices.take(active)
            slots = slots.take(active)
            softmax_ids = slots // BRANCHES
            yield token_indices, softmax_ids, slots - BRANCHES * softmax_ids
            slots = self.softmax_slots.take(softmax_ids)


@dataclass(frozen=True)
class MaxEntModel:
    """Model state: leaf priors, word trees, the hashed weight table, and each row's visit count from training."""

    leaf_shares: np.ndarray
    trees: WordTrees
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, leaf_shares: np.ndarray, trees: WordTrees, hash_bits: int
    ) -> "MaxEntModel":
        """Create a priors-only model. Each feature has 2 ** `hash_bits` rows for leaves, and as many for words."""
        n_rows = 2 * len(FEATURES) << hash_bits
        return cls(
            leaf_shares,
            trees,
            np.zeros((n_rows, BRANCHES), np.float16),
            np.zeros(n_rows, np.float32),
        )

    def log10_gains(self, tokens: Tokens) -> np.ndarray:
        """Return log10(P(leaf | context) / P(leaf)) for each token."""
        return self._log10_gains(tokens, to_words=False)

    def log10_word_gains(self, tokens: Tokens) -> np.ndarray:
        """Return log10(P(word | context) / P(word)) for each token: the leaf gain plus the gain within the leaf."""
        return self._log10_gains(tokens, to_words=True)

    def descent(self, chunks: Iterator[Tokens]) -> np.ndarray:
        """Run stochastic gradient descent from the current weights, and return an update to sum across tasks.

        Each row of the update holds the weight delta times the visit count, followed by the visit count.
        """
        chunks = iter(chunks)
        if (first_chunk := next(chunks, None)) is None:
            return np.zeros((len(self.weights), BRANCHES + 1), np.float32)
        table = _WeightTable(self.weights)
        visits = np.zeros(len(self.weights), np.float32)
        with np.errstate(divide="ignore"):
            log_priors = np.log(self._priors())
        for tokens in chain([first_chunk], chunks):
            # Use strided batches so that each one samples from many texts.
            n_batches = -(-len(tokens.leaves) // _BATCH_TOKENS)
            batches = [slice(start, None, n_batches) for start in range(n_batches)]
            for *_, softmax_ids, rows, outcomes in self._choices(
                tokens, batches, to_words=True
            ):
                gradient = _compute_gradient(
                    table.weights, log_priors.take(softmax_ids, axis=0), rows, outcomes
                )
                # Iterate in reverse: the most recently read rows are the most likely to still be cached.
                for feature_rows in rows[::-1]:
                    step_scales = self._visit(visits, feature_rows)
                    for block in _blocks(len(feature_rows)):
                        table.add(
                            feature_rows[block],
                            _scale_rows(gradient[block], step_scales[block]),
                        )
        update = np.zeros((len(visits), BRANCHES + 1), np.float32)
        for block in _blocks(len(visits)):
            update[block, :-1] = (table.weights[block] - self.weights[block]) * visits[
                block, None
            ]
            update[block, -1] = visits[block]
        return update

    def updated(self, summed_updates: np.ndarray, n_tasks: int) -> "MaxEntModel":
        """Return a new model with the visit-weighted mean of the tasks' deltas added to each row."""
        weighted_deltas = summed_updates[:, :-1]
        visits = summed_updates[:, -1]
        weights = np.empty_like(self.weights)
        for block in _blocks(len(weights)):
            weights[block] = self.weights[block] + weighted_deltas[block] / np.maximum(
                visits[block, None], 1
            )
        return replace(self, weights=weights, visits=self.visits + visits / n_tasks)

    def _log10_gains(self, tokens: Tokens, to_words: bool) -> np.ndarray:
        gains = np.ones(len(tokens.leaves))
        priors = self._priors()
        factors = self._factors
        batches = [
            slice(start, start + _BATCH_TOKENS)
            for start in range(0, len(gains), _BATCH_TOKENS)
        ]
        for batch, token_indices, softmax_ids, rows, outcomes in self._choices(
            tokens, batches, to_words
        ):
            scores = priors.take(softmax_ids, axis=0)
            outcome_indices = _flat_outcome_indices(outcomes)
            outcome_priors = scores.take(outcome_indices).astype(float)
            _accumulate_feature_rows(np.multiply, scores, factors, rows)
            gains[batch][token_indices] *= scores.take(outcome_indices) / (
                outcome_priors * (scores @ _ONES)
            )
        return np.log10(gains)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The clipped, exponentiated weights, precomputed to avoid an exp() per token and outcome."""
        factors = _copy_cache_aligned(self.weights)
        return np.exp(factors.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=factors), out=factors)

    def _visit(self, visits: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Increment `visits` in place for a batch's rows, and return each row's negated learning rate."""
        previous_visits = visits.take(rows)
        np.add.at(visits, rows, np.float32(1))
        # A row's learning rate decays with its visit count, and is capped to sum to at most one per batch.
        inverse_rates = np.sqrt(
            _PRIOR_VISITS + self.visits.take(rows) + previous_visits
        ) / np.float32(_LEARNING_RATE)
        return -1 / np.maximum(inverse_rates, visits.take(rows) - previous_visits)

    def _priors(self) -> np.ndarray:
        """Return one row of priors per softmax: classes, then leaves within each class, then the word trees."""
        leaf_priors = np.maximum(self.leaf_shares, _MIN_PROBABILITY).reshape(
            BRANCHES, BRANCHES
        )
        levels = [
            leaf_priors.sum(axis=1),
            leaf_priors / leaf_priors.sum(axis=1, keepdims=True),
            self.trees.priors,
        ]
        return np.vstack(levels, dtype=np.float32)

    def _choices(
        self, tokens: Tokens, batches: list[slice], to_words: bool
    ) -> Iterator[tuple]:
        """Yield (batch, token indices, softmax IDs, weight row indices, outcomes) for each batch and tree level."""
        rows_per_feature = len(self.weights) // (2 * len(FEATURES))
        leaf_offsets, word_offsets = (
            np.arange(2 * len(FEATURES)).reshape(2, -1, 1) * rows_per_feature
        )
        hashes = tokens.feature_hashes() * np.uint32(BRANCHES + 1)
        # Store each token's fields contiguously so that they are fetched from memory together.
        token_data = np.column_stack(
            [*hashes, tokens.words.astype(np.uint32), tokens.leaves.astype(np.uint32)]
        )
        batched = [
            token_data.take(np.arange(*batch.indices(len(token_data))), axis=0).T.copy()
            for batch in batches
        ]
        # Leaves and words use disjoint rows, so processing all leaves first halves the working set of weights.
        for batch, batch_data in zip(batches, batched):
            leaves = batch_data[-1].astype(np.int64)
            classes = leaves // BRANCHES
            for softmax_ids, outcomes in (
                (np.zeros_like(classes), classes),
                (classes + 1, leaves - BRANCHES * classes),
            ):
                rows = leaf_offsets + (
                    (batch_data[:-2] + softmax_ids.astype(np.uint32))
                    & (rows_per_feature - 1)
                )
                yield batch, slice(None), softmax_ids, rows, outcomes
        for batch, batch_data in zip(batches, batched) if to_words else ():
            for token_indices, softmax_ids, outcomes in self.trees.choices(
                batch_data[-2]
            ):
                row_hashes = batch_data[:-2].take(
                    token_indices, axis=1
                ) + softmax_ids.astype(np.uint32) * (_NGRAM_MULTIPLIER >> 8)
                rows = word_offsets + (row_hashes & (rows_per_feature - 1))
                yield batch, token_indices, softmax_ids + BRANCHES + 1, rows, outcomes


class _WeightTable:
    """A float32 copy of the weights that supports row-wise scatter-add."""

    def __init__(self, weights: np.ndarray) -> None:
        self._with_spare = _copy_cache_aligned(weights, spare_rows=1)
        self._whole_rows, self._pairs = (
            self._with_spare.view(_ROW_DTYPE).ravel(),
            self._with_spare.view(np.complex64).ravel(),
        )
        self._first_places = np.zeros(len(weights), _BLOCK_ROW_INDICES.dtype)
        self.weights = self._with_spare[:-1]

    def add(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Scatter-add a block of `deltas` at the indices in `rows`, which may repeat. Overwrites `deltas`.

        Indexed assignment keeps only one write per row, so duplicates are redirected to a spare row. Their deltas
        are then added separately, viewed as complex numbers to update two weights per scattered write.
        """
        positions = _BLOCK_ROW_INDICES[: len(rows)]
        self._first_places[rows[::-1]] = positions[::-1]
        (duplicates,) = (self._first_places.take(rows) != positions).nonzero()
        target_rows = rows.copy()
        duplicate_deltas = deltas.take(duplicates, axis=0)
        target_rows[duplicates] = len(self.weights)
        deltas += self._with_spare.take(target_rows, axis=0)
        self._whole_rows[target_rows] = deltas.view(_ROW_DTYPE).ravel()
        pair_indices = (_PAIRS * rows.take(duplicates)).repeat(_PAIRS)
        pair_indices += _PAIR_COLUMNS[: len(pair_indices)]
        np.add.at(
            self._pairs, pair_indices, duplicate_deltas.view(np.complex64).ravel()
        )


def _compute_gradient(
    weights: np.ndarray, logits: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Compute a batch's log loss gradient in place in `logits`, which must initially hold the log priors."""
    _accumulate_feature_rows(np.add, logits, weights, rows)
    for block in _blocks(len(logits)):
        block_logits = logits[block]
        np.exp(block_logits.clip(-50, 30, out=block_logits), out=block_logits)
        _scale_rows(block_logits, 1 / (block_logits @ _ONES), out=block_logits)
    logits.ravel()[_flat_outcome_indices(outcomes)] -= 1
    return logits


def _accumulate_feature_rows(
    operation: np.ufunc, totals: np.ndarray, table: np.ndarray, rows: np.ndarray
) -> None:
    """Accumulate table rows into `totals` in place, one feature at a time to touch the fewest memory pages."""
    block_views = [(block, totals[block]) for block in _blocks(len(totals))]
    for feature_rows in rows:
        for block, view in block_views:
            operation(view, table.take(feature_rows[block], axis=0), out=view)


def _scale_rows(
    rows: np.ndarray, factors: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply each row by its factor. For rows this short, repeating the factors is faster than broadcasting."""
    repeated = factors.repeat(BRANCHES).reshape(*factors.shape, BRANCHES)
    return np.multiply(repeated, rows, out=repeated if out is None else out)


def _flat_outcome_indices(outcomes: np.ndarray) -> np.ndarray:
    """Return the index of each token's outcome in a flattened (tokens, BRANCHES) array."""
    return _ROW_STARTS[: len(outcomes)] + outcomes


def _blocks(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_ROWS) for start in range(0, n_rows, _BLOCK_ROWS)
    )


def _copy_cache_aligned(weights: np.ndarray, spare_rows: int = 0) -> np.ndarray:
    """Return a cache-aligned float32 copy, so that each row spans two cache lines instead of three."""
    n_bytes = (len(weights) + spare_rows) * _ROW_DTYPE.itemsize
    buffer = np.zeros(n_bytes + _ROW_DTYPE.itemsize, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _ROW_DTYPE.itemsize :][:n_bytes]
        .view(np.float32)
        .reshape(-1, BRANCHES)
    )
    aligned[: len(weights)] = weights
    return aligned
