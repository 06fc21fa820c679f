"""Train a maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The base model is a smoothed
unigram model with probability (count + 0.1) / (N + 0.1 (V + 1)), where all unseen tokens map to one unknown token. The
full model predicts a token's leaf from its context, then the token within that leaf. Both distributions sum to one.

Counts for the full vocabulary stay in a DataFrame, and tasks receive only a bounded set of frequent tokens. Rare tokens
share one leaf, within which they follow the base model, and their counts are looked up with a join. That join excludes
frequent tokens, so no known token becomes a hot key.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from fareloom.llm import ragged
from fareloom.llm.documents import select_id_and_text
from fareloom.llm.maxent import N_LEAVES, MaxEntModel, Tokens, WordTrees
from fareloom.llm.spelling_index import SpellingIndex
from fareloom.llm.tasks import (
    map_chunks,
    broadcast_value,
    sum_partition_arrays,
    text_chunks,
)
from fareloom.llm.words import Words, to_binary_array
from fareloom.workspace import stored

SMOOTHING = 0.1
MAX_VOCABULARY_SIZE = 2**19

_RARE_LEAF = N_LEAVES - 1
_MAX_TOKEN_LENGTH = 32
_CHUNK_BYTES = 4 * 2**20
_TOKENS_PER_TASK = 4_000_000
_SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, frequent_log double, gain double, rare array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens seen at least `least_count` times, sorted by descending frequency, plus corpus-wide totals.

    `counts` and `leaves` have one extra entry for out-of-vocabulary tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    leaves: np.ndarray
    least_count: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        """The normalizing constant of the base model."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def leaf_shares(self) -> np.ndarray:
        """Return the probability of each leaf under the base model."""
        masses = np.bincount(self.leaves, self.counts + SMOOTHING, minlength=N_LEAVES)
        masses[_RARE_LEAF] += (
            self.n_tokens
            - self.counts.sum()
            + SMOOTHING * (self.n_distinct - len(self.tokens))
        )
        return masses / self.smoothed_total

    def look_up(self, raw_tokens: pa.Array, counts: np.ndarray) -> Tokens:
        """Map tokenized texts to their vocabulary IDs and leaves."""
        token_ids = self._index.places(raw_tokens)
        return Tokens(token_ids, self.leaves[token_ids], counts)

    @cached_property
    def _index(self) -> SpellingIndex:
        return SpellingIndex.of(self.tokens)


@dataclass(frozen=True)
class LanguageModel:
    """The full count table (token, count), the frequent-token vocabulary sent to tasks, and the trained weights."""

    counts: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEntModel


def fit_language_model(
    docs: DataFrame,
    updates: int = 3,
    hash_bits: int = 15,
    most_frequent: int = MAX_VOCABULARY_SIZE,
) -> LanguageModel:
    """Count the tokens in all rows, then train the model for one epoch.

    Texts are hashed into `updates` batches. For each batch, every task runs gradient descent from the same weights,
    and the weight updates are averaged. The weights therefore depend slightly on partitioning; the counts do not.
    The weights use 512 * 2 ** `hash_bits` bytes, regardless of corpus size.

    Null text is treated as empty and yields a single end-of-text token. Rows are not deduplicated, and IDs are
    ignored. If the input is empty, every token is unseen and has probability 1.
    """
    texts = docs.select("text")
    counts = map_chunks(
        texts, _count_tokens, "token binary, count bigint", _CHUNK_BYTES
    )
    counts = stored(
        counts.groupBy("token").agg(F.sum("count").alias("count")), "token-frequencies"
    )
    vocabulary = _build_vocabulary(counts, most_frequent)

    trees = WordTrees.of(vocabulary.leaves, vocabulary.counts + SMOOTHING)
    maxent = MaxEntModel.untrained(vocabulary.leaf_shares(), trees, hash_bits)
    # Each task returns a full array of weight updates, so give it enough tokens to amortize that cost.
    n_tasks = max(1, math.ceil(vocabulary.n_tokens / updates / _TOKENS_PER_TASK))
    broadcast_vocabulary = broadcast_value(docs.sparkSession, vocabulary)
    for step in range(updates):
        batch_df = texts.filter(pmod(xxhash64("text"), lit(updates)) == step).coalesce(
            n_tasks
        )
        maxent = maxent.updated(
            _sum_weight_updates(batch_df, broadcast_vocabulary, maxent), n_tasks
        )
    return LanguageModel(counts, vocabulary, maxent)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    Scores are log10 probabilities of the whole text. Null text is treated as empty and yields a single end-of-text
    token. Every input row produces an output row, even if its ID is null or duplicated, and identical texts get
    identical scores. Empty input yields no rows.
    """
    vocabulary = model.vocabulary
    maxent = model.maxent
    scored = map_chunks(
        select_id_and_text(docs),
        lambda chunk: _scores(chunk, vocabulary, maxent),
        _SCORED_SCHEMA,
        _CHUNK_BYTES,
    )
    scored = stored(
        scored.withColumn("row_no", monotonically_increasing_id()),
        "frequent-token-scores",
    )

    # All rare tokens were scored as unseen above. Compute a correction for those seen in training.
    rare_scores = (
        scored.select("row_no", explode("rare").alias("token"))
        .join(model.counts.filter(col("count") < vocabulary.least_count), "token")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_log"),
        )
    )
    base_score = (
        col("frequent_log")
        + zeroifnull("rare_log")
        - col("n_tokens") * math.log10(vocabulary.smoothed_total)
    )
    frequent_scores = scored.withColumn(
        "n_frequent", col("n_tokens") - size("rare")
    ).drop("rare")
    return frequent_scores.join(rare_scores, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count of each text.

    The end-of-text token is the empty string. Long words are replaced by a space followed by their SHA-224 digest.
    """
    words = Words.of(texts)
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    tokens = to_binary_array(words.letters(), ragged.lengths_to_offsets(lengths)).cast(
        pa.binary()
    )
    is_long = lengths > _MAX_TOKEN_LENGTH
    if is_long.any():
        digests = [
            b" " + hashlib.sha224(word).digest()
            for word in tokens.filter(is_long).to_pylist()
        ]
        indices = np.arange(len(tokens))
        indices[is_long] = len(tokens) + np.arange(len(digests))
        tokens = pa.concat_arrays([tokens, pa.array(digests)]).take(indices)
    return tokens, words.counts + 1


def _count_tokens(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    tokens, counts = pc.value_counts(_tokenize(chunk["text"])[0]).flatten()
    return {"token": tokens, "count": counts}


def _build_vocabulary(counts: DataFrame, max_size: int) -> Vocabulary:
    """Build the vocabulary using the smallest power-of-two count threshold that keeps at most `max_size` tokens."""
    bit_length = length(F.bin("count")).alias("bits")
    histogram = sorted(
        counts.groupBy(bit_length).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    min_count, n_distinct, n_tokens = 1, 0, 0
    for bits, distinct, tokens in histogram:
        n_distinct = n_distinct + distinct
        n_tokens = n_tokens + tokens
        if n_distinct > max_size:
            min_count = max(min_count, 2**bits)
    frequent_tokens = counts.filter(col("count") >= min_count).toArrow()
    frequent_tokens = frequent_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = frequent_tokens["token"].combine_chunks()
    frequencies = frequent_tokens["count"].to_numpy()
    leaves = np.append(_assign_leaves(tokens, frequencies), _RARE_LEAF).astype(np.int16)
    return Vocabulary(
        tokens, np.append(frequencies, 0), leaves, min_count, n_tokens, n_distinct
    )


def _assign_leaves(tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Sort tokens by suffix, a proxy for language and part of speech, and bucket them into leaves of equal mass."""
    order = pc.sort_indices(pc.binary_reverse(tokens)).to_numpy()
    cum_mass = np.cumsum(
        np.append(0, np.minimum(counts[order], counts.sum() / _RARE_LEAF))
    )
    leaves = np.empty(len(tokens), np.int64)
    leaves[order] = cum_mass[:-1] * _RARE_LEAF // cum_mass[-1]
    return leaves


def _sum_weight_updates(
    texts: DataFrame, vocabulary: Callable[[], Vocabulary], maxent: MaxEntModel
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_vocabulary = vocabulary()
        chunks = text_chunks(batches, _CHUNK_BYTES)
        return maxent.descent(
            local_vocabulary.look_up(*_tokenize(chunk["text"])) for chunk in chunks
        )

    return sum_partition_arrays(texts, train_partition)


def _scores(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, maxent: MaxEntModel
) -> dict[str, pa.Array | np.ndarray]:
    raw_tokens, counts = _tokenize(chunk["text"])
    tokens = vocabulary.look_up(raw_tokens, counts)
    offsets = ragged.lengths_to_offsets(counts)
    is_rare = tokens.words == len(vocabulary.tokens)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": counts,
        "frequent_log": ragged.sums(
            np.log10(vocabulary.counts[tokens.words] + SMOOTHING), offsets
        ),
        "gain": ragged.sums(maxent.log10_word_gains(tokens), offsets),
        "rare": ragged.to_lists(
            raw_tokens.filter(is_rare), ragged.sums(is_rare, offsets)
        ),
    }
