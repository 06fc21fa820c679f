"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression over the text's lexicon features for that category and the predicted
probabilities of the preceding categories. Training uses out-of-fold inputs: term weights and upstream probabilities
are fitted on the other folds, so each classifier learns how reliable they are on unseen text. All labelled rows and
all their terms are used. Only fixed-size aggregates are collected to the driver. The lexicon stays in shared storage,
and tasks read it in batches.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sign,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.llm import ragged
from fareloom.llm.documents import select_id_and_text
from fareloom.llm.tasks import (
    QuerySet,
    apply_text_udf,
    map_chunks,
    query_set,
    sum_partition_arrays,
)
from fareloom.llm.words import NOT_ALPHANUMERIC, Words, distinct_per_text
from fareloom.operators.joins import broadcast_if_small
from fareloom.workspace import stored

FOLDS = 4
MAX_TERMS = 50_000

# Per-fit arrays have one entry per held-out fold, followed by the fit on all folds at this index.
_ALL_FOLDS = FOLDS
_NOT_PUNCTUATION = bytes(
    byte for byte in range(256) if chr(byte) not in string.punctuation
)
_N_FEATURES = 7
_PENALTY = 0.1
_NEWTON_STEPS = 25
_CONVERGENCE_TOLERANCE = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms with a weight in [0, 1] per fit and category, measuring how strongly each predicts the category."""

    entries: QuerySet
    n_categories: int
    block_terms: int

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the matched terms and each input term's row index into them (-1 if not found)."""
        dict_array = pa.array(terms).dictionary_encode()
        order = np.argsort(dict_array.dictionary.to_numpy())
        query_terms = dict_array.dictionary.to_numpy()[order]
        rows = np.full(len(query_terms), -1)
        n_rows = 0
        weights = [np.zeros(0, np.float32)]
        for batch in self.entries.blocks(self.block_terms) if len(query_terms) else ():
            lexicon_terms = batch["term"].to_numpy()
            positions = np.searchsorted(query_terms, lexicon_terms).clip(
                max=len(query_terms) - 1
            )
            hits = np.flatnonzero(query_terms[positions] == lexicon_terms)
            rows[order[positions[hits]]], n_rows = n_rows + np.arange(
                len(hits)
            ), n_rows + len(hits)
            weights.append(ragged.from_lists(batch["weights"].take(hits))[0])
        return (
            np.concatenate(weights).reshape(n_rows, FOLDS + 1, self.n_categories),
            rows[dict_array.indices.to_numpy()],
        )

    def features(self, texts: pa.Array, fit_indices: np.ndarray) -> np.ndarray:
        """Compute features per text and category: intercept, log length, type-token ratio and four lexicon scores."""
        terms, text_indices, term_counts = _extract_terms(texts)

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_indices, values, minlength=len(texts))

        lengths = np.maximum(sum_per_text(term_counts), 1)
        base_features = [
            np.ones(len(texts)),
            np.log(lengths) / 5,
            sum_per_text(None) / lengths,
        ]
        weights, rows = self.look_up(terms)
        rows, text_indices, term_counts = (
            column[rows >= 0] for column in (rows, text_indices, term_counts)
        )

        category_features = []
        for weight in weights[rows, fit_indices[text_indices]].T:
            # Raising weights to the fourth power suppresses all but the most predictive terms.
            percentages = [
                100 * sum_per_text(w * term_counts) / lengths
                for w in (weight, weight**4)
            ]
            strong_term_scores = sum_per_text(weight**4)
            lexicon_features = np.log1p(
                [*percentages, strong_term_scores, 100 * strong_term_scores / lengths]
            )
            category_features.append(
                np.column_stack([*base_features, *lexicon_features])
            )
        return np.stack(category_features, axis=1)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain: the lexicon and each category's per-fit coefficients, in chain order."""

    categories: tuple[str, ...]
    lexicon: Lexicon
    links: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each category for each text."""
        fit_indices = np.full(len(texts), _ALL_FOLDS)
        return _predict_chain(
            self.links, self.lexicon.features(texts, fit_indices), fit_indices
        )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    terms_per_batch: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit a chain over `categories` in order. `labels` has `doc_id` and one column per category with 0, 1 or null.

    Terms are words and runs of punctuation, and the lexicon keeps every term with a non-zero weight. Tasks read
    `terms_per_batch` terms at a time, which does not affect the result.

    Null labels are ignored for their category, and rows with a null id are ignored entirely. Multiple labels for one
    id resolve to the maximum, and duplicate documents count once per occurrence. With no labels, all probabilities
    are 0.5.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        array([F.max(name).cast("double") for name in categories]).alias("labels")
    )
    labelled_docs = select_id_and_text(docs).join(
        broadcast_if_small(stored(doc_labels, "category-labels")), "doc_id"
    )
    fold = pmod(xxhash64("text"), lit(FOLDS))
    examples = stored(
        labelled_docs.select("text", "labels", fold.alias("fold")), "labelled-texts"
    )
    lexicon = _fit_lexicon(examples, len(categories), terms_per_batch)

    def featurize_out_of_fold(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        features = lexicon.features(chunk["text"], chunk["fold"].to_numpy()).reshape(
            len(chunk), -1
        )
        return {
            "features": ragged.to_rows(features),
            "labels": chunk["labels"],
            "fold": chunk["fold"],
        }

    train_df = map_chunks(
        examples,
        featurize_out_of_fold,
        "features array<double>, labels array<double>, fold bigint",
    )
    train_df = stored(train_df, "category-evidence")
    classifiers = ()
    for _ in categories:
        classifiers += (_fit_next_classifier(train_df, len(categories), classifiers),)
    return ClassifierChain(tuple(categories), lexicon, classifiers)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return `doc_id` and the probability of each category for each row, based only on that row's full text.

    Null, empty or whitespace-only text scores 0 in every category. Every row gets a result, and identical texts get
    identical scores. Empty input produces an empty result.
    """
    scores = apply_text_udf(
        lambda texts: ragged.to_rows(chain.probabilities(texts)), "array<double>"
    )
    scored = docs.select(
        "doc_id", col("text").rlike(r"\S").alias("has_terms"), scores.alias("chances")
    )
    prob_cols = [
        when(col("has_terms"), col("chances")[i]).otherwise(0.0)
        for i in range(len(chain.links))
    ]
    return scored.select("doc_id", *prob_cols).toDF("doc_id", *chain.categories)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of term hash, text index and term frequency for the distinct terms of each text."""
    postings = []
    for separators in (NOT_ALPHANUMERIC, _NOT_PUNCTUATION):
        words = Words.of(texts, separators)
        terms, term_counts, terms_per_text = distinct_per_text(
            words.hashes().view(np.int64), words.counts
        )
        postings.append((terms, ragged.owners(terms_per_text), term_counts))
    return tuple(np.hstack(postings))


def _fit_lexicon(
    examples: DataFrame, n_categories: int, terms_per_batch: int
) -> Lexicon:
    def extract_term_lists(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        terms, rows, _ = _extract_terms(chunk["text"])
        term_lists = ragged.to_lists(
            terms[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(chunk)),
        )
        return {"terms": term_lists, "labels": chunk["labels"], "fold": chunk["fold"]}

    labels = [col("labels")[category] for category in range(n_categories)]
    base_rates = examples.agg(*[zeroifnull(avg(label)) for label in labels]).first()
    count_exprs = [
        count_func(when(col("fold") == fold, label == 1)).alias(
            f"{name}_{category}_{fold}"
        )
        for name, count_func in (("marked", count_if), ("seen", count))
        for category, label in enumerate(labels)
        for fold in range(FOLDS)
    ]
    doc_terms = map_chunks(
        examples,
        extract_term_lists,
        "terms array<bigint>, labels array<double>, fold bigint",
    )
    term_stats = (
        doc_terms.select(explode("terms").alias("term"), "labels", "fold")
        .groupBy("term")
        .agg(*count_exprs)
    )
    weights = [
        _term_weight(category, fit, rate)
        for fit in range(FOLDS + 1)
        for category, rate in enumerate(base_rates)
    ]
    term_weights = term_stats.select("term", array(weights).alias("weights")).filter(
        array_max("weights") > 0
    )
    entries = query_set(
        term_weights.withColumn("weights", col("weights").cast("array<float>"))
    )
    return Lexicon(entries, n_categories, terms_per_batch)


def _term_weight(category: int, held_out_fold: int, base_rate: float) -> Column:
    """Weight a term by how far the Wilson lower bound of its positive rate exceeds the category's base rate.

    Duplicate texts hash to the same fold, so a term needs positive examples in at least two folds to get a weight.
    """
    train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
    positives, total = (
        sum(col(f"{name}_{category}_{fold}") for fold in train_folds)
        for name in ("marked", "seen")
    )
    n_positive_folds = sum(sign(f"marked_{category}_{fold}") for fold in train_folds)
    lower_bound = (
        positives + 2 - 2 * sqrt(positives * (1 - try_divide(positives, total)) + 1)
    ) / (total + 4)
    normalized_excess = try_divide(lower_bound - base_rate, lit(1 - base_rate))
    return greatest(when(n_positive_folds >= 2, normalized_excess), lit(0.0))


def _fit_next_classifier(
    train_df: DataFrame, n_categories: int, prev_classifiers: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Fit the next category's coefficients with Newton's method, updating all fits in each pass over the data."""
    category = len(prev_classifiers)
    n_inputs = _N_FEATURES + category
    coefs = np.zeros((FOLDS + 1, n_inputs))

    def compute_derivatives(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the log loss Hessian for each fit, with the gradient appended as the last column."""
        sums = np.zeros((FOLDS + 1, n_inputs, n_inputs + 1))
        for batch in batches:
            features = ragged.from_lists(batch["features"])[0].reshape(
                -1, n_categories, _N_FEATURES
            )
            labels = ragged.to_matrix(batch["labels"], n_categories)[:, category]
            folds = batch["fold"].to_numpy()
            inputs = np.hstack(
                [
                    features[:, category],
                    _predict_chain(prev_classifiers, features, folds),
                ]
            )
            for fit, fit_coefs in enumerate(coefs):
                train_mask = ~np.isnan(labels) & (folds != fit)
                x = inputs[train_mask]
                probs = _sigmoid(inputs[train_mask] @ fit_coefs)
                sums[fit] += x.T @ np.column_stack(
                    [x * (probs * (1 - probs))[:, None], probs - labels[train_mask]]
                )
        return sums

    for _ in range(_NEWTON_STEPS):
        sums = sum_partition_arrays(train_df, compute_derivatives)
        step = np.linalg.solve(
            sums[..., :-1] + _PENALTY * np.eye(n_inputs),
            sums[..., -1:] + _PENALTY * coefs[..., None],
        )
        coefs -= step[..., 0]
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return coefs


def _predict_chain(
    classifiers: Sequence[np.ndarray], features: np.ndarray, fit_indices: np.ndarray
) -> np.ndarray:
    """Predict probabilities for the categories covered by `classifiers`, using the coefficients of each row's fit."""
    probs = np.zeros((len(features), 0))
    for category, coefs in enumerate(classifiers):
        inputs = np.hstack([features[:, category], probs])
        probs = np.column_stack(
            [probs, _sigmoid(np.einsum("ij,ij->i", inputs, coefs[fit_indices]))]
        )
    return probs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
