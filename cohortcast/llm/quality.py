"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are weighted by the dot product of the two
vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring is
linear in the number of features. Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cohortcast.llm.learning import Adam, minibatches, sample_examples
from cohortcast.llm.ragged import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    run_offsets,
    spread,
    segment_sums,
    to_lists,
)
from cohortcast.llm.texts import Texts, add_text_columns

# Metadata available for any corpus. Sizes are recomputed because stored values go stale when a text is edited.
SIZE_EXPRESSIONS = ("length(coalesce(text, ''))", "octet_length(coalesce(text, ''))")

_WORD_BUCKETS = 2**14

# Each statistic is linearly interpolated between its two nearest knots, so its effect can be nonlinear.
_N_KNOTS = 9

_SENTENCE_PUNCTUATION = ".,;:!?"
_SYMBOLS = set(string.punctuation) - set(_SENTENCE_PUNCTUATION + "'\"()-")
_BYTE_CLASSES = [
    bytes(chr(byte) in members for byte in range(256))
    for members in (
        _SYMBOLS,
        _SENTENCE_PUNCTUATION,
        string.digits,
        string.ascii_uppercase,
        "\n",
    )
]

_PRIOR_ODDS = 3
_STEPS, _BATCH, _RATE = 400, 128, 0.05
_WORD_PENALTY = 2e-3
_STATISTIC_PENALTY = 1e-4
_FACTOR_PENALTY = 2e-3


class Features(NamedTuple):
    """A sparse matrix in CSR format: row ``i`` has the ``values`` and ``columns`` at ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        lengths = np.diff(self.bounds)[rows]
        indices = spread(self.bounds[rows], lengths)
        return Features(
            self.columns[indices], self.values[indices], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class QualityModel:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # shape (rank, n_features)
    metadata: Sequence[str]

    def evaluate(self, features: Features) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's probability of label 1 and its weighted sum for each factor."""
        columns, values, bounds = features
        factor_sums = [
            segment_sums(factor[columns] * values, bounds) for factor in self.factors
        ]
        squares = np.square(self.factors).sum(axis=0)[columns] * values
        logits = self.bias + segment_sums(
            (self.weights[columns] - squares / 2) * values, bounds
        )
        logits += np.square(factor_sums).sum(axis=0) / 2
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    *,
    rank: int = 4,
    max_examples: int = 10_000,
    max_bytes: int = 48 * 2**20,
) -> QualityModel:
    """Train a model to predict ``label_col`` (1 is good) from the ``text`` and ``metadata`` of labelled documents.

    ``metadata`` lists numeric columns or SQL expressions, such as sizes or link counts; their values are log-scaled.
    The training sample is capped at ``max_examples`` documents and ``max_bytes`` of text; see ``sample_examples`` for
    null and duplicate handling. With no training examples, every text receives the prior score of 0.75.
    """
    inputs = docs.select("doc_id", "text", _metadata_values(metadata).alias("metadata"))
    examples = sample_examples(inputs, labels, label_col, max_examples, max_bytes)

    def extract_feature_lists(
        texts: Texts, metadata_values: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        columns, values, bounds = extract_features(texts, metadata_values)
        return to_lists(columns.astype(np.int32), bounds), to_lists(
            values.astype(np.float32), bounds
        )

    schema = "columns array<int>, values array<float>"
    features_df = add_text_columns(
        examples, "text", schema, extract_feature_lists, F.col("metadata")
    )
    table = (
        features_df.select("draw", "label", "columns", "values")
        .toArrow()
        .sort_by("draw")
    )
    features = Features(from_lists(table["columns"])[0], *from_lists(table["values"]))
    n_features = _WORD_BUCKETS + _N_KNOTS * (
        len(_compute_text_statistics(Texts.of([""]))[-1]) + len(metadata)
    )
    return QualityModel(
        *train(features, table["label"].to_numpy(), n_features, rank), tuple(metadata)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output: str = "quality_score",
) -> DataFrame:
    """Add an ``output`` column with the probability, from 0 to 1, that the full text is of good quality.

    Null text is scored as an empty string, and null metadata is omitted from the features. All rows are preserved,
    including duplicates. Existing columns are kept, except that ``output`` is replaced. Empty input yields no rows.
    """

    def score(texts: Texts, metadata_values: pa.Array) -> list[np.ndarray]:
        return [model.evaluate(extract_features(texts, metadata_values))[0]]

    return add_text_columns(
        docs, text_col, f"`{output}` double", score, _metadata_values(model.metadata)
    )


def _metadata_values(expressions: Sequence[str]) -> Column:
    return F.array(
        *(F.expr(expression).cast("double") for expression in expressions)
    ).cast("array<double>")


def extract_features(texts: Texts, metadata_values: pa.Array) -> Features:
    """Return square-root term frequencies per hash bucket, followed by knot weights for statistics and metadata."""
    buckets, word_bounds, statistics = _compute_text_statistics(texts)
    keys = np.sort(parent_indices(word_bounds) * _WORD_BUCKETS + buckets)
    run_bounds = run_offsets(keys)
    rows, columns = np.divmod(keys[run_bounds[:-1]], _WORD_BUCKETS)
    values = np.sqrt(np.diff(run_bounds) / np.diff(word_bounds)[rows])

    metadata = _log_scale(from_lists(metadata_values)[0].reshape(len(texts), -1))
    positions = np.clip(np.column_stack([*statistics, metadata]), 0, 1) * (_N_KNOTS - 1)
    lower = np.minimum(np.nan_to_num(positions).astype(np.int64), _N_KNOTS - 2)
    knots = _WORD_BUCKETS + _N_KNOTS * np.arange(positions.shape[1]) + lower
    knot_columns = np.hstack([knots, knots + 1])
    knot_values = np.nan_to_num(np.hstack([1 - (positions - lower), positions - lower]))

    bounds = rows.searchsorted(np.arange(len(texts) + 1))
    insert_positions = np.repeat(bounds[1:], knot_columns.shape[1])
    return Features(
        np.insert(columns, insert_positions, knot_columns.ravel()),
        np.insert(values, insert_positions, knot_values.ravel()),
        bounds + knot_columns.shape[1] * np.arange(len(bounds)),
    )


def _compute_text_statistics(
    texts: Texts,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's hash bucket, per-text word offsets, and text statistics scaled to roughly [0, 1]."""
    words = texts.words()
    word_ids, vocabulary = words.lowered.distinct()
    hashes = np.fromiter(
        map(xxh32_intdigest, vocabulary.to_arrow().to_numpy(False)),
        np.int64,
        len(vocabulary),
    )
    lengths = words.lowered.lengths
    n_words = np.diff(words.bounds)
    text_ids = parent_indices(words.bounds)

    def average_per_word(
        values: np.ndarray, bounds: np.ndarray = words.bounds
    ) -> np.ndarray:
        return segment_sums(values, bounds, np.int64) / np.maximum(n_words, 1)

    def equals_previous(keys: np.ndarray) -> np.ndarray:
        return np.diff(keys, prepend=-1) == 0

    text_word_keys = text_ids * len(vocabulary) + word_ids
    statistics = [
        *(
            np.sqrt(average_per_word(texts.marked(byte_class), texts.bounds))
            for byte_class in _BYTE_CLASSES
        ),
        _log_scale(n_words),
        average_per_word(lengths) / 16,
        average_per_word(lengths <= 3),
        np.sqrt(average_per_word(equals_previous(text_word_keys))),
        average_per_word(equals_previous(np.sort(text_word_keys))),
    ]
    return (hashes % _WORD_BUCKETS)[word_ids], words.bounds, statistics


def _log_scale(values: np.ndarray) -> np.ndarray:
    """Log-scale values so that 0 maps to 0 and one million to about 1."""
    return np.log10(1 + np.maximum(values, 0)) / 6


def train(
    features: Features, labels: np.ndarray, n_features: int, rank: int
) -> tuple[np.ndarray, ...]:
    """Fit and return the bias, weights and factors by minimising L2-regularised logistic loss."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.05 if len(labels) else 0, (rank, n_features))
    model = QualityModel(np.log([_PRIOR_ODDS]), np.zeros(n_features), factors, ())
    penalties = np.where(
        np.arange(n_features) < _WORD_BUCKETS, _WORD_PENALTY, _STATISTIC_PENALTY
    )
    optimizer = Adam([model.bias, model.weights, model.factors], _RATE, _STEPS)
    for rows in minibatches(len(labels), _BATCH, _STEPS, rng):
        batch = features.take(rows)
        probabilities, factor_sums = model.evaluate(batch)
        errors, row_ids = (probabilities - labels[rows]) / len(rows), parent_indices(
            batch.bounds
        )
        linear_grads = errors[row_ids] * batch.values

        def sum_by_feature(
            values: np.ndarray, columns: np.ndarray = batch.columns
        ) -> np.ndarray:
            return np.bincount(columns, values, n_features)

        interaction_grads = np.array(
            [sum_by_feature(linear_grads * totals[row_ids]) for totals in factor_sums]
        )
        optimizer.step(
            errors.sum(keepdims=True),
            sum_by_feature(linear_grads) + penalties * model.weights,
            interaction_grads
            + (_FACTOR_PENALTY - sum_by_feature(linear_grads * batch.values))
            * model.factors,
        )
    return model.bias, model.weights, model.factors
