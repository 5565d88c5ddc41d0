"""A toxicity classifier: mean-pooled subword embeddings and a linear softmax layer, trained jointly.

Each word is a bag of hashed character n-grams, so an unseen misspelling still shares most of its embeddings with the
word seen in training. Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortcast.llm.learning import Adam, sample_examples
from cohortcast.llm.ragged import (
    from_lists,
    parent_indices,
    run_offsets,
    segment_sums,
    to_lists,
)
from cohortcast.llm.texts import Texts, add_text_columns

# The longest n-grams span a stem and an affix, each of which may be harmless alone.
_NGRAM_LENGTHS = range(3, 10)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 2**15

_STEPS = 300
_RATE = 0.1
_PENALTY = 5e-5
_GAIN = 0.3
_DEVIATIONS, _LEAST_LOG_RATIO = 1.5, 1.0

# Scale factor for word vectors in the mean, so that one word in a hundred can affect the score.
_SCALE = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model parameters. Embeddings are stored only for the n-gram ``buckets`` listed; all others are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray  # shape: (n_buckets, dimension)
    output: np.ndarray  # shape: (dimension, n_classes)
    bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        # The output layer is linear, so it can be applied to the embeddings before they are averaged.
        bucket_logits = np.zeros(2**_BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        words = texts.words()
        word_ids, vocabulary = words.lowered.distinct()
        word_logits = np.zeros(len(vocabulary))
        for ngram_words, ngram_buckets in hash_subwords(vocabulary):
            word_logits += np.bincount(
                ngram_words, bucket_logits[ngram_buckets], len(vocabulary)
            )
        doc_logits = (
            _SCALE
            * segment_sums(word_logits[word_ids], words.bounds)
            / np.maximum(np.diff(words.bounds), 1)
        )
        return _softmax(
            self.bias + np.column_stack([np.zeros(len(texts)), doc_logits])
        )[:, 1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    dimension: int = 8,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Train a model to predict ``label_col`` (1 is toxic) from the ``text`` of labelled documents.

    The sample is capped at ``max_examples`` documents and ``max_bytes`` of text; see ``sample_examples`` for null and
    duplicate handling. Unless both classes are present, no n-gram is predictive and all texts get the same score.
    """
    examples = sample_examples(
        docs.select("doc_id", "text"), labels, label_col, max_examples, max_bytes
    )
    bags = add_text_columns(
        examples, "text", "words array<binary>, counts array<int>", _to_bags_of_words
    )
    return train(
        bags.select("draw", "label", "words", "counts").toArrow().sort_by("draw"),
        dimension,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output: str = "toxicity_score",
) -> DataFrame:
    """Add the column ``output`` with the probability, from 0 to 1, that the text as a whole is toxic.

    Null texts and texts without words embed to zero and are scored by the bias alone. All rows, including duplicates,
    and all other columns are preserved; an existing ``output`` column is overwritten. Empty input yields empty output.
    """
    return add_text_columns(
        docs, text_col, f"`{output}` double", lambda texts: [model.probabilities(texts)]
    )


def hash_subwords(words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash bucket of every character n-gram of ``<word>``, in batches."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = Texts.of(words.to_arrow()[start : start + _WORDS_PER_BATCH]).framed(
            b"<", b">"
        )
        code_points, offsets = batch.characters()
        code_points = code_points.astype(np.uint64)
        word_ids = start + parent_indices(offsets.searchsorted(batch.bounds))
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, _NGRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                within_word = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[length - 1 :]
                )
                yield word_ids[within_word], (
                    hashes[within_word] >> np.uint64(64 - _BUCKET_BITS)
                ).view(np.int64)


def _to_bags_of_words(texts: Texts) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words in each text and their counts."""
    words = texts.words()
    word_ids, vocabulary = words.lowered.distinct()
    keys = np.sort(parent_indices(words.bounds) << 32 | word_ids)
    run_bounds = run_offsets(keys)
    keys = keys[run_bounds[:-1]]
    counts = np.diff(run_bounds).astype(np.int32)
    bounds = (keys >> 32).searchsorted(np.arange(len(texts) + 1))
    return to_lists(
        vocabulary.to_arrow().take(keys & 0xFFFFFFFF).cast(pa.binary()), bounds
    ), to_lists(counts, bounds)


def train(bags: pa.Table, dimension: int) -> ToxicityModel:
    """Fit the embeddings and output layer by minimising cross-entropy with full-batch gradients."""
    labels = bags["label"].to_numpy().astype(np.int64)
    counts, bounds = from_lists(bags["counts"])
    word_ids, vocabulary = Texts.of(bags["words"].combine_chunks().flatten()).distinct()
    doc_indices = parent_indices(bounds)
    buckets, bucket_weights, ngram_words, ngram_ids = _select_predictive_subwords(
        vocabulary, word_ids, doc_indices, labels
    )

    # Only words containing a selected n-gram have a vector, but all words count towards the mean.
    predictive_words, ngram_words = np.unique(ngram_words, return_inverse=True)
    selected = np.flatnonzero(np.isin(word_ids, predictive_words))
    term_freqs = (
        _SCALE * counts[selected] / segment_sums(counts, bounds)[doc_indices[selected]]
    )
    doc_indices = doc_indices[selected]
    word_ids = predictive_words.searchsorted(word_ids[selected])

    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(buckets), dimension))
    output = rng.normal(0, 0.3, (dimension, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [2.0, 1.0])
    optimizer = Adam([embeddings, output, bias], _RATE, _STEPS)
    for _ in range(_STEPS if len(buckets) else 0):
        # Two classes have one degree of freedom, so the forward and backward passes need only one scalar per n-gram.
        output_diff = output[:, 1] - output[:, 0]
        word_logits = np.bincount(
            ngram_words, (bucket_weights * (embeddings @ output_diff))[ngram_ids]
        )
        doc_logits = np.bincount(
            doc_indices, term_freqs * word_logits[word_ids], len(labels)
        )
        errors = (
            _softmax(bias + np.column_stack([np.zeros(len(labels)), doc_logits]))[:, 1]
            - labels
        ) / len(labels)
        bucket_grads = bucket_weights * np.bincount(
            ngram_ids,
            np.bincount(word_ids, term_freqs * errors[doc_indices])[ngram_words],
        )
        optimizer.step(
            np.outer(bucket_grads, output_diff) + _PENALTY * embeddings,
            np.outer(bucket_grads @ embeddings, [-1, 1]) + _PENALTY * output,
            errors.sum() * np.array([-1, 1]),
        )
    return ToxicityModel(buckets, bucket_weights[:, None] * embeddings, output, bias)


def _select_predictive_subwords(
    vocabulary: Texts, word_ids: np.ndarray, doc_indices: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the buckets associated with toxic texts, their weights, and the matching (word, bucket) index pairs.

    N-grams far outnumber examples, so embedding all of them would overfit. A bucket's weight is derived from a lower
    confidence bound on the log ratio of its rates in the two classes, and scales its effective learning rate.
    """
    doc_freqs = [
        np.bincount(word_ids[labels[doc_indices] == label], minlength=len(vocabulary))
        for label in (0, 1)
    ]
    bucket_counts = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    for ngram_words, ngram_buckets in hash_subwords(vocabulary):
        for label in (0, 1):
            np.add.at(
                bucket_counts[label],
                ngram_buckets,
                doc_freqs[label][ngram_words].astype(np.float32),
            )
    buckets = np.flatnonzero(bucket_counts[1])
    clean_counts, toxic_counts = bucket_counts[:, buckets]
    expected_counts = (
        (clean_counts + 1) * (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + 1)
    )
    scores = (
        np.log(toxic_counts / expected_counts)
        - _DEVIATIONS / np.sqrt(toxic_counts)
        - _LEAST_LOG_RATIO
    )
    buckets = buckets[scores > 0]
    scores = scores[scores > 0]

    bucket_to_id = np.full(2**_BUCKET_BITS, -1, np.int32)
    bucket_to_id[buckets] = np.arange(len(buckets))
    pairs = [np.zeros((2, 0), np.int64)]
    for ngram_words, ngram_buckets in hash_subwords(vocabulary):
        ngram_ids = bucket_to_id[ngram_buckets]
        pairs.append(np.stack([ngram_words[ngram_ids >= 0], ngram_ids[ngram_ids >= 0]]))
    return buckets, _GAIN * (scores / scores.max(initial=1)) ** 2, *np.hstack(pairs)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
